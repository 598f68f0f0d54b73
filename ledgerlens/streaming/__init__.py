"""Incremental report tables maintained from a stream of arriving order lines."""

from ledgerlens.streaming.incremental import (
    fact_stream,
    merge_daily_batch,
    merge_monthly_batch,
    read_daily_revenue,
    read_monthly_trend,
    start_daily_revenue,
    start_monthly_trend,
)
from ledgerlens.streaming.promotions import (
    merge_promotion_batch,
    read_segment_promotions,
    start_segment_promotions,
)

__all__ = [
    "fact_stream",
    "merge_daily_batch",
    "merge_monthly_batch",
    "merge_promotion_batch",
    "read_daily_revenue",
    "read_monthly_trend",
    "read_segment_promotions",
    "start_daily_revenue",
    "start_monthly_trend",
    "start_segment_promotions",
]
