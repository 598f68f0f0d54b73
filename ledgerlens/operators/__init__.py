"""Reusable DataFrame operators that the reports are composed of."""

from ledgerlens.operators.profiling import (
    catalog_column_profile,
    catalog_table_profile,
    duplicate_audit,
    key_audit,
    orphan_audit,
    profile_columns,
    profile_tables,
)
from ledgerlens.operators.rollups import (
    MEASURES,
    KeyRollup,
    Measure,
    by_attributes,
    by_dimension_key,
    enrich,
    rollup_by_key,
    totals_by_key,
    totals_by_order,
    totals_with_orders,
    unmatched_orders,
)
from ledgerlens.operators.shaping import (
    classify,
    compare_to_mean,
    distinct_total,
    extremes,
    rank_leaders,
    top_rows,
    with_distinct_counts,
    with_lag_change,
    with_moving_mean,
    with_running_total,
    with_share,
)

__all__ = [
    "MEASURES",
    "KeyRollup",
    "Measure",
    "by_attributes",
    "by_dimension_key",
    "catalog_column_profile",
    "catalog_table_profile",
    "classify",
    "compare_to_mean",
    "distinct_total",
    "duplicate_audit",
    "enrich",
    "extremes",
    "key_audit",
    "orphan_audit",
    "profile_columns",
    "profile_tables",
    "rank_leaders",
    "rollup_by_key",
    "top_rows",
    "totals_by_key",
    "totals_by_order",
    "totals_with_orders",
    "unmatched_orders",
    "with_distinct_counts",
    "with_lag_change",
    "with_moving_mean",
    "with_running_total",
    "with_share",
]
