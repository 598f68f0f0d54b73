"""Shared pieces of the report modules: defaults, job wrappers and SQL snippets.

Each report module pairs a report function (DataFrames in, DataFrame out) with a
job of signature ``(spark, path)`` that reads the star tables stored under ``path``
and runs it with default parameters.  Reports that can be stated in SQL also carry
that statement, written for DuckDB over views named ``fact_sales``,
``dim_customers`` and ``dim_products``, as an independent cross-check in the tests.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.sources import read_star

#: Reference date of age calculations when a caller gives none.
DEFAULT_AS_OF = dt.date(2026, 1, 1)

Job = Callable[[SparkSession, str], DataFrame]


def star_job(report: Callable[..., DataFrame], *tables: str, **params) -> Job:
    """A job that reads the star under ``path`` and runs ``report`` on ``tables``.

    ``tables`` name attributes of :class:`ledgerlens.sources.Star` (``sales``,
    ``customers``, ``products`` or ``star`` for the whole star).
    """

    def job(spark: SparkSession, path: str) -> DataFrame:
        star = read_star(spark, path)
        args = [star if t == "star" else getattr(star, t) for t in tables]
        return report(*args, **params)

    job.__name__ = f"{report.__name__}_job"
    job.__qualname__ = job.__name__
    job.__doc__ = f"Run ``{report.__name__}`` over the star tables stored under ``path``."
    return job


# -- SQL snippets (DuckDB) used to write the cross-check statements ---------------


def sql_ratio(num: str, den: str, multiplier: int = 1) -> str:
    """``multiplier * num / den`` rounded half away from zero to 2 places, exactly."""
    n = f"CAST(({num}) AS HUGEINT)"
    d = f"CAST(({den}) AS HUGEINT)"
    return (
        f"(CASE WHEN {d} = 0 THEN NULL ELSE CAST(sign({n}) * sign({d}) * "
        f"((200 * {multiplier} * abs({n}) + abs({d})) // (2 * abs({d}))) AS DOUBLE) / 100 END)"
    )


def sql_pct(num: str, den: str) -> str:
    return sql_ratio(num, den, 100)


def sql_line_avg(col: str) -> str:
    return sql_ratio(f"sum({col})", f"count({col})")


def sql_trunc_mean(col: str) -> str:
    return f"CAST(sum({col}) // nullif(count({col}), 0) AS BIGINT)"


def sql_span(first: str, last: str) -> str:
    return f"CAST(12 * (year({last}) - year({first})) + month({last}) - month({first}) AS BIGINT)"


def sql_name(first: str, last: str) -> str:
    return f"(coalesce({first}, '') || ' ' || coalesce({last}, ''))"


def sql_age(birthdate: str, as_of: dt.date = DEFAULT_AS_OF) -> str:
    return f"CAST({as_of.year} - year({birthdate}) AS BIGINT)"
