"""Report suites that write their result sets as tables, and the dashboard refresh.

A suite reads the three star tables once, pins the files it read (so every result
comes from one snapshot of the inputs), checks the declared schemas before anything
is written, and writes each result set as its own Parquet table.  It returns a
manifest with the number of rows written per result set.

Storage layout under an output root::

    <root>/<suite>/runs/<snapshot>-<n>/<report_name>/   one table per result set
    <root>/<suite>/runs/<snapshot>-<n>/_manifest/       report_name, row_count
    <root>/<suite>/CURRENT                              name of the last complete run

- **Atomic for readers.**  A table becomes visible when Spark's commit writes its
  ``_SUCCESS`` marker, and ``CURRENT`` is replaced in one step after every table and the
  manifest of a run are complete.  A complete run is never written to again: the next one
  over the same inputs gets the next number.  Readers that go through ``CURRENT`` never
  see a half-written run, and always find one once there is one.
- **Restartable.**  The run id hashes the input files' paths, lengths and
  modification times, the library version and the list of result sets.  A run stopped
  midway and started again over the same inputs lands in the same run folder and skips
  the tables that already have their ``_SUCCESS`` marker, so finished work is not redone.
- **Reruns replace.**  Tables are written in overwrite mode, never appended to.

:func:`catalog_refresh` does the same between two namespaces of the catalog: it reads the star tables by
name and registers each result set of the finished run as a table for SQL users.

Output goes to ``spark.ledgerlens.reports.dir`` when the session sets it, otherwise to a
``ledgerlens`` folder in the session's warehouse directory.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import inspect
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial, reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlens import __version__
from ledgerlens.operators import totals_by_key, totals_by_order, totals_with_orders, unmatched_orders
from ledgerlens.plans import customers, exploration, products, trends
from ledgerlens.plans._common import DEFAULT_AS_OF, Job
from ledgerlens.plans._storage import Storage, report_root
from ledgerlens.sources import DEFAULT_NAMESPACE, Star, pin_snapshot, read_catalog_star, read_star

ReportSpec = tuple[Callable[..., DataFrame], tuple[str, ...]]

SUITES: dict[str, Mapping[str, ReportSpec]] = {
    "exploration_report": exploration.REPORTS,
    "sales_trends_report": trends.REPORTS,
    "customer_segmentation_report": customers.REPORTS,
    "product_performance_report": products.REPORTS,
}

#: Every result set the BI dashboard reads: the four suites, in order.
DASHBOARD: dict[str, ReportSpec] = {
    name: spec for suite in SUITES.values() for name, spec in suite.items()
}


#: Reports written at the same time.  Each ends in small steps that leave most of a cluster idle.
AT_ONCE = 6


def _table_name() -> Column:
    """Name of the table that a row of several tables of a run was read from."""
    return F.element_at(F.split("_metadata.file_path", "/"), -2)


def stored_rows(spark: SparkSession, run: str, names: Sequence[str]) -> DataFrame:
    """``report_name`` and ``row_count`` of the tables of ``run``, in the order of ``names``.

    One pass over the files of all tables counts their rows.  No column is read, so their schemas don't matter.
    """
    rows = spark.read.schema(StructType()).parquet(*(f"{run}/{name}" for name in names))
    listed = F.array(*map(F.lit, names))
    # Each table is listed once with no rows, so that empty ones have a count too.
    none = spark.range(1).select(F.explode(listed).alias("report_name"), F.lit(0).alias("rows"))
    counted = none.unionByName(rows.select(_table_name().alias("report_name"), F.lit(1).alias("rows")))
    return (
        counted.groupBy("report_name")
        .agg(F.sum("rows").alias("row_count"))
        .coalesce(1)
        .sortWithinPartitions(F.array_position(listed, F.col("report_name")))
    )


def shared_results(star: Star) -> list[DataFrame]:
    """What several reports start from, in the form that they build it.

    Each has a row for each customer, product, month or category at most.
    """
    orders = totals_by_order(star.sales, "customer_key")
    return [
        totals_by_key(star.sales, "customer_key"),
        totals_by_key(star.sales, "product_key"),
        totals_with_orders(star.sales, "customer_key"),
        unmatched_orders(orders, star.customers, "customer_key"),
        trends.monthly_totals(star.sales),
        products.category_totals(star.sales, star.products),
    ]


@contextmanager
def kept(spark: SparkSession, frames: Sequence[DataFrame]) -> Iterator[None]:
    """Work out each of ``frames`` once, when a report first needs it, and keep it until the end.

    They are kept on disk, so they take no memory from the reports.
    """
    # Small partitions are joined, as everywhere else, so that reading them takes few tasks.
    joins_partitions = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
    before = spark.conf.get(joins_partitions)
    spark.conf.set(joins_partitions, "true")
    try:
        persisted = [frame.persist(StorageLevel.DISK_ONLY) for frame in frames]
    finally:
        spark.conf.set(joins_partitions, before)
    try:
        yield
    finally:
        for frame in persisted:
            frame.unpersist()


def write_reports(
    spark: SparkSession,
    star: Star,
    reports: Mapping[str, ReportSpec],
    output_root: str,
    snapshot: str,
    resume: bool = True,
) -> DataFrame:
    """Write every report of ``reports`` over ``star`` and return the manifest.

    With ``resume`` a table that a stopped run over this snapshot completed is kept;
    without it every table is rewritten.  The manifest (report_name, row_count) is read back
    from the written tables, so it states what was actually stored.
    """
    storage = Storage(spark, output_root)
    number = 0
    while storage.exists(f"{output_root}/runs/{snapshot}-{number}/_manifest/_SUCCESS"):
        number += 1
    run = f"{output_root}/runs/{snapshot}-{number}"
    args = {"star": star, "sales": star.sales, "customers": star.customers, "products": star.products}

    def write(name: str) -> None:
        report, tables = reports[name]
        target = f"{run}/{name}"
        if not (resume and storage.exists(f"{target}/_SUCCESS")):
            report(*(args[t] for t in tables)).write.mode("overwrite").parquet(target)

    with kept(spark, shared_results(star)), ThreadPoolExecutor(AT_ONCE) as pool:
        list(pool.map(write, reports))
    stored_rows(spark, run, list(reports)).write.mode("overwrite").parquet(f"{run}/_manifest")
    storage.write_atomically(f"{output_root}/CURRENT", f"{snapshot}-{number}")
    return spark.read.parquet(f"{run}/_manifest")


def current_run(spark: SparkSession, output_root: str) -> str | None:
    """Folder of the last complete run under ``output_root``, or ``None``."""
    run = Storage(spark, output_root).read_text(spark, f"{output_root}/CURRENT")
    return f"{output_root}/runs/{run}" if run else None


def read_report(spark: SparkSession, output_root: str, name: str) -> DataFrame:
    """A result set of the last complete run."""
    run = current_run(spark, output_root)
    if run is None:
        raise FileNotFoundError(f"no complete run under {output_root}")
    return spark.read.parquet(f"{run}/{name}")


def report_totals(spark: SparkSession, output_root: str, names: Sequence[str]) -> DataFrame:
    """Rows and revenue of result sets of the last complete run.

    ``revenue_total`` is the sum of a result set's ``total_revenue`` with its cents, and NULL if it has
    no such column or value.
    """
    run = current_run(spark, output_root)
    if run is None:
        raise FileNotFoundError(f"no complete run under {output_root}")
    by_type = defaultdict(list)
    for name in names:
        table = f"{run}/{name}"
        by_type[dict(spark.read.parquet(table).dtypes).get("total_revenue")].append(table)
    by_type.pop(None, None)
    # One pass over all tables whose revenue has the same type.
    revenue = [
        spark.read.schema(f"total_revenue {kind}")
        .parquet(*tables)
        .groupBy(_table_name().alias("report_name"))
        .agg(F.sum("total_revenue").cast("decimal(38,2)").alias("revenue_total"))
        for kind, tables in by_type.items()
    ]
    counts = stored_rows(spark, run, names)
    if not revenue:
        return counts.withColumn("revenue_total", F.lit(None).cast("decimal(38,2)"))
    return counts.join(reduce(DataFrame.unionByName, revenue), "report_name", "left")


def reports_as_of(reports: Mapping[str, ReportSpec], as_of: dt.date) -> dict[str, ReportSpec]:
    """``reports`` with ages taken at ``as_of``."""
    dated = lambda f: partial(f, as_of=as_of) if "as_of" in inspect.signature(f).parameters else f
    return {name: (dated(report), tables) for name, (report, tables) in reports.items()}


def _register(spark: SparkSession, table: str, path: str) -> None:
    """Let the catalog table ``table`` read the Parquet files under ``path``.

    A table with the same columns is switched over in one step.  Files are never deleted.
    """
    if spark.catalog.tableExists(table):
        if spark.table(table).schema == spark.read.parquet(path).schema:
            spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
            spark.catalog.refreshTable(table)
            return
        kind = spark.catalog.getTable(table).tableType
        if kind != "EXTERNAL":
            raise ValueError(f"{table} is in the way: a {kind} object with other columns")
        spark.sql(f"DROP TABLE {table}")
    spark.catalog.createTable(table, path=path, source="parquet")


def catalog_refresh(
    spark: SparkSession,
    source: str = DEFAULT_NAMESPACE,
    target: str = "reports",
    as_of: dt.date = DEFAULT_AS_OF,
    reports: Mapping[str, ReportSpec] = DASHBOARD,
    output_root: str | None = None,
) -> DataFrame:
    """Refresh ``reports`` from the star registered in ``source``, as tables of the namespace ``target``.

    The star is validated before anything is written.  Tables are switched to the new run only when all
    of its result sets are complete, so a failed run leaves the old ones in place.  Returns each
    table as the catalog then has it: table_schema, table_name, column_count and row_count.
    """
    star = read_catalog_star(spark, source)
    root = output_root or f"{report_root(spark)}/catalog/{target}"
    # Nothing tells whether views have changed, so finished tables of a stopped run are written again.
    manifest = write_reports(spark, star, reports_as_of(reports, as_of), root, f"from-{source}", resume=False)
    run = current_run(spark, root)
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {target}")
    columns = []
    for name in reports:
        _register(spark, f"{target}.{name}", f"{run}/{name}")
        columns += [F.lit(name), F.lit(len(spark.table(f"{target}.{name}").columns)).cast("bigint")]
    # The tables read the files of this run, and the manifest has counted their rows.
    return manifest.select(
        F.lit(target).alias("table_schema"),
        F.col("report_name").alias("table_name"),
        F.create_map(*columns)[F.col("report_name")].alias("column_count"),
        "row_count",
    )


def run_suite(
    spark: SparkSession,
    path: str,
    reports: Mapping[str, ReportSpec],
    output_root: str,
    resume: bool,
) -> DataFrame:
    """Read and pin the star under ``path``, then write ``reports`` (see :func:`write_reports`)."""
    star, snapshot = pin_snapshot(spark, read_star(spark, path))
    # A new library version or report list gets its own run, never stale tables.
    run_id = hashlib.sha256(
        "\0".join([snapshot, __version__, *reports]).encode()
    ).hexdigest()[:16]
    return write_reports(spark, star, reports, output_root, run_id, resume=resume)


def _suite_job(suite: str, reports: Mapping[str, ReportSpec], resume: bool) -> Job:
    def job(spark: SparkSession, path: str) -> DataFrame:
        return run_suite(spark, path, reports, f"{report_root(spark)}/{suite}", resume)

    job.__name__ = f"{suite}_job"
    job.__qualname__ = job.__name__
    job.__doc__ = (
        f"Write every result set of the {suite.replace('_', ' ')} over the star under "
        "``path`` and return the manifest."
    )
    return job


exploration_report_job = _suite_job("exploration_report", exploration.REPORTS, resume=False)
sales_trends_report_job = _suite_job("sales_trends_report", trends.REPORTS, resume=False)
customer_segmentation_report_job = _suite_job(
    "customer_segmentation_report", customers.REPORTS, resume=False
)
product_performance_report_job = _suite_job(
    "product_performance_report", products.REPORTS, resume=False
)
#: The dashboard refresh resumes a stopped run instead of redoing finished tables.
dashboard_refresh_job = _suite_job("dashboard_refresh", DASHBOARD, resume=True)


def manifest_sql(statements: Mapping[str, str], names: Sequence[str]) -> str:
    """Cross-check statement of a suite's manifest: the row count of each result set."""
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS report_name, (SELECT count(*) FROM ({statements[name]}))::BIGINT AS row_count"
        for name in names
    )


_ALL_SQL = {**exploration.SQL, **trends.SQL, **customers.SQL, **products.SQL}

EXPLORATION_REPORT_SQL = manifest_sql(_ALL_SQL, list(exploration.REPORTS))
SALES_TRENDS_REPORT_SQL = manifest_sql(_ALL_SQL, list(trends.REPORTS))
CUSTOMER_SEGMENTATION_REPORT_SQL = manifest_sql(_ALL_SQL, list(customers.REPORTS))
PRODUCT_PERFORMANCE_REPORT_SQL = manifest_sql(_ALL_SQL, list(products.REPORTS))
DASHBOARD_REFRESH_SQL = manifest_sql(_ALL_SQL, list(DASHBOARD))

SQL = {
    "exploration_report": EXPLORATION_REPORT_SQL,
    "sales_trends_report": SALES_TRENDS_REPORT_SQL,
    "customer_segmentation_report": CUSTOMER_SEGMENTATION_REPORT_SQL,
    "product_performance_report": PRODUCT_PERFORMANCE_REPORT_SQL,
    "dashboard_refresh": DASHBOARD_REFRESH_SQL,
}
