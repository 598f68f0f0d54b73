"""Report suites: tables written once per snapshot, atomic publication, restart."""

from __future__ import annotations

import os
import shutil
import threading
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens.plans import customers, exploration, suites, trends
from ledgerlens.sources import pin_snapshot, read_star
from tests.conftest import EDGE_SALES, duck_connection, make_star, normalise


@pytest.fixture()
def inputs(data_root, scratch_dir, request):
    # A private copy of the small tables, so modification times are ours to change.
    folder = f"{scratch_dir}/{request.node.name}-inputs"
    os.makedirs(folder)
    for t in ("fact_sales", "dim_customers", "dim_products"):
        shutil.copy(f"{data_root}/sf0.001/{t}.parquet", f"{folder}/{t}.parquet")
    return folder


def test_manifest_counts_written_rows(spark, inputs, scratch_dir):
    root = f"{scratch_dir}/suite-manifest"
    manifest = suites.run_suite(spark, inputs, exploration.REPORTS, root, resume=False)
    got = sorted(tuple(r) for r in manifest.collect())
    want = sorted(duck_connection(inputs).execute(suites.EXPLORATION_REPORT_SQL).fetchall())
    assert got == want
    stored = suites.read_report(spark, root, "overall_kpis").collect()
    assert [tuple(r) for r in stored] == [tuple(r) for r in exploration.overall_kpis(
        read_star(spark, inputs).sales).collect()]


def test_restart_resumes_without_redoing_finished_tables(spark, inputs, scratch_dir):
    root = f"{scratch_dir}/suite-restart"
    star, snap = pin_snapshot(spark, read_star(spark, inputs))
    reports = dict(list(exploration.REPORTS.items())[:6])

    def broken(*_):
        raise RuntimeError("stopped")

    interrupted = {**dict(list(reports.items())[:3]), "broken": (broken, ("sales",)),
                   **dict(list(reports.items())[3:])}
    with pytest.raises(RuntimeError):
        suites.write_reports(spark, star, interrupted, root, snap)
    assert suites.current_run(spark, root) is None  # nothing published yet
    done = f"{root}/runs/{snap}-0/customer_count/_SUCCESS"
    stamp = os.path.getmtime(done)

    manifest = suites.write_reports(spark, star, reports, root, snap)
    assert os.path.getmtime(done) == stamp  # finished table kept as it was
    assert suites.current_run(spark, root) == f"{root}/runs/{snap}-0"

    fresh_root = f"{scratch_dir}/suite-uninterrupted"
    fresh = suites.write_reports(spark, star, reports, fresh_root, snap)
    assert sorted(map(tuple, manifest.collect())) == sorted(map(tuple, fresh.collect()))


def test_changed_inputs_get_a_new_snapshot(spark, inputs):
    _, first = pin_snapshot(spark, read_star(spark, inputs))
    _, same = pin_snapshot(spark, read_star(spark, inputs))
    os.utime(f"{inputs}/fact_sales.parquet", (1, 1))
    _, changed = pin_snapshot(spark, read_star(spark, inputs))
    assert first == same != changed


def test_schema_problem_fails_before_any_write(spark, inputs, scratch_dir):
    bad = f"{inputs}-bad"
    os.makedirs(bad)
    for t in ("dim_customers", "dim_products"):
        shutil.copy(f"{inputs}/{t}.parquet", f"{bad}/{t}.parquet")
    spark.read.parquet(f"{inputs}/fact_sales.parquet").withColumn(
        "sales_amount", F.col("sales_amount").cast("string")
    ).write.parquet(f"{bad}/fact_sales.parquet")
    root = f"{scratch_dir}/suite-bad"
    with pytest.raises(Exception, match="sales_amount"):
        suites.run_suite(spark, bad, exploration.REPORTS, root, resume=False)
    assert not os.path.exists(root)


def test_partitioned_fact_in_a_folder_with_a_space(spark, inputs, scratch_dir):
    star = f"{inputs} by day"
    os.makedirs(star)
    for t in ("dim_customers", "dim_products"):
        shutil.copy(f"{inputs}/{t}.parquet", f"{star}/{t}.parquet")
    fact = spark.read.parquet(f"{inputs}/fact_sales.parquet")
    months = fact.withColumn("order_date", F.trunc("order_date", "year"))
    months.write.partitionBy("order_date").parquet(f"{star}/fact_sales.parquet")
    pinned, snap = pin_snapshot(spark, read_star(spark, star))
    months.limit(5).write.mode("append").partitionBy("order_date").parquet(f"{star}/fact_sales.parquet")
    assert pinned.sales.count() == fact.count()  # what landed later is left out
    assert pin_snapshot(spark, read_star(spark, star))[1] != snap
    reports = {name: trends.REPORTS[name] for name in ("yearly_trend", "running_revenue")}
    manifest = suites.run_suite(spark, star, reports, f"{scratch_dir}/suite-days", resume=False)
    assert {r["report_name"] for r in manifest.collect()} == set(reports)


def test_a_rerun_leaves_the_published_run_alone(spark, inputs, scratch_dir):
    root, reports = f"{scratch_dir}/suite-rerun", dict(list(exploration.REPORTS.items())[:2])
    suites.run_suite(spark, inputs, reports, root, resume=True)
    published = suites.current_run(spark, root)

    def look(*_):
        assert suites.current_run(spark, root) == published
        return spark.range(1)

    star, snap = pin_snapshot(spark, read_star(spark, inputs))
    name = os.path.basename(published).rpartition("-")[0]
    suites.write_reports(spark, star, {**reports, "look": (look, ("sales",))}, root, name)
    assert suites.current_run(spark, root) == f"{root}/runs/{name}-1"
    assert os.path.exists(f"{published}/_manifest/_SUCCESS")


def test_reports_are_written_at_the_same_time(spark, inputs, scratch_dir):
    both = threading.Barrier(2, timeout=60)

    def meets(*_):
        both.wait()
        return spark.range(1)

    reports = {"one": (meets, ("sales",)), "other": (meets, ("sales",))}
    manifest = suites.run_suite(spark, inputs, reports, f"{scratch_dir}/suite-at-once", resume=False)
    assert sorted(map(tuple, manifest.collect())) == [("one", 1), ("other", 1)]


def test_totals_are_of_one_run(spark, inputs, scratch_dir, monkeypatch):
    root, reports = f"{scratch_dir}/suite-totals", dict(list(exploration.REPORTS.items())[:3])
    suites.run_suite(spark, inputs, reports, root, resume=False)
    looked, current_run = [], suites.current_run
    monkeypatch.setattr(suites, "current_run", lambda *args: looked.append(args) or current_run(*args))
    assert suites.report_totals(spark, root, list(reports)).count() == 3
    assert len(looked) == 1


def test_rows_of_all_tables_are_counted_in_one_pass(spark, scratch_dir):
    run, sizes = f"{scratch_dir}/suite-counts of a day", {"wide": 5, "empty": 0, "narrow": 2}
    for name, rows in sizes.items():
        frame = spark.range(rows).repartition(3)
        (frame.withColumn("label", F.lit("x")) if name == "wide" else frame).write.parquet(f"{run}/{name}")
    counts = suites.stored_rows(spark, run, list(sizes))
    assert [tuple(r) for r in counts.collect()] == list(sizes.items())
    assert counts.dtypes == [("report_name", "string"), ("row_count", "bigint")]
    assert counts._jdf.queryExecution().optimizedPlan().toString().count("Relation") == 1


def test_reports_of_a_run_share_their_totals(spark, inputs, scratch_dir):
    plans = {}

    def looked_at(name, report):
        def look(*tables):
            rows = report(*tables)
            plans[name] = rows._jdf.queryExecution().optimizedPlan().toString()
            return rows

        return look

    others = ("monthly_trend", "mom_growth", "yoy_growth", "product_margin", "category_share", "revenue_by_category", "overall_kpis")
    shared = {**customers.REPORTS, **{name: suites.DASHBOARD[name] for name in others}}
    reports = {name: (looked_at(name, report), tables) for name, (report, tables) in shared.items()}
    suites.run_suite(spark, inputs, reports, f"{scratch_dir}/suite-shared", resume=False)
    assert [name for name in shared if "InMemoryRelation" not in plans[name]] == []
    star = read_star(spark, inputs)
    later = customers.country_share(star.sales, star.customers)  # nothing is kept beyond the run
    assert "InMemoryRelation" not in later._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("sales", [EDGE_SALES + EDGE_SALES[:7], []])
def test_shared_totals_change_no_report(spark, scratch_dir, sales):
    star, root = make_star(spark, sales=sales), f"{scratch_dir}/suite-of-{len(sales)}"
    tables = {"star": star, "sales": star.sales, "customers": star.customers, "products": star.products}
    suites.write_reports(spark, star, suites.DASHBOARD, root, "edge")
    for name, (report, needs) in suites.DASHBOARD.items():
        alone, stored = report(*(tables[t] for t in needs)), suites.read_report(spark, root, name)
        assert stored.dtypes == alone.dtypes, name
        assert normalise(stored.collect()) == normalise(alone.collect()), name


def test_totals_of_tables_with_and_without_revenue(spark, scratch_dir):
    root = f"{scratch_dir}/suite-revenue"
    tables = {
        "whole": "SELECT * FROM VALUES (1L), (NULL), (41L) AS t(total_revenue)",
        "cents": "SELECT * FROM VALUES (1.25BD), (2.50BD) AS t(total_revenue)",
        "unknown": "SELECT CAST(NULL AS BIGINT) AS total_revenue",
        "empty": "SELECT 1L AS total_revenue WHERE false",
        "other": "SELECT 1 AS total_orders",
    }
    reports = {name: (lambda _, sql=sql: spark.sql(sql), ("sales",)) for name, sql in tables.items()}
    suites.write_reports(spark, make_star(spark), reports, root, "made-up")
    totals = suites.report_totals(spark, root, list(tables))
    got = {r["report_name"]: (r["row_count"], r["revenue_total"]) for r in totals.collect()}
    assert got == {
        "whole": (3, Decimal("42.00")),
        "cents": (2, Decimal("3.75")),
        "unknown": (1, None),
        "empty": (0, None),
        "other": (1, None),
    }
    assert totals._jdf.queryExecution().optimizedPlan().toString().count("Relation") == 3
