"""Clean lines and quarantine, catalog tables, and reports on money with cents."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import catalog_column_profile, catalog_table_profile
from ledgerlens.plans import cleaning, customers, exploration, products, suites, trends
from ledgerlens.sources import SchemaError, read_catalog_star, read_star, star_from_frames
from tests.conftest import EDGE_SALES, make_star, normalise

D = dt.date


def outcomes(frame):
    return {r["outcome"]: (r["line_count"], r["total_revenue"]) for r in frame.collect()}


def test_each_line_has_one_outcome(spark, scratch_dir):
    good = ("1", 10, 1, D(2024, 1, 1), 100, 1, None)
    lines = [
        good, good, good, ("1", 10, 1, D(2024, 1, 1), 101, 1, None), ("2", 10, 1, D(1900, 1, 1), -5, -1, 5),
        (None, None, 1, None, 7, 1, 7), ("3", None, 99, D(2024, 1, 1), 8, 1, 8), ("4", 10, 99, D(2024, 1, 1), 9, 1, 9),
        ("5", 77, 99, D(2024, 1, 1), None, 1, 9), ("6", 77, 99, D(2024, 1, 1), 3, 1, 9), (None,) * 7, (None,) * 7,
    ]
    star, root = make_star(spark, sales=lines), f"{scratch_dir}/clean"
    got = outcomes(cleaning.publish_clean_sales(spark, star.sales, star.customers, star.products, root))
    assert got == {
        "repeated": (3, 200), "accepted": (3, 196), "null_order_number": (2, 7), "null_product_key": (1, 8),
        "unknown_customer_key": (1, 9), "null_sales_amount": (1, None), "unknown_product_key": (1, 3),
    }
    clean = cleaning.read_clean_sales(spark, root)
    assert clean.schema == star.sales.schema
    assert cleaning.read_quarantine(spark, root).where("outcome = 'repeated'").count() == 3
    # A second run over the clean lines accepts them all and replaces both tables.
    again = cleaning.publish_clean_sales(spark, clean, star.customers, star.products, root)
    assert outcomes(again) == {"accepted": (3, 196)}
    assert cleaning.read_clean_sales(spark, root).count() == 3
    assert cleaning.read_quarantine(spark, root).count() == 0
    assert cleaning.read_quarantine(spark, root).columns == [*star.sales.columns, "outcome"]
    nothing = cleaning.publish_clean_sales(spark, clean.limit(0), star.customers, star.products, root)
    assert nothing.count() == cleaning.read_clean_sales(spark, root).count() == 0


def test_many_copies_of_one_line(spark, monkeypatch):
    monkeypatch.setattr(cleaning, "COPIES", 7)
    star = make_star(spark, sales=[EDGE_SALES[0]] * 50 + [EDGE_SALES[1]] * 8 + EDGE_SALES[2:])
    got = cleaning.sort_out(star.sales, star.customers, star.products).where("outcome = 'repeated'")
    assert sorted(r["count"] for r in got.groupBy("product_key").count().collect()) == [7, 49]


@pytest.fixture()
def gold(spark, data_root):
    """The small star in the catalog: one stored table, two views, and a table that isn't part of it."""
    folder = f"{data_root}/sf0.001"
    spark.sql("CREATE NAMESPACE IF NOT EXISTS gold")
    spark.read.parquet(f"{folder}/dim_products.parquet").write.mode("overwrite").saveAsTable("gold.dim_products")
    for table in ("fact_sales", "dim_customers"):
        spark.sql(f"CREATE OR REPLACE VIEW gold.{table} AS SELECT * FROM parquet.`{folder}/{table}.parquet`")
    spark.range(3).write.mode("overwrite").saveAsTable("gold.notes")
    return folder


def test_catalog_refresh_publishes_tables(spark, gold, scratch_dir):
    names = ("table_inventory", "customer_count", "customer_age_range", "monthly_trend", "top_products")
    reports = {name: suites.DASHBOARD[name] for name in names}
    refresh = lambda **more: suites.catalog_refresh(
        spark, reports=reports, output_root=f"{scratch_dir}/catalog", **more
    ).collect()
    first = refresh()
    assert [(r.table_schema, r.table_name, r.column_count) for r in first] == [
        ("reports", name, n) for name, n in zip(names, (4, 1, 3, 7, 2), strict=True)
    ]
    stored = normalise(trends.monthly_trend_job(spark, gold).collect())
    assert normalise(spark.sql("SELECT * FROM reports.monthly_trend").collect()) == normalise(stored) and first[3].row_count == len(stored)
    types = {r.table_name: r.table_type for r in spark.table("reports.table_inventory").collect()}
    assert types == {"fact_sales": "VIEW", "dim_customers": "VIEW", "dim_products": "BASE TABLE"}
    youngest = spark.table("reports.customer_age_range").first()["min_age"]
    # Later runs replace the rows, also when the inputs have changed.
    spark.sql("CREATE OR REPLACE VIEW gold.dim_customers AS SELECT * FROM "
              f"parquet.`{gold}/dim_customers.parquet` WHERE customer_key <= 7")  # fmt: skip
    assert refresh() == first
    assert spark.table("reports.customer_count").first()[0] == 7
    refresh(as_of=D(2036, 1, 1))
    assert spark.table("reports.customer_age_range").first()["min_age"] >= youngest + 10


def test_incomplete_namespace_fails_before_writing(spark, scratch_dir):
    import os

    spark.sql("CREATE NAMESPACE IF NOT EXISTS partly")
    spark.range(1).write.mode("overwrite").saveAsTable("partly.fact_sales")
    with pytest.raises(SchemaError, match="partly.dim_customers, partly.dim_products"):
        suites.catalog_refresh(spark, source="partly", output_root=f"{scratch_dir}/partly")
    for table in ("dim_customers", "dim_products"):
        spark.range(1).write.mode("overwrite").saveAsTable(f"partly.{table}")
    with pytest.raises(SchemaError, match="missing column"):
        suites.catalog_refresh(spark, source="partly", output_root=f"{scratch_dir}/partly")
    assert not os.path.exists(f"{scratch_dir}/partly")


def test_profiles_of_a_namespace(spark, gold):
    star = read_catalog_star(spark)
    tables = [tuple(r) for r in catalog_table_profile(spark, "gold").collect()]
    assert tables == [
        ("gold", "dim_customers", "VIEW", star.customers.count()),
        ("gold", "dim_products", "BASE TABLE", star.products.count()),
        ("gold", "fact_sales", "VIEW", star.sales.count()),
        ("gold", "notes", "BASE TABLE", 3),
    ]
    columns = [tuple(r) for r in catalog_column_profile(spark, "gold").collect()]
    assert columns[-1] == ("notes", "id", "bigint", "YES", 0)
    assert columns[:-1] == [tuple(r) for r in exploration.column_inventory_job(spark, gold).collect()]


@pytest.fixture()
def cents(spark, edge):
    """The hand-made star with a hundredth of its amounts."""
    money = lambda frame, *names: frame.withColumns(
        {c: (F.col(c) / F.lit(Decimal(100))).cast("decimal(19,2)") for c in names}
    )
    return star_from_frames(money(edge.sales, "sales_amount", "price"), edge.customers, money(edge.products, "cost"))


def test_reports_keep_cents(cents):
    monthly = {(r.order_year, r.order_month): r for r in trends.mom_growth(cents.sales).collect()}
    assert monthly[2023, 1].total_revenue == Decimal("25.01")
    assert (monthly[2023, 3].mom_change, monthly[2023, 3].mom_growth_pct) == (Decimal("5.00"), None)
    assert monthly[2024, 1].mom_change == Decimal("20.30")
    kpis = exploration.overall_kpis(cents.sales).first()
    assert kpis.total_revenue == Decimal("71.02") and float(kpis.avg_unit_price) == pytest.approx(68.52 / 9, abs=1e-5)
    margin = {r.product_key: r for r in products.product_margin(cents.sales, cents.products).collect()}
    assert (margin[10].total_profit, margin[10].profit_margin_pct) == (Decimal("25.00"), 50.0)
    assert (margin[13].total_profit, margin[13].profit_margin_pct) == (Decimal("-0.10"), None)
    best = customers.customer_ranking(cents.sales, cents.customers).first()
    assert (best.customer_key, best.total_revenue) == (1, Decimal("50.01"))
    lines = {r.weekday_number: r for r in trends.weekday_revenue(cents.sales).collect()}
    assert lines[3].total_revenue == Decimal("25.01") and lines[3].avg_revenue_per_day == 12.51
    # Limits apply to the amounts as they are: nobody has spent more than 1000.
    segments = customers.segment_summary(cents.sales, cents.customers).collect()
    assert [(r.customer_segment, r.total_revenue) for r in segments] == [("New", Decimal("71.02"))]


def test_totals_are_a_hundredth(spark, edge, cents, scratch_dir):
    names = ["revenue_by_country", "subcategory_share", "running_revenue", "customer_count", "top_products"]
    reports, found = {name: suites.DASHBOARD[name] for name in names}, []
    for star, folder in ((edge, "whole"), (cents, "cents")):
        root = f"{scratch_dir}/totals-{folder}"
        suites.write_reports(spark, star, reports, root, "run", resume=False)
        found.append([tuple(r) for r in suites.report_totals(spark, root, names).collect()])
    whole, parts = found
    assert parts == [(name, n, total and total / 100) for name, n, total in whole]
    assert dict((name, total) for name, _, total in parts)["revenue_by_country"] == Decimal("71.02")


def test_equal_local_times_are_not_merged(spark, data_root):
    """Two lines an hour apart that show the same moment where clocks are set forward."""
    from ledgerlens.operators import duplicate_audit

    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        stored = spark.read.parquet(f"{data_root}/sf0.001/fact_sales.parquet").limit(1)
        times = [F.lit(f"2024-03-10 0{h}:30:00").cast("timestamp_ntz") for h in (2, 3)]
        lines = stored.withColumn("loaded_at", F.explode(F.array(*times)))
        other = read_star(spark, f"{data_root}/sf0.001")
        audit = duplicate_audit(star_from_frames(lines, other.customers, other.products).sales).first()
        assert (audit.total_lines, audit.repeated_lines) == (2, 0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
