"""Schema checks on the star tables: missing or mistyped columns fail early."""

from __future__ import annotations

import pytest

from ledgerlens.sources import SchemaError, star_from_frames
from tests.conftest import CUSTOMERS_SCHEMA, EDGE_CUSTOMERS, EDGE_PRODUCTS, EDGE_SALES, PRODUCTS_SCHEMA


def _frames(spark, sales_schema, sales_rows=EDGE_SALES):
    return (
        spark.createDataFrame(sales_rows, sales_schema),
        spark.createDataFrame(EDGE_CUSTOMERS, CUSTOMERS_SCHEMA),
        spark.createDataFrame(EDGE_PRODUCTS, PRODUCTS_SCHEMA),
    )


def test_missing_column_is_rejected(spark):
    rows = [r[:6] for r in EDGE_SALES]
    schema = ("order_number string, product_key bigint, customer_key bigint, order_date date, "
              "sales_amount bigint, quantity bigint")
    with pytest.raises(SchemaError, match="missing column price"):
        star_from_frames(*_frames(spark, schema, rows))


def test_mistyped_column_is_rejected(spark):
    rows = [(r[0], r[1], r[2], str(r[3]), *r[4:]) for r in EDGE_SALES]
    schema = ("order_number string, product_key bigint, customer_key bigint, order_date string, "
              "sales_amount bigint, quantity bigint, price bigint")
    with pytest.raises(SchemaError, match="order_date is string"):
        star_from_frames(*_frames(spark, schema, rows))


def test_narrow_integers_and_integral_decimals_widen(spark):
    from decimal import Decimal

    rows = [(1, 10, 1, r[3], Decimal(r[4]) if r[4] is not None else None, r[5], r[6]) for r in EDGE_SALES]
    schema = ("order_number int, product_key int, customer_key int, order_date date, "
              "sales_amount decimal(12,0), quantity int, price bigint")
    star = star_from_frames(*_frames(spark, schema, rows))
    types = {f.name: f.dataType.simpleString() for f in star.sales.schema.fields}
    assert types == {
        "order_number": "string", "product_key": "bigint", "customer_key": "bigint",
        "order_date": "date", "sales_amount": "bigint", "quantity": "bigint", "price": "bigint",
    }


def test_money_with_cents_stays_decimal(spark):
    from decimal import Decimal

    rows = [(*r[:4], Decimal("1.50"), *r[5:]) for r in EDGE_SALES]
    schema = ("order_number string, product_key bigint, customer_key bigint, order_date date, "
              "sales_amount decimal(12,2), quantity bigint, price bigint")
    star = star_from_frames(*_frames(spark, schema, rows))
    assert star.sales.schema["sales_amount"].dataType.simpleString() == "decimal(12,2)"


def test_inexact_money_is_rejected(spark):
    rows = [(*r[:4], 1.5, *r[5:]) for r in EDGE_SALES]
    schema = ("order_number string, product_key bigint, customer_key bigint, order_date date, "
              "sales_amount double, quantity bigint, price bigint")
    with pytest.raises(SchemaError, match="sales_amount is double"):
        star_from_frames(*_frames(spark, schema, rows))


def test_stored_tables_read_with_declared_types(spark, data_root):
    from ledgerlens.sources import read_star

    star = read_star(spark, f"{data_root}/sf0.001")
    assert star.sales.schema["loaded_at"].dataType.simpleString() == "timestamp_ntz"
    assert star.table_type == "BASE TABLE"
