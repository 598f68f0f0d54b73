"""Shared fixtures: one local Spark session and the folder of stored test tables.

The tables live in the folder named by the TEST_DATA_DIR environment variable, which
holds ``sf0.001``, ``sf0.01`` and ``sf0.1``; ``odd`` beside them is a small copy with
NULLs, repeated rows and repeated keys.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import duckdb
import pytest

from ledgerlens.session import build_session
from ledgerlens.sources import star_from_frames


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session(
        "local[4]",
        app_name="ledgerlens-tests",
        conf={
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.enabled": "false",
            "spark.checkpoint.dir": f"{scratch}/checkpoints",
            "spark.sql.warehouse.dir": f"{scratch}/warehouse",
            "spark.ledgerlens.reports.dir": f"{scratch}/reports",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def duck_connection(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with the star tables of ``folder`` registered as views under their names."""
    con = duckdb.connect()
    for t in ("fact_sales", "dim_customers", "dim_products"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def normalise(rows) -> list[tuple]:
    """Rows as sorted tuples with floats at a fixed precision, for order-free comparison."""
    return sorted(
        (tuple(f"{v:.6f}" if isinstance(v, float) else v for v in r) for r in rows), key=repr
    )


D = dt.date

#: Small hand-made star covering NULL keys, unknown keys, namesakes, NULL dimension
#: attributes, zero revenue and a missing quantity (made up for the tests).
EDGE_CUSTOMERS = [
    (1, "Ada", "Stone", "DE", "Female", "Married", D(2001, 12, 31)),
    (2, "Ben", None, "US", "Male", "Single", D(1959, 6, 15)),
    (3, "Ada", "Stone", "DE", None, "Single", None),
    (4, "Cy", "Reed", None, "n/a", "Married", D(2002, 1, 1)),
]
EDGE_PRODUCTS = [
    (10, "Desk", "Office", "Oak", "A", 1250),
    (11, "Desk", "Office", "Pine", "B", 400),
    (12, "Lamp", "Home", "Light", None, None),
    (13, "Hook", "Home", "Wall", "C", 5),
    (14, "Bell", "Home", "Wall", "C", 3),
    (15, "Vase", "Home", "Decor", "C", 9),
]
EDGE_SALES = [
    ("1", 10, 1, D(2023, 1, 31), 2500, 1, 2500),
    ("1", 12, 1, D(2023, 1, 31), 1, 1, 1),
    ("2", 10, 1, D(2024, 1, 1), 2500, 1, 2500),
    ("3", 11, 2, D(2023, 3, 31), 500, 2, 250),
    ("4", 11, 2, D(2023, 9, 1), 500, None, 500),
    ("5", 13, 3, D(2023, 2, 5), 0, 2, 0),
    ("6", 12, 3, D(2023, 8, 6), 1001, 1, 1001),
    ("7", 99, 98, None, 70, 1, 70),
    ("8", 12, 97, D(2024, 1, 1), 30, 1, 30),
    (None, 14, None, D(2024, 1, 1), None, 1, None),
]

SALES_SCHEMA = (
    "order_number string, product_key bigint, customer_key bigint, order_date date, "
    "sales_amount bigint, quantity bigint, price bigint"
)
CUSTOMERS_SCHEMA = (
    "customer_key bigint, first_name string, last_name string, country string, "
    "gender string, marital_status string, birthdate date"
)
PRODUCTS_SCHEMA = (
    "product_key bigint, product_name string, category string, subcategory string, "
    "product_line string, cost bigint"
)


def make_star(spark, sales=EDGE_SALES, customers=EDGE_CUSTOMERS, products=EDGE_PRODUCTS):
    return star_from_frames(
        spark.createDataFrame(sales, SALES_SCHEMA),
        spark.createDataFrame(customers, CUSTOMERS_SCHEMA),
        spark.createDataFrame(products, PRODUCTS_SCHEMA),
    )


@pytest.fixture(scope="session")
def edge(spark):
    return make_star(spark)
