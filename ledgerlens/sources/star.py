"""Declared schemas, validation and loading of the three star-schema tables.

The reporting layer receives one fact table of order lines (``fact_sales``) and two
dimensions (``dim_customers``, ``dim_products``).  Nothing is cleaned upstream: every
business column may hold NULLs, the fact may repeat lines and carry keys that no
dimension row has.  The reports are written for exactly that data; the loader only
checks that the columns they use exist with a usable type, and never drops or
repairs rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Namespace that the reporting views live in.
DEFAULT_NAMESPACE = "gold"

FACT_SALES = T.StructType(
    [
        T.StructField("order_number", T.StringType()),
        T.StructField("product_key", T.LongType()),
        T.StructField("customer_key", T.LongType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("shipping_date", T.DateType()),
        T.StructField("due_date", T.DateType()),
        T.StructField("sales_amount", T.LongType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("price", T.LongType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

DIM_CUSTOMERS = T.StructType(
    [
        T.StructField("customer_key", T.LongType()),
        T.StructField("customer_number", T.StringType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("marital_status", T.StringType()),
        T.StructField("birthdate", T.DateType()),
        T.StructField("create_date", T.DateType()),
    ]
)

DIM_PRODUCTS = T.StructType(
    [
        T.StructField("product_key", T.LongType()),
        T.StructField("product_number", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("subcategory", T.StringType()),
        T.StructField("product_line", T.StringType()),
        T.StructField("cost", T.LongType()),
        T.StructField("start_date", T.DateType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "fact_sales": FACT_SALES,
    "dim_customers": DIM_CUSTOMERS,
    "dim_products": DIM_PRODUCTS,
}

#: Columns the reports read.  A table missing one of these, or holding it with an
#: unusable type, is rejected before any report runs.
REQUIRED: dict[str, tuple[str, ...]] = {
    "fact_sales": (
        "order_number",
        "product_key",
        "customer_key",
        "order_date",
        "sales_amount",
        "quantity",
        "price",
    ),
    "dim_customers": (
        "customer_key",
        "first_name",
        "last_name",
        "country",
        "gender",
        "marital_status",
        "birthdate",
    ),
    "dim_products": (
        "product_key",
        "product_name",
        "category",
        "subcategory",
        "product_line",
        "cost",
    ),
}

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_MONEY_COLUMNS = {"sales_amount", "price", "cost"}


class SchemaError(ValueError):
    """A star table lacks a required column or holds it with an unusable type."""


def _accepts(name: str, declared: T.DataType, actual: T.DataType) -> bool:
    if isinstance(declared, T.LongType):
        if isinstance(actual, _INTEGRAL):
            return True
        # Money can have cents.  Sums need ten more digits, and ratios keep six places.
        return (
            name in _MONEY_COLUMNS
            and isinstance(actual, T.DecimalType)
            and actual.scale <= 6
            and actual.precision <= 28
        )
    if isinstance(declared, T.StringType):
        if name == "order_number":
            return isinstance(actual, (T.StringType, *_INTEGRAL))
        return isinstance(actual, T.StringType)
    if isinstance(declared, T.TimestampType):
        return isinstance(actual, (T.TimestampType, T.TimestampNTZType))
    return type(actual) is type(declared)


def validate_table(df: DataFrame, table: str, extra_required: tuple[str, ...] = ()) -> None:
    """Raise :class:`SchemaError` unless ``df`` has every required column of ``table``."""
    declared = {f.name: f.dataType for f in SCHEMAS[table].fields}
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for name in REQUIRED[table] + extra_required:
        if name not in actual:
            problems.append(f"missing column {name}")
        elif not _accepts(name, declared[name], actual[name]):
            problems.append(
                f"column {name} is {actual[name].simpleString()}, "
                f"expected {declared[name].simpleString()}"
            )
    if problems:
        raise SchemaError(f"{table}: " + "; ".join(problems))


def _as_stored(actual: T.DataType) -> bool:
    """Whether a usable column keeps its own type.

    Money with cents stays decimal.  A timestamp without time zone stays one, as two different times can
    be the same moment where clocks change.
    """
    fractional = isinstance(actual, T.DecimalType) and (actual.scale > 0 or actual.precision > 18)
    return fractional or isinstance(actual, T.TimestampNTZType)


def conform(df: DataFrame, table: str) -> DataFrame:
    """Give the declared type to every declared column that the table holds.

    Integral keys and measures widen to ``bigint``, and money in whole decimals converts exactly to
    ``bigint``.  Money with cents and timestamps keep their types.
    Columns that already have the declared type are passed through untouched, so
    filters still reach the Parquet scan.  Extra columns are kept as they are.
    """
    declared = {f.name: f.dataType for f in SCHEMAS[table].fields}
    cols: list[Column] = []
    for f in df.schema.fields:
        target = declared.get(f.name)
        keep = target is None or f.dataType == target or _as_stored(f.dataType)
        cols.append(F.col(f.name) if keep else F.col(f.name).cast(target).alias(f.name))
    return df.select(*cols)


class Star:
    """The three tables of one star schema, as lazy DataFrames.

    A star read from storage loads (and validates) each table the first time a
    report asks for it, so a report over one table never opens the other two.
    """

    _TABLES = {"sales": "fact_sales", "customers": "dim_customers", "products": "dim_products"}

    def __init__(
        self,
        sales: DataFrame | None = None,
        customers: DataFrame | None = None,
        products: DataFrame | None = None,
        namespace: str = DEFAULT_NAMESPACE,
        table_type: str | dict[str, str] = "VIEW",
        root: str | None = None,
        loader: Callable[[str], DataFrame] | None = None,
    ):
        self._frames = {"sales": sales, "customers": customers, "products": products}
        self._loader = loader
        #: Namespace the tables are reported under.
        self.namespace = namespace
        #: ``BASE TABLE`` when the tables were read from storage, ``VIEW`` when they
        #: are derived DataFrames handed in by a caller; by table if they differ.
        self.table_type = table_type
        #: Folder that the tables were read from, if any.
        self.root = root

    def _get(self, role: str) -> DataFrame:
        df = self._frames[role]
        if df is None:
            if self._loader is None:
                raise ValueError(f"star has no {self._TABLES[role]} table")
            df = self._frames[role] = self._loader(self._TABLES[role])
        return df

    @property
    def sales(self) -> DataFrame:
        return self._get("sales")

    @property
    def customers(self) -> DataFrame:
        return self._get("customers")

    @property
    def products(self) -> DataFrame:
        return self._get("products")

    def tables(self) -> dict[str, DataFrame]:
        return {
            "fact_sales": self.sales,
            "dim_customers": self.customers,
            "dim_products": self.products,
        }


def star_from_frames(
    sales: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    namespace: str = DEFAULT_NAMESPACE,
    table_type: str = "VIEW",
) -> Star:
    """Validate and conform three caller-supplied DataFrames."""
    frames = {"fact_sales": sales, "dim_customers": customers, "dim_products": products}
    for name, df in frames.items():
        validate_table(df, name)
    return Star(
        conform(sales, "fact_sales"),
        conform(customers, "dim_customers"),
        conform(products, "dim_products"),
        namespace=namespace,
        table_type=table_type,
    )


def table_path(root: str, table: str) -> str:
    """Location of ``table`` under a folder of ``<table>.parquet`` datasets."""
    return f"{root.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read one star table from ``root`` and validate it against its declared schema."""
    df = spark.read.parquet(table_path(root, table))
    validate_table(df, table)
    return conform(df, table)


def read_star(spark: SparkSession, root: str, namespace: str = DEFAULT_NAMESPACE) -> Star:
    """The star stored under ``root``; each table is read and validated on first use."""
    return Star(
        namespace=namespace,
        table_type="BASE TABLE",
        root=root,
        loader=lambda table: read_table(spark, root, table),
    )


def read_catalog_star(spark: SparkSession, namespace: str = DEFAULT_NAMESPACE) -> Star:
    """The star registered under its table names in a catalog namespace.

    Stored tables and views are read alike.  All three are looked up and validated at once, and
    what else the namespace holds is left alone.
    """
    names = {table: f"{namespace}.{table}" for table in SCHEMAS}
    missing = [name for name in names.values() if not spark.catalog.tableExists(name)]
    if missing:
        raise SchemaError(f"not in the catalog: {', '.join(missing)}")
    star = star_from_frames(*(spark.table(name) for name in names.values()), namespace=namespace)
    kinds = {table: spark.catalog.getTable(name).tableType for table, name in names.items()}
    star.table_type = {t: "VIEW" if kind == "VIEW" else "BASE TABLE" for t, kind in kinds.items()}
    return star


def pin_snapshot(spark: SparkSession, star: Star) -> tuple[Star, str]:
    """Fix the input files of ``star`` and name that snapshot.

    A DataFrame keeps the list of files that it was made with, so files that land later
    cannot leak into a run that has started.  The snapshot id hashes each file's path,
    length and modification time, so a rerun over unchanged inputs gets the same id
    and a rerun over changed inputs a new one.  Spark lists and hashes the files; one
    value comes back, however many there are.
    """
    if star.root is None:
        raise ValueError("only a star that was read from storage can be pinned")
    digests = []
    for name in star.tables():  # reads each table's list of files
        files = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .load(table_path(star.root, name))
        )
        file = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
        digests.append(f"{name} {files.agg(F.count('*'), F.sum(file)).first()}")
    return star, hashlib.sha256("\n".join(digests).encode()).hexdigest()[:16]
