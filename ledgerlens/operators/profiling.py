"""Table and column profiles, and data-quality audits of the star schema.

Each profile is one aggregation pass per table.  Column metadata (names, types,
nullability) comes from the schema and is turned into rows inside Spark with
``stack``, next to the counts, so nothing is collected on the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _union_all(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def profile_tables(
    tables: Mapping[str, DataFrame],
    namespace: str,
    table_type: str | Mapping[str, str] = "BASE TABLE",
) -> DataFrame:
    """One row per table: table_schema, table_name, table_type, row_count.

    ``table_type`` is that of all tables, or a mapping with the type of each.
    """
    types = dict.fromkeys(tables, table_type) if isinstance(table_type, str) else table_type
    rows = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(namespace).alias("table_schema"),
            F.lit(name).alias("table_name"),
            F.lit(types[name]).alias("table_type"),
            "row_count",
        )
        for name, df in tables.items()
    ]
    return _union_all(rows).orderBy("table_name")


def _catalog_tables(spark: SparkSession, namespace: str) -> tuple[dict[str, DataFrame], dict[str, str]]:
    """The tables and views registered in ``namespace`` by name, and the type of each.

    Temporary views, which the catalog also lists, are not part of a namespace and are skipped.
    """
    listed = {
        t.name: "VIEW" if t.tableType == "VIEW" else "BASE TABLE"
        for t in spark.catalog.listTables(namespace)
        if not t.isTemporary
    }
    if not listed:
        raise ValueError(f"namespace {namespace} has no tables")
    return {name: spark.table(f"{namespace}.`{name}`") for name in listed}, listed


def catalog_table_profile(spark: SparkSession, namespace: str) -> DataFrame:
    """:func:`profile_tables` over everything registered in a catalog namespace.

    Managed and external tables are ``BASE TABLE``; views are ``VIEW``.
    """
    tables, types = _catalog_tables(spark, namespace)
    return profile_tables(tables, namespace, types)


def catalog_column_profile(spark: SparkSession, namespace: str) -> DataFrame:
    """:func:`profile_columns` over everything registered in a catalog namespace."""
    return profile_columns(_catalog_tables(spark, namespace)[0])


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per (table, column): data_type, is_nullable, null_count, in column order.

    ``data_type`` is Spark's type name, with or without a time zone 'timestamp'; ``null_count`` counts NULL values only (empty
    strings and placeholders such as ``'n/a'`` are values).
    """
    frames = []
    for name, df in tables.items():
        fields = df.schema.fields
        counts = df.agg(
            *[F.count_if(F.col(f.name).isNull()).alias(f"_n{i}") for i, f in enumerate(fields)]
        )
        entries = ", ".join(
            f"{_sql_string(f.name)}, {_sql_string(f.dataType.simpleString().removesuffix('_ntz'))}, "
            f"{_sql_string('YES' if f.nullable else 'NO')}, {i + 1}, _n{i}"
            for i, f in enumerate(fields)
        )
        frames.append(
            counts.selectExpr(
                f"stack({len(fields)}, {entries}) "
                "as (column_name, data_type, is_nullable, ordinal_position, null_count)"
            ).select(
                F.lit(name).alias("table_name"),
                "column_name",
                "data_type",
                "is_nullable",
                F.col("ordinal_position").cast("int").alias("ordinal_position"),
                F.col("null_count").cast("bigint").alias("null_count"),
            )
        )
    return (
        _union_all(frames)
        .orderBy("table_name", "ordinal_position")
        .drop("ordinal_position")
    )


def orphan_audit(sales: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Lines whose ``key`` is NULL or missing from ``dimension``.

    Columns: null_lines, orphan_lines, orphan_keys, orphan_revenue.  Lines are first
    counted per key (map-side combined), so only one row per key meets the dimension.
    """
    per_key = sales.groupBy(key).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("sales_amount").alias("revenue")
    )
    known = dimension.select(F.col(key)).where(F.col(key).isNotNull()).distinct()
    tagged = per_key.join(known.withColumn("_known", F.lit(True)), key, "left")
    orphan = F.col(key).isNotNull() & F.col("_known").isNull()
    return tagged.agg(
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("lines"))), F.lit(0))
        .cast("bigint")
        .alias("null_lines"),
        F.coalesce(F.sum(F.when(orphan, F.col("lines"))), F.lit(0)).cast("bigint").alias("orphan_lines"),
        F.count(F.when(orphan, F.col(key))).cast("bigint").alias("orphan_keys"),
        F.sum(F.when(orphan, F.col("revenue"))).alias("orphan_revenue"),
    )


def duplicate_audit(df: DataFrame, amount: str = "sales_amount") -> DataFrame:
    """Exact repeats of whole rows: total, distinct and repeated lines, repeated revenue.

    Rows compare on every column with NULL equal to NULL.  A row present ``k`` times
    adds ``k - 1`` repeated lines and ``(k - 1) * amount`` of repeated revenue.  The
    grouping on all columns is map-side combined, so a heavily repeated row costs one
    row per task in the shuffle.
    """
    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return copies.agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).cast("bigint").alias("total_lines"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_lines"),
        F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0)).cast("bigint").alias("repeated_lines"),
        F.coalesce(
            F.sum(F.when(F.col(amount).isNotNull(), (F.col("_copies") - 1) * F.col(amount))),
            F.lit(0),
        ).alias("repeated_revenue"),
    )


def key_audit(dimension: DataFrame, key: str, table_name: str) -> DataFrame:
    """Whether ``key`` is present and unique in ``dimension``.

    Columns: table_name, row_count, null_keys, distinct_keys, repeated_keys, key_ok.
    """
    per_key = dimension.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    return per_key.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("row_count"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("_rows"))), F.lit(0))
        .cast("bigint")
        .alias("null_keys"),
        F.count(key).cast("bigint").alias("distinct_keys"),
        F.count_if(F.col(key).isNotNull() & (F.col("_rows") > 1)).cast("bigint").alias("repeated_keys"),
    ).select(
        F.lit(table_name).alias("table_name"),
        "row_count",
        "null_keys",
        "distinct_keys",
        "repeated_keys",
        ((F.col("null_keys") == 0) & (F.col("repeated_keys") == 0)).alias("key_ok"),
    )
