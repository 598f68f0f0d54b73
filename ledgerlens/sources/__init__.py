"""Loading and validating the star-schema tables."""

from ledgerlens.sources.star import (
    DEFAULT_NAMESPACE,
    DIM_CUSTOMERS,
    DIM_PRODUCTS,
    FACT_SALES,
    REQUIRED,
    SCHEMAS,
    SchemaError,
    Star,
    conform,
    pin_snapshot,
    read_catalog_star,
    read_star,
    read_table,
    star_from_frames,
    table_path,
    validate_table,
)

__all__ = [
    "DEFAULT_NAMESPACE",
    "DIM_CUSTOMERS",
    "DIM_PRODUCTS",
    "FACT_SALES",
    "REQUIRED",
    "SCHEMAS",
    "SchemaError",
    "Star",
    "conform",
    "pin_snapshot",
    "read_catalog_star",
    "read_star",
    "read_table",
    "star_from_frames",
    "table_path",
    "validate_table",
]
