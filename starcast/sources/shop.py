"""Schemas and batch and streaming readers for the shop's Parquet tables."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starcast.columns import CUSTOMER, DATE_STRING_COLUMNS, SCORE, STATE
from starcast.session import run_concurrently
from starcast.storage.files import Location
from starcast.storage.tables import Table

_DATES = dict.fromkeys(DATE_STRING_COLUMNS, "string")

# Required columns and types for each source table. Other columns are ignored.
SCHEMAS = {
    "shop_orders": {"order_id": "string", "customer_id": "string", **_DATES},
    "shop_customers": {
        "customer_id": "string",
        CUSTOMER: "string",
        "customer_city": "string",
        STATE: "string",
    },
    "shop_reviews": {"order_id": "string", SCORE: "int"},
    "shop_order_items": {
        "order_id": "string",
        "product_id": "string",
        "seller_id": "string",
        "price": "double",
    },
    "shop_products": {
        "product_id": "string",
        "product_category_name": "string",
        "product_photos_qty": "int",
    },
    "shop_sellers": {
        "seller_id": "string",
        "seller_city": "string",
        "seller_state": "string",
    },
    "score_requests": {
        "request_id": "bigint",
        "requested_at": "timestamp_ntz",
        CUSTOMER: "string",
        STATE: "string",
        "product_photos_qty": "int",
        "price": "double",
        **_DATES,
    },
    "request_reviews": {
        "feedback_id": "bigint",
        "request_id": "bigint",
        SCORE: "int",
        "answered_at": "timestamp_ntz",
    },
    "csv_files": {"file_id": "bigint", "feed": "string", "csv_text": "string"},
}

# Source table names, in the same order as the fields of Shop.
SHOP_TABLES = (
    "shop_orders",
    "shop_customers",
    "shop_reviews",
    "shop_order_items",
    "shop_products",
)


class Shop(NamedTuple):
    """The five source tables used to build the fact table."""

    orders: DataFrame
    customers: DataFrame
    reviews: DataFrame
    items: DataFrame
    products: DataFrame


class MissingColumnError(ValueError):
    """Raised when a source table is missing a required column."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, **further_columns: str
) -> DataFrame:
    """Read a source table's declared columns, plus any extra columns given as ``name="type"``.

    ``data_dir`` either contains ``<name>.parquet`` or is the output directory of a CSV load.
    """
    schema = SCHEMAS[name] | further_columns
    loaded_table = Table(Location(spark, data_dir) / name)
    df = (
        loaded_table.read()
        if loaded_table.exists()
        else spark.read.parquet(table_path(data_dir, name))
    )
    missing = [column for column in schema if column not in df.columns]
    if missing:
        raise MissingColumnError(
            f"{name} lacks {', '.join(missing)}; it has {', '.join(df.columns)}"
        )
    return df.select(*(col(column).cast(dtype) for column, dtype in schema.items()))


def read_shop(spark: SparkSession, data_dir: str) -> Shop:
    return Shop(
        *run_concurrently(
            spark, [partial(read_table, spark, data_dir, name) for name in SHOP_TABLES]
        )
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = 1000,
    **further_columns: str,
) -> DataFrame:
    """Read a source table as a stream that picks up new Parquet files."""
    schema = ", ".join(
        f"{column} {dtype}"
        for column, dtype in (SCHEMAS[name] | further_columns).items()
    )
    # The streaming file source accepts a single-file table only if its path is a glob pattern.
    glob_pattern = table_path(data_dir, f"{{{name}}}")
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(glob_pattern)
    )
