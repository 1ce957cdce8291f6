"""Jobs that join and enrich the source tables."""

from pyspark.sql import DataFrame, SparkSession

from starcast.columns import TIMESTAMP_COLUMNS, DURATION_COLUMNS
from starcast.operators.facts import (
    fact_rows,
    first_fact_rows,
    join_products,
    join_sellers,
    with_durations,
)
from starcast.sources.shop import read_shop, read_table
from starcast.storage.scratch import releases_intermediates
from starcast.storage.tables import Table, output_folder

__all__ = [
    "delivery_durations",
    "fact_preview",
    "item_seller_details",
    "order_fact_table",
]


@releases_intermediates
def order_fact_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one fact row per combination of order, review and item, enriched with customer and product columns."""
    return Table(output_folder(spark, out_dir) / "facts").replace(
        fact_rows(read_shop(spark, data_dir))
    )


def fact_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic five-row preview of the fact table, as a quick check of the joins."""
    return first_fact_rows(read_shop(spark, data_dir))


def item_seller_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every order item with its product's category and photo count and its seller's city and state."""
    items = read_table(spark, data_dir, "shop_order_items", item_no="int")
    products = read_table(spark, data_dir, "shop_products")
    sellers = read_table(spark, data_dir, "shop_sellers")
    return join_sellers(join_products(items, products), sellers).select(
        "order_id",
        "item_no",
        "product_id",
        "seller_id",
        "price",
        "product_category_name",
        "product_photos_qty",
        "seller_city",
        "seller_state",
    )


def delivery_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each order's approval, carrier handoff and estimated delivery dates and derive signed durations in days."""
    return with_durations(read_table(spark, data_dir, "shop_orders")).select(
        "order_id", *TIMESTAMP_COLUMNS, *DURATION_COLUMNS
    )
