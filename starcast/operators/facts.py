"""Join orders, customers, reviews, items, products and sellers into fact rows.

Broadcasts are not forced: Spark broadcasts a side only if it estimates it to be small. Otherwise adaptive query
execution (AQE) splits skewed partitions. AQE only does so if the next step does not reuse the join's partitioning,
so no join here is directly followed by a join or aggregation on the same key.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    row_number,
    sequence,
)

from starcast.columns import (
    CUSTOMER,
    DATE_STRING_COLUMNS,
    TIMESTAMP_COLUMNS,
    DURATION_COLUMNS,
    FACT_COLUMNS,
    SCORE,
    STATE,
)
from starcast.functions.dates import days_between, parse_timestamp
from starcast.functions.evaluation import with_pushdown_barrier
from starcast.functions.numbers import finite_or_null
from starcast.operators.narrowing import (
    with_lookup_hint,
    should_bloom_filter,
    prefilter_for_join,
    bloom_prefilter,
)
from starcast.sources.shop import Shop
from starcast.storage.scratch import materialize


def with_durations(df: DataFrame) -> DataFrame:
    """Add the three parsed timestamps and their signed differences in days. "Delivery" means the carrier hand-off."""
    parsed = {
        name: parse_timestamp(col(raw_col))
        for name, raw_col in zip(TIMESTAMP_COLUMNS, DATE_STRING_COLUMNS)
    }
    with_timestamps = df.select("*", with_pushdown_barrier(**parsed))
    approved, carrier, estimated = map(col, TIMESTAMP_COLUMNS)
    return with_timestamps.withColumns(
        {
            "days_pay_delivery": days_between(approved, carrier),
            "days_expec_del_vs_actual_del": days_between(carrier, estimated),
            "days_pay_expect": days_between(estimated, approved),
        }
    )


def with_finite_price(df: DataFrame) -> DataFrame:
    return df.withColumn("price", finite_or_null(col("price")))


def join_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    return orders.join(with_lookup_hint(customers), "customer_id", "left")


def join_products(items: DataFrame, products: DataFrame) -> DataFrame:
    return with_finite_price(items).join(
        with_lookup_hint(products), "product_id", "left"
    )


def join_sellers(items: DataFrame, sellers: DataFrame) -> DataFrame:
    return items.join(sellers, "seller_id", "left")


def orders_without_children(orders: DataFrame, children: DataFrame) -> DataFrame:
    """Return the orders with no matching row in ``children``, such as reviews or items."""
    return orders.join(children.select("order_id").distinct(), "order_id", "left_anti")


def _pad_missing_orders(children: DataFrame, orders: DataFrame) -> DataFrame:
    """Pad ``children`` with a row of nulls for each unmatched order, so an inner join acts as a left join.

    Spark can split a skewed order's rows across tasks in an inner join, but not on the right side of a left join.
    """
    unmatched_orders = orders_without_children(
        orders.select("order_id").distinct(), children
    )
    return children.unionByName(unmatched_orders, allowMissingColumns=True)


def _join_items(reviewed_orders: DataFrame, shop: Shop) -> DataFrame:
    # Join customers between the two order_id joins: AQE only handles skew in the first of adjacent joins on a key.
    items = _pad_missing_orders(join_products(shop.items, shop.products), shop.orders)
    return join_customers(reviewed_orders, shop.customers).join(items, "order_id")


def fact_rows(shop: Shop, timed: bool = False) -> DataFrame:
    """Return one row per combination of order, review and item, with nulls where there is no match."""
    orders = with_durations(shop.orders) if timed else shop.orders
    facts = _join_items(
        orders.join(_pad_missing_orders(shop.reviews, shop.orders), "order_id"), shop
    )
    return facts.select(*FACT_COLUMNS, *(DURATION_COLUMNS if timed else ()))


def weighted_fact_rows(shop: Shop, by: Sequence[str] = ()) -> DataFrame:
    """Return fact rows with timestamps and durations, each representing ``n_copies`` identical rows.

    Reviews are pre-aggregated by order and score, so reviews with the same score do not fan out the order's items.
    ``by`` lists extra review columns to group by.
    """
    review_counts = shop.reviews.groupBy("order_id", SCORE, *by).agg(
        count("*").alias("n_reviews")
    )
    facts = _join_items(
        with_durations(shop.orders).join(review_counts, "order_id", "left"), shop
    )
    n_copies = coalesce("n_reviews", lit(1)).alias("n_copies")
    return facts.select(
        *FACT_COLUMNS, *TIMESTAMP_COLUMNS, *DURATION_COLUMNS, *by, n_copies
    )


def first_fact_rows(shop: Shop, n: int = 5) -> DataFrame:
    """Return the first ``n`` fact rows sorted by order, product, seller, score and price, numbered in ``row_no``."""
    # Every order has a fact row, so only the first n orders need to be joined.
    first_ids = broadcast(shop.orders.select("order_id").orderBy("order_id").limit(n))
    orders, reviews, items = (
        df.join(first_ids, "order_id", "left_semi")
        for df in (shop.orders, shop.reviews, shop.items)
    )
    weighted = weighted_fact_rows(
        shop._replace(orders=orders, reviews=reviews, items=items)
    )
    sort_keys = dict.fromkeys(
        ("order_id", "product_id", "seller_id", SCORE, "price", *FACT_COLUMNS)
    )
    sort_order = [asc_nulls_last(name) for name in sort_keys]
    return (
        weighted.orderBy(*sort_order)
        .limit(n)
        .withColumn("copy", explode(sequence(lit(1), least("n_copies", lit(n)))))
        .select(
            row_number().over(Window.orderBy(*sort_order)).alias("row_no"),
            *FACT_COLUMNS
        )
        .filter(col("row_no") <= n)
    )


def build_order_context(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the order-level model inputs: customer, state and durations."""
    return join_customers(with_durations(orders), customers).select(
        "order_id", CUSTOMER, STATE, *DURATION_COLUMNS
    )


def _unreviewed_orders(shop: Shop) -> DataFrame:
    """Materialize the orders without a review. For a large table, only the IDs are shuffled to find them."""
    if not should_bloom_filter(shop.orders):
        return materialize(orders_without_children(shop.orders, shop.reviews))
    ids = materialize(
        orders_without_children(shop.orders.select("order_id"), shop.reviews),
        compact=True,
    )
    return materialize(
        bloom_prefilter(shop.orders, ids, "order_id").join(
            ids, "order_id", "left_semi"
        ),
        compact=True,
    )


def unreviewed_items(shop: Shop) -> DataFrame:
    """Return the deduplicated items of unreviewed orders, with their order context. Items must have ``item_no``."""
    # Most orders are reviewed. Materialize the rest to prefilter items and customers before any further shuffle.
    orders = _unreviewed_orders(shop)
    items = bloom_prefilter(shop.items, orders, "order_id").join(
        orders.select("order_id"), "order_id", "left_semi"
    )
    customers = bloom_prefilter(shop.customers, orders, "customer_id")
    context = build_order_context(
        orders, prefilter_for_join(customers, orders, "customer_id")
    )
    return join_products(
        materialize(items, compact=True).distinct(), shop.products
    ).join(context, "order_id")
