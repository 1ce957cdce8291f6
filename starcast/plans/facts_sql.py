"""DuckDB reference queries for :mod:`starcast.plans.facts`."""


def _parse_timestamp(column: str) -> str:
    trimmed = f"trim({column}, ' ')"
    return f"""
        CASE WHEN regexp_full_match({trimmed}, '\\d{{4}}-\\d\\d-\\d\\d([ T]([01]\\d|2[0-3]):[0-5]\\d:[0-5]\\d)?')
              AND year(try_cast({trimmed} AS TIMESTAMP)) BETWEEN 1678 AND 2261
             THEN try_cast({trimmed} AS TIMESTAMP) END"""


def with_durations(table: str) -> str:
    """Build a query that adds parsed timestamps and durations to a table with the three date string columns."""
    return f"""
    SELECT *,
           date_diff('second', approved_at, carrier_at) / 86400 AS days_pay_delivery,
           date_diff('second', carrier_at, estimated_at) / 86400 AS days_expec_del_vs_actual_del,
           date_diff('second', estimated_at, approved_at) / 86400 AS days_pay_expect
    FROM (SELECT *,
                 {_parse_timestamp("order_approved_at")} AS approved_at,
                 {_parse_timestamp("order_delivered_carrier_date")} AS carrier_at,
                 {_parse_timestamp("order_estimated_delivery_date")} AS estimated_at
          FROM {table})"""


ORDER_FACT_TABLE = """
    SELECT customer_unique_id, customer_city, customer_state, product_photos_qty, order_id,
           order_approved_at, order_delivered_carrier_date, order_estimated_delivery_date,
           review_score, seller_id, CASE WHEN isfinite(price) THEN price END AS price,
           product_category_name, product_id
    FROM shop_orders
    LEFT JOIN shop_customers USING (customer_id)
    LEFT JOIN shop_reviews USING (order_id)
    LEFT JOIN shop_order_items USING (order_id)
    LEFT JOIN shop_products USING (product_id)"""

FACT_PREVIEW = f"""
    SELECT row_number() OVER (ORDER BY order_id, product_id NULLS LAST, seller_id NULLS LAST,
                              review_score NULLS LAST, price NULLS LAST)::INT AS row_no, *
    FROM ({ORDER_FACT_TABLE})
    QUALIFY row_no <= 5"""

ITEM_SELLER_DETAILS = """
    SELECT order_id, item_no, product_id, seller_id, CASE WHEN isfinite(price) THEN price END AS price,
           product_category_name, product_photos_qty, seller_city, seller_state
    FROM shop_order_items
    LEFT JOIN shop_products USING (product_id)
    LEFT JOIN shop_sellers USING (seller_id)"""

DELIVERY_DURATIONS = f"""
    SELECT order_id, approved_at, carrier_at, estimated_at,
           days_pay_delivery, days_expec_del_vs_actual_del, days_pay_expect
    FROM ({with_durations("shop_orders")})"""
