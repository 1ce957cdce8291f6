"""DuckDB reference queries for the non-approximate jobs in :mod:`starcast.plans.audits`."""

from starcast.columns import DATE_STRING_COLUMNS, TIMESTAMP_COLUMNS, FACT_COLUMNS
from starcast.plans.cohort_sql import COHORT_CTES

SOURCE_KEY_AUDIT = " UNION ALL ".join(
    f"""
    SELECT '{relationship}' AS link, count(*) AS n_rows, count(DISTINCT {key}) AS n_keys,
           (SELECT count(*) FROM {child} ANTI JOIN {parent} USING ({key})) AS n_orphan_rows,
           (SELECT count(*) FROM {parent} ANTI JOIN {child} USING ({key})) AS n_unused_parents,
           (SELECT coalesce(max(n), 0) FROM (SELECT count(*) AS n FROM {child} GROUP BY {key})) AS max_rows_per_key
    FROM {child}"""
    for relationship, child, parent, key in [
        ("order_customer", "shop_orders", "shop_customers", "customer_id"),
        ("review_order", "shop_reviews", "shop_orders", "order_id"),
        ("item_order", "shop_order_items", "shop_orders", "order_id"),
        ("item_product", "shop_order_items", "shop_products", "product_id"),
        ("item_seller", "shop_order_items", "shop_sellers", "seller_id"),
    ]
)

JOIN_FANOUT_PROFILE = """
    SELECT n_reviews, n_items, count(*) AS n_orders,
           count(*) * greatest(n_reviews, 1) * greatest(n_items, 1) AS n_fact_rows
    FROM (SELECT (SELECT count(*) FROM shop_reviews r WHERE r.order_id = o.order_id) AS n_reviews,
                 (SELECT count(*) FROM shop_order_items i WHERE i.order_id = o.order_id) AS n_items
          FROM shop_orders o)
    GROUP BY n_reviews, n_items"""

_PARSED_AS = dict(zip(DATE_STRING_COLUMNS, TIMESTAMP_COLUMNS))
_COLUMN_PROFILES = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) AS n_rows, count(*) - count({name}) AS n_null,
           count({name}) - count({_PARSED_AS.get(name, name)}) AS n_unreadable
    FROM checked""" for name in FACT_COLUMNS)
FACT_MISSING_VALUES = f"""
    WITH {COHORT_CTES}
    SELECT *, (n_null + n_unreadable) / greatest(n_rows, 1) AS missing_share FROM ({_COLUMN_PROFILES})"""

_STAGE_ROWS = {
    "joined": "checked",
    "chronology": "checked WHERE reason IS NULL OR reason IN ('outlier', 'incomplete')",
    "outliers": "checked WHERE reason IS NULL OR reason = 'incomplete'",
    "complete": "checked WHERE reason IS NULL",
    "distinct": "clean",
    "repeated_state": "in_repeated_state",
    "repeat_customer": "cohort",
}
_STAGE_COUNTS = " UNION ALL ".join(
    f"""
    SELECT {number} AS stage_no, '{stage}' AS stage, count(*) AS n_rows,
           count(DISTINCT customer_unique_id) AS n_customers, count(*) FILTER (review_score >= 4) AS n_positive
    FROM {from_clause}"""
    for number, (stage, from_clause) in enumerate(_STAGE_ROWS.items(), start=1)
)
CLEANING_FUNNEL = f"""
    WITH {COHORT_CTES}
    SELECT stage_no, stage, n_rows, coalesce(lag(n_rows) OVER (ORDER BY stage_no) - n_rows, 0) AS n_dropped,
           n_customers, n_positive
    FROM ({_STAGE_COUNTS})"""
