"""DuckDB reference queries for the exact results of :mod:`starcast.plans.scoring`."""

from starcast.plans.facts_sql import with_durations
from starcast.plans.features_sql import FEATURE_CTES, unpivot_features, scaled_features


def with_status(table: str) -> str:
    return f"""
    SELECT * REPLACE (if(isfinite(price), price, NULL) AS price), CASE
        WHEN product_photos_qty IS NULL OR isfinite(price) IS NOT TRUE
          OR days_pay_delivery IS NULL OR days_pay_expect IS NULL THEN 'incomplete'
        WHEN mean_by_customer IS NULL THEN 'unseen_customer'
        WHEN mean_by_state IS NULL THEN 'unseen_state' ELSE 'ready' END AS status
    FROM ({with_durations(table)})
    LEFT JOIN (SELECT customer_unique_id, mean_by_customer FROM customer_means) USING (customer_unique_id)
    LEFT JOIN (SELECT customer_state, mean_by_state FROM state_means) USING (customer_state)"""


# CTEs for requests and order items with their unscaled features and status, for use in a WITH clause.
SCORING_CTES = f"""{FEATURE_CTES},
    requests AS ({with_status("(SELECT DISTINCT ON (request_id) * FROM score_requests)")}),
    item_lines AS (
        SELECT * FROM shop_order_items
        LEFT JOIN shop_orders USING (order_id)
        LEFT JOIN shop_customers USING (customer_id)
        LEFT JOIN shop_products USING (product_id)),
    items AS ({with_status("item_lines")}),
    unreviewed AS (
        SELECT DISTINCT ON (order_id, item_no) *
        FROM items SEMI JOIN shop_orders USING (order_id) ANTI JOIN shop_reviews USING (order_id))"""

_TRAIN_SCALED = scaled_features("'train'")

REQUEST_FEATURES = (
    f"WITH {SCORING_CTES} SELECT request_id, status, {_TRAIN_SCALED} FROM requests"
)

REQUEST_FEATURE_DRIFT = f"""
    WITH {SCORING_CTES},
    ready AS (
        SELECT date_trunc('week', requested_at)::DATE AS week_start, {_TRAIN_SCALED}
        FROM requests WHERE status = 'ready')
    SELECT week_start, feature, count(*) AS n_rows, quantile_cont(value, 0.5) AS median,
           quantile_cont(value, 0.75) - quantile_cont(value, 0.25) AS iqr
    FROM ({unpivot_features("ready")}) GROUP BY week_start, feature"""

UNREVIEWED_ITEM_STATUSES = f"""
    WITH {SCORING_CTES} SELECT order_id, item_no, customer_unique_id, status FROM unreviewed"""
