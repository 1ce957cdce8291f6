"""DuckDB reference queries for the exact results of :mod:`starcast.plans.history`."""

from starcast.plans.cohort_sql import COHORT_CTES


def _history_subquery(agg_expr: str, key: str) -> str:
    return f"(SELECT {agg_expr} FROM timed past WHERE past.{key} = own.{key} AND past.known_at < own.carrier_at)"


POINT_IN_TIME_FEATURES = f"""
    WITH {COHORT_CTES},
    timed AS (
        SELECT *, CASE WHEN answered_at < carrier_at THEN carrier_at ELSE answered_at END AS known_at
        FROM clean
        JOIN (SELECT DISTINCT order_id, carrier_at FROM checked) USING (order_id)
        JOIN (SELECT order_id, review_score, min(answered_at) AS answered_at FROM shop_reviews GROUP BY ALL)
            USING (order_id, review_score))
    SELECT order_id, carrier_at, known_at, customer_unique_id, customer_state, product_photos_qty, price,
           days_pay_delivery, days_expec_del_vs_actual_del, days_pay_expect,
           {_history_subquery("count(*)", "customer_unique_id")} AS n_customer_rows,
           {_history_subquery("avg(past.review_score)", "customer_unique_id")} AS mean_by_customer,
           {_history_subquery("count(*)", "customer_state")} AS n_state_rows,
           {_history_subquery("avg(past.review_score)", "customer_state")} AS mean_by_state,
           (review_score >= 4)::INT AS positive
    FROM timed own"""

QUARTERLY_RULE_COUNTS = f"""
    WITH usable AS MATERIALIZED (
        SELECT *, date_trunc('quarter', carrier_at)::DATE AS quarter_start
        FROM ({POINT_IN_TIME_FEATURES}) WHERE n_customer_rows > 0 AND n_state_rows > 0),
    quarters AS (
        SELECT tested.quarter_start, count(*) AS n_train
        FROM (SELECT DISTINCT quarter_start FROM usable) tested JOIN usable ON known_at < tested.quarter_start
        GROUP BY ALL HAVING count(DISTINCT positive) = 2)
    SELECT quarter_start, n_train, count(*) AS n_rows, sum(positive)::BIGINT AS n_positive,
           count(*) FILTER (positive = 0 AND mean_by_customer >= 3.5) AS fp,
           count(*) FILTER (positive = 1 AND mean_by_customer >= 3.5) AS tp
    FROM usable JOIN quarters USING (quarter_start) GROUP BY ALL"""
