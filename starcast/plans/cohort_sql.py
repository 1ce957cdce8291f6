"""DuckDB reference queries for :mod:`starcast.plans.cohort`."""

from starcast.plans.facts_sql import ORDER_FACT_TABLE, with_durations

CLEAN_COLUMNS = """customer_unique_id, customer_city, customer_state, product_photos_qty, review_score,
    seller_id, price, product_category_name, product_id,
    days_pay_delivery, days_expec_del_vs_actual_del, days_pay_expect"""

# CTEs that build the cohort from the source tables, for use in a WITH clause.
COHORT_CTES = f"""
    facts AS ({ORDER_FACT_TABLE}),
    checked AS (
        SELECT *, CASE
            WHEN days_pay_delivery IS NULL OR days_pay_expect IS NULL THEN 'missing_date'
            WHEN days_pay_expect >= 0 OR days_pay_delivery <= 0 THEN 'chronology'
            WHEN days_pay_expect <= -40 OR days_pay_delivery >= 50
              OR days_expec_del_vs_actual_del <= -80 THEN 'outlier'
            WHEN review_score IS NULL OR product_photos_qty IS NULL OR seller_id IS NULL OR price IS NULL
              OR product_category_name IS NULL OR product_id IS NULL THEN 'incomplete' END AS reason
        FROM ({with_durations("facts")})),
    clean AS (
        SELECT {CLEAN_COLUMNS}, min(order_id) AS order_id, count(*) AS n_copies
        FROM checked WHERE reason IS NULL GROUP BY {CLEAN_COLUMNS}),
    in_repeated_state AS (SELECT * FROM clean QUALIFY count(*) OVER (PARTITION BY customer_state) > 1),
    cohort AS (
        SELECT {CLEAN_COLUMNS}, (review_score >= 4)::INT AS positive, order_id
        FROM in_repeated_state QUALIFY count(*) OVER (PARTITION BY customer_unique_id) > 1)"""

CLEAN_ORDER_ROWS = f"WITH {COHORT_CTES} SELECT * FROM clean"

REJECTED_FACT_ROWS = f"""
    WITH {COHORT_CTES}
    SELECT order_id, product_id, review_score, price,
           days_pay_delivery, days_expec_del_vs_actual_del, days_pay_expect, reason
    FROM checked WHERE reason IS NOT NULL"""

LABELLED_COHORT = f"WITH {COHORT_CTES} SELECT * EXCLUDE (order_id) FROM cohort"

CLASS_BALANCE = f"""
    WITH {COHORT_CTES}
    SELECT positive, count(*) AS n_rows, count(*) / (SELECT count(*) FROM cohort) AS share,
           row_number() OVER (ORDER BY count(*) DESC, positive)::INT AS size_rank
    FROM cohort GROUP BY positive"""

STATE_POSITIVE_REVIEWS = f"""
    WITH {COHORT_CTES}
    SELECT customer_state, count(*) AS n_rows, sum(positive)::BIGINT AS n_positive,
           count(DISTINCT customer_unique_id) AS n_customers,
           n_positive / n_rows AS positive_share, sum(review_score) / n_rows AS mean_score
    FROM cohort GROUP BY customer_state"""

REPEAT_CUSTOMER_PROFILE = f"""
    WITH {COHORT_CTES}
    SELECT customer_unique_id, count(*) AS n_rows, count(DISTINCT order_id) AS n_orders,
           count(DISTINCT product_id) AS n_products, count(DISTINCT customer_state) AS n_states,
           sum(positive)::BIGINT AS n_positive, sum(review_score) / n_rows AS mean_score,
           n_orders = 1 AS single_order
    FROM cohort WHERE customer_unique_id IS NOT NULL GROUP BY customer_unique_id"""

POSITIVE_SHARE_BY_DELAY = f"""
    WITH {COHORT_CTES}
    SELECT floor(days_pay_delivery)::INT AS handling_days, days_expec_del_vs_actual_del < 0 AS past_estimate,
           count(*) AS n_rows, sum(positive)::BIGINT AS n_positive,
           n_positive / n_rows AS positive_share, sum(review_score) / n_rows AS mean_score
    FROM cohort GROUP BY handling_days, past_estimate"""
