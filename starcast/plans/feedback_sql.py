"""DuckDB reference queries for the model-independent results of :mod:`starcast.plans.feedback`."""

from starcast.plans.features_sql import HOLDOUT_SPLIT
from starcast.plans.scoring_sql import SCORING_CTES
from starcast.streaming.requests_sql import REQUEST_LABEL_STREAM

_FEEDBACK_CTES = f"""{SCORING_CTES},
    answered AS (
        SELECT * FROM requests
        JOIN (SELECT request_id, answered_at, positive FROM ({REQUEST_LABEL_STREAM})) USING (request_id))"""

WEEKLY_RULE_COUNTS = f"""
    WITH {_FEEDBACK_CTES}
    SELECT date_trunc('week', requested_at)::DATE AS week_start, count(*) AS n_ready, count(positive) AS n_rows,
           count(*) FILTER (positive = 0 AND mean_by_customer < 3.5) AS tn,
           count(*) FILTER (positive = 1 AND mean_by_customer >= 3.5) AS tp,
           coalesce(avg(positive) FILTER (mean_by_customer >= 3.5), 0) AS "precision"
    FROM answered WHERE status = 'ready' GROUP BY ALL"""

NEWCOMER_COUNTS = f"""
    WITH {_FEEDBACK_CTES}
    SELECT 'past' AS split, count(*) AS n_rows, sum(positive)::BIGINT AS n_positive
    FROM (SELECT (review_score >= 4)::INT AS positive
          FROM clean ANTI JOIN customer_means USING (customer_unique_id) SEMI JOIN state_means USING (customer_state)
          WHERE customer_unique_id IS NOT NULL)
    UNION ALL
    SELECT 'live', count(positive), sum(positive)::BIGINT
    FROM answered WHERE status = 'unseen_customer' AND mean_by_state IS NOT NULL"""

CHALLENGER_COUNTS = f"""
    WITH {_FEEDBACK_CTES},
    learned AS (
        SELECT customer_unique_id, customer_state FROM ({HOLDOUT_SPLIT}) WHERE split = 'train'
        UNION ALL
        SELECT customer_unique_id, customer_state FROM answered
        WHERE requested_at < '2024-02-01' AND answered_at < '2024-02-01' AND status != 'incomplete'
          AND days_pay_expect > -40 AND days_pay_expect < 0 AND days_pay_delivery > 0 AND days_pay_delivery < 50)
    SELECT (SELECT count(customer_unique_id || customer_state) FROM learned) AS n_train,
           count(*) AS n_ready, count(*) FILTER (status = 'ready') AS n_rows
    FROM answered SEMI JOIN learned USING (customer_unique_id)
    WHERE requested_at >= '2024-02-01' AND positive IS NOT NULL AND status != 'incomplete'
      AND customer_state IN (SELECT customer_state FROM learned)"""
