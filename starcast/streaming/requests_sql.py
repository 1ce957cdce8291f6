"""DuckDB reference queries for the model-independent final outputs of :mod:`starcast.streaming.requests`."""

from starcast.plans.scoring_sql import SCORING_CTES

REQUEST_STATUSES = f"""
    WITH {SCORING_CTES} SELECT request_id, requested_at, customer_unique_id, status FROM requests"""

REQUEST_COVERAGE_STREAM = f"""
    WITH {SCORING_CTES}
    SELECT requested_at::DATE AS request_day, status, count(*) AS n_requests,
           min(requested_at) AS first_requested_at, max(requested_at) AS last_requested_at
    FROM requests GROUP BY request_day, status"""

REQUEST_LABEL_STREAM = """
    SELECT request_id, requested_at, customer_unique_id, coalesce(n_reviews, 0) AS n_reviews,
           review_score, answered_at, (review_score >= 4)::INT AS positive
    FROM (SELECT DISTINCT request_id, requested_at, customer_unique_id FROM score_requests)
    LEFT JOIN (
        SELECT *, count(*) OVER (PARTITION BY request_id) AS n_reviews
        FROM (SELECT DISTINCT * FROM request_reviews WHERE review_score IS NOT NULL)
        QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY answered_at DESC NULLS LAST, feedback_id DESC) = 1
    ) USING (request_id)"""
