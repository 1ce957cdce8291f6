"""DuckDB SQL equivalent of :mod:`starcast.streaming.cohort_refresh` that rebuilds the cohort for each load."""

from starcast.plans.cohort_sql import COHORT_CTES

_REVIEW_FILTERS_BY_LOAD = (
    "answered_at < '2023-01-01'",
    "answered_at < '2023-07-01'",
    "true",
)
_COHORTS = " UNION ALL ".join(
    f"""
    (WITH shop_reviews AS (SELECT * FROM all_reviews WHERE {condition}), {COHORT_CTES}
     SELECT * EXCLUDE (order_id), {load} AS entered_load FROM cohort)"""
    for load, condition in enumerate(_REVIEW_FILTERS_BY_LOAD, start=1)
)

COHORT_INCREMENTAL_REFRESH = f"""
    WITH all_reviews AS (SELECT * FROM shop_reviews)
    SELECT * EXCLUDE (entered_load), min(entered_load) AS entered_load FROM ({_COHORTS}) GROUP BY ALL"""
