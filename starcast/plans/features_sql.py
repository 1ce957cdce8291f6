"""DuckDB reference queries for the exact results of :mod:`starcast.plans.features`."""

from starcast.columns import FEATURES
from starcast.plans.cohort_sql import CLEAN_COLUMNS, COHORT_CTES

FEATURE_LIST = ", ".join(FEATURES)
_TIE_BREAKERS = ", ".join(
    f"{name.strip()} NULLS FIRST" for name in CLEAN_COLUMNS.split(",")
)


def unpivot_features(table: str) -> str:
    """Build a query that unpivots ``table`` to one row per input row and feature, adding ``feature`` and ``value``."""
    return " UNION ALL ".join(
        f"SELECT *, '{name}' AS feature, {name}::DOUBLE AS value FROM {table}"
        for name in FEATURES
    )


def scaled(name: str, split: str) -> str:
    """Build a subquery that scales a feature with the statistics for ``split``, given as a SQL expression."""
    return f"(SELECT ({name} - s.median) / s.divisor FROM stats s WHERE s.split = {split} AND s.feature = '{name}')"


def scaled_features(split: str) -> str:
    return ", ".join(f"{scaled(name, split)} AS {name}" for name in FEATURES)


# CTEs from the source tables through the scaling statistics, for use in a WITH clause.
FEATURE_CTES = f"""{COHORT_CTES},
    hashed AS (
        SELECT *, md5(concat(
            '4567:', customer_unique_id, '|', customer_city, '|', customer_state, '|', seller_id, '|',
            product_id, '|', review_score, '|', round(price * 100)::HUGEINT, '|',
            round(days_pay_delivery * 86400)::BIGINT, '|', round(days_pay_expect * 86400)::BIGINT)) AS row_hash
        FROM cohort),
    by_row AS (
        SELECT *, if(row_number() OVER (ORDER BY row_hash, {_TIE_BREAKERS}) <= (count(*) OVER () + 4) // 5,
                     'test', 'train') AS split
        FROM hashed),
    customer_means AS (
        SELECT customer_unique_id, count(*) AS n_rows, sum(review_score) / count(*) AS mean_by_customer
        FROM by_row WHERE split = 'train' AND customer_unique_id IS NOT NULL GROUP BY customer_unique_id),
    state_means AS (
        SELECT customer_state, count(*) AS n_rows, sum(review_score) / count(*) AS mean_by_state
        FROM by_row WHERE split = 'train' AND customer_state IS NOT NULL GROUP BY customer_state),
    encoded AS (
        SELECT row_hash, split, customer_unique_id, customer_state, {FEATURE_LIST}, positive,
               mean_by_customer IS NOT NULL AND mean_by_state IS NOT NULL AS usable
        FROM by_row
        LEFT JOIN customer_means USING (customer_unique_id)
        LEFT JOIN state_means USING (customer_state)),
    stats AS (
        SELECT split, feature, count(*) AS n_rows, quantile_cont(value, 0.25) AS q1,
               quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3,
               if(q3 = q1, 1, q3 - q1) AS divisor
        FROM ({unpivot_features("encoded")}) WHERE usable GROUP BY split, feature)"""

# CTEs for the order-grouped split and out-of-fold means. Must follow COHORT_CTES or FEATURE_CTES.
ORDER_SPLIT_CTES = f"""
    order_splits AS (
        SELECT order_id,
               if(row_number() OVER (ORDER BY md5('4567:' || order_id), order_id) <= (count(*) OVER () + 4) // 5,
                  'test', 'train') AS split
        FROM (SELECT DISTINCT order_id FROM cohort)),
    by_order AS (SELECT * FROM cohort JOIN order_splits USING (order_id)),
    folded AS (
        SELECT *, if(split = 'train', ('0x' || md5('2015:' || order_id)[:8])::BIGINT % 5, NULL)::INT AS fold
        FROM by_order),
    out_of_fold AS (
        SELECT order_id, split, fold, customer_unique_id, customer_state, {FEATURE_LIST}, positive
        FROM (SELECT *,
                (SELECT sum(s.review_score) / count(*) FROM folded s WHERE s.fold <> coalesce(r.fold, -1)
                    AND s.customer_unique_id = r.customer_unique_id) AS mean_by_customer,
                (SELECT sum(s.review_score) / count(*) FROM folded s WHERE s.fold <> coalesce(r.fold, -1)
                    AND s.customer_state = r.customer_state) AS mean_by_state
              FROM folded r))"""

HOLDOUT_SPLIT = f"WITH {FEATURE_CTES} SELECT * EXCLUDE (order_id) FROM by_row"
CUSTOMER_MEAN_SCORES = f"WITH {FEATURE_CTES} SELECT * FROM customer_means"
STATE_MEAN_SCORES = f"WITH {FEATURE_CTES} SELECT * FROM state_means"
MEAN_ENCODED_ROWS = f"WITH {FEATURE_CTES} SELECT * FROM encoded"
ROBUST_SCALE_STATS = f"WITH {FEATURE_CTES} SELECT * FROM stats"
ORDER_GROUPED_SPLIT = f"WITH {COHORT_CTES}, {ORDER_SPLIT_CTES} SELECT * FROM by_order"
OUT_OF_FOLD_ENCODING = (
    f"WITH {COHORT_CTES}, {ORDER_SPLIT_CTES} SELECT * FROM out_of_fold"
)

SPLIT_SIZES = f"""
    WITH {FEATURE_CTES}
    SELECT split, count(row_hash) AS n_rows, 13 AS n_columns, count(*) FILTER (positive = 1) AS n_positive,
           n_rows - count(mean_by_customer) AS n_no_customer_mean,
           n_rows - count(mean_by_state) AS n_no_state_mean, count(*) FILTER (usable) AS n_usable
    FROM (VALUES ('train'), ('test')) splits(split) LEFT JOIN encoded USING (split)
    GROUP BY split"""

MODEL_FEATURE_TABLE = f"""
    WITH {FEATURE_CTES}
    SELECT row_hash, split, {scaled_features("encoded.split")}, positive FROM encoded WHERE usable"""

_TRAIN, _TEST = "'train'", "'test'"
_SCALING_DIFFS = ", ".join(
    f"abs({scaled(name, _TRAIN)} - {scaled(name, _TEST)})" for name in FEATURES
)
TRAIN_SCALED_TEST_ROWS = f"""
    WITH {FEATURE_CTES}
    SELECT row_hash, {scaled_features(_TRAIN)}, positive, greatest({_SCALING_DIFFS}) AS max_shift
    FROM encoded WHERE usable AND split = 'test'"""

STRATIFIED_FOLDS = f"""
    WITH {FEATURE_CTES}
    SELECT row_hash, positive, ((row_number() OVER (PARTITION BY positive ORDER BY row_hash) - 1) % 5)::INT AS fold
    FROM encoded WHERE usable AND split = 'train'"""

FEATURE_LABEL_PROFILE = f"""
    WITH {FEATURE_CTES}
    SELECT feature, count(*) AS n_rows, min(value) AS min_value, max(value) AS max_value,
           avg(value) FILTER (positive = 1) AS mean_if_positive, avg(value) FILTER (positive = 0) AS mean_if_negative,
           if(min(value) < max(value) AND min(positive) < max(positive), corr(value, positive), NULL) AS correlation
    FROM ({unpivot_features("encoded")}) WHERE usable AND split = 'train' GROUP BY feature"""

CUSTOMER_MEAN_UPSERT = f"""
    WITH {FEATURE_CTES}
    SELECT customer_unique_id, count(*) AS n_rows, sum(review_score) / count(*) AS mean_by_customer,
           sum(review_score) FILTER (split = 'train') / count(*) FILTER (split = 'train') AS previous_mean,
           CASE WHEN bool_and(split = 'test') THEN 'inserted'
                WHEN bool_and(split = 'train') THEN 'kept' ELSE 'updated' END AS outcome
    FROM by_row WHERE customer_unique_id IS NOT NULL GROUP BY customer_unique_id"""
