"""DuckDB reference queries for :mod:`starcast.plans.baseline`."""

from starcast.plans.cohort_sql import COHORT_CTES
from starcast.plans.features_sql import FEATURE_CTES, ORDER_SPLIT_CTES


def class_metrics(table: str, *group_keys: str) -> str:
    """Build a query for precision, recall, F1 and support per group and class from labels and predictions."""
    group_by = ", ".join((*group_keys, "class"))
    return f"""
    SELECT {group_by}, count(*) FILTER (positive = class) AS support,
           count(*) FILTER (positive = prediction) / greatest(count(*) FILTER (prediction = class), 1) AS "precision",
           count(*) FILTER (positive = prediction) / greatest(support, 1) AS recall,
           if(recall = 0, 0, 2 * "precision" * recall / ("precision" + recall)) AS f1
    FROM (SELECT *, unnest(list_distinct([positive, prediction])) AS class FROM {table})
    GROUP BY {group_by}"""


_RULE_CTES = f"""{FEATURE_CTES},
    predicted AS (
        SELECT *, (mean_by_customer >= 3.5)::INT AS prediction FROM encoded WHERE usable AND split = 'test')"""

RULE_CONFUSION_COUNTS = f"""
    WITH {_RULE_CTES}
    SELECT positive, prediction, count(row_hash) AS n_rows
    FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) cells(positive, prediction)
    LEFT JOIN predicted USING (positive, prediction)
    GROUP BY positive, prediction"""

RULE_CLASS_REPORT = f"""
    WITH {_RULE_CTES}, classes AS ({class_metrics("predicted")})
    SELECT 'class_' || class AS line, "precision", recall, f1, support FROM classes
    UNION ALL
    SELECT 'accuracy', share, share, share, n
    FROM (SELECT avg((positive = prediction)::INT) AS share, count(*) AS n FROM predicted) WHERE n > 0
    UNION ALL
    SELECT 'macro_avg', avg("precision"), avg(recall), avg(f1), sum(support)::BIGINT
    FROM classes HAVING count(*) > 0
    UNION ALL
    SELECT 'weighted_avg', sum("precision" * support) / sum(support), sum(recall * support) / sum(support),
           sum(f1 * support) / sum(support), sum(support)::BIGINT
    FROM classes HAVING count(*) > 0"""

RULE_METRICS_BY_STATE = f"""
    WITH {_RULE_CTES}
    SELECT *
    FROM (SELECT customer_state, count(*) AS n_rows, sum(positive)::BIGINT AS n_positive,
                 count(*) FILTER (positive = 0 AND prediction = 0) AS tn,
                 count(*) FILTER (positive = 0 AND prediction = 1) AS fp,
                 count(*) FILTER (positive = 1 AND prediction = 0) AS fn,
                 count(*) FILTER (positive = 1 AND prediction = 1) AS tp
          FROM predicted GROUP BY customer_state)
    JOIN (SELECT customer_state, avg("precision") AS macro_precision, avg(recall) AS macro_recall,
                 avg(f1) AS macro_f1
          FROM ({class_metrics("predicted", "customer_state")}) GROUP BY customer_state)
    USING (customer_state)"""

RULE_CUTOFF_CROSS_VALIDATION = f"""
    WITH {COHORT_CTES}, {ORDER_SPLIT_CTES},
    predicted AS (
        SELECT trial::INT AS trial, fold, positive, (mean_by_customer >= 1 + (trial - 1) / 4)::INT AS prediction
        FROM (SELECT *, unnest(range(1, 18)) AS trial FROM out_of_fold)
        WHERE split = 'train' AND mean_by_customer IS NOT NULL),
    fold_scores AS (
        SELECT trial, fold, avg("precision") AS score
        FROM ({class_metrics("predicted", "trial", "fold")}) GROUP BY trial, fold),
    trials AS (
        SELECT trial, 1 + (trial - 1) / 4 AS cutoff, count(*)::INT AS n_folds,
               avg(score) AS mean_score, min(score) AS min_score, max(score) AS max_score
        FROM fold_scores GROUP BY trial)
    SELECT *, trial = (SELECT min(trial) FROM trials
                       WHERE mean_score >= (SELECT max(mean_score) FROM trials) - 1e-12) AS is_best
    FROM trials"""

SPLIT_LEAKAGE_AUDIT = f"WITH {FEATURE_CTES}, {ORDER_SPLIT_CTES}" + " UNION ALL ".join(
    f"""
    SELECT '{scheme}' AS scheme, count(*) FILTER (split = 'test') AS n_test,
           count(*) FILTER (split = 'test' AND order_in_train) AS n_shared_order,
           count(mean) FILTER (split = 'test') AS n_seen,
           count(*) FILTER (split = 'test' AND positive = (mean >= 3.5)::INT) / greatest(n_seen, 1) AS rule_accuracy,
           count(*) FILTER (split = 'train' AND n_train = 1) AS n_self_only
    FROM (SELECT *, bool_or(split = 'train') OVER (PARTITION BY order_id) AS order_in_train FROM {scheme})
    LEFT JOIN (SELECT customer_unique_id, count(*) AS n_train, sum(review_score) / count(*) AS mean
               FROM {scheme} WHERE split = 'train' GROUP BY customer_unique_id) USING (customer_unique_id)"""
    for scheme in ("by_row", "by_order")
)
