"""Jobs that evaluate the customer-mean rule, the baseline for all models."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    floor,
    lit,
    sequence,
    when,
)

from starcast.columns import CUSTOMER, LABEL, SCORE, STATE, TEST, TRAIN
from starcast.functions.numbers import safe_divide, total
from starcast.models.rule import HIGHEST_SCORE, LOWEST_SCORE, with_rule_prediction
from starcast.operators.cleaning import build_cohort
from starcast.operators.encoding import has_means
from starcast.operators.metrics import (
    class_report,
    confusion_cells,
    confusion_counts,
    with_macro_metrics,
)
from starcast.operators.splitting import in_split, split_by_order, split_by_row
from starcast.plans.features import out_of_fold_encoding, prepare
from starcast.sources.shop import read_shop

__all__ = [
    "rule_class_report",
    "rule_confusion_counts",
    "rule_cutoff_cross_validation",
    "rule_metrics_by_state",
    "split_leakage_audit",
]

CUTOFFS_PER_STAR = 4
# Treat mean scores within this tolerance as tied, so floating-point summation order cannot change the best trial.
SCORE_TOLERANCE = 1e-12


def _predict_test_with_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_rule_prediction(
        prepare(spark, data_dir).encoded.filter(in_split(TEST) & has_means())
    )


def rule_confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rule's confusion matrix on the test set."""
    return confusion_cells(
        confusion_counts(_predict_test_with_rule(spark, data_dir))
    ).drop("support")


def rule_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rule's test precision, recall and F1 per class, plus accuracy and macro and weighted averages."""
    return class_report(confusion_counts(_predict_test_with_rule(spark, data_dir)))


def rule_metrics_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rule's macro-averaged metrics per state, to find where past scores predict reviews poorly."""
    return with_macro_metrics(
        confusion_counts(_predict_test_with_rule(spark, data_dir), by=[STATE])
    )


def rule_cutoff_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the rule's cutoff in quarter-star steps by five-fold macro precision, using out-of-fold customer means."""
    # Flooring means to the cutoff grid preserves predictions, so cutoffs can be evaluated on a small aggregate.
    floored_mean = floor(col("mean_by_customer") * CUTOFFS_PER_STAR) / CUTOFFS_PER_STAR
    n_trials = (HIGHEST_SCORE - LOWEST_SCORE) * CUTOFFS_PER_STAR + 1
    trials = (
        out_of_fold_encoding(spark, data_dir)
        .filter(in_split(TRAIN) & col("mean_by_customer").isNotNull())
        .groupBy("fold", LABEL, floored_mean.alias("mean_by_customer"))
        .agg(count("*").alias("n_equal"))
        .withColumn("trial", explode(sequence(lit(1), lit(n_trials))))
        .withColumn("cutoff", LOWEST_SCORE + (col("trial") - 1) / CUTOFFS_PER_STAR)
    )
    predictions = with_rule_prediction(trials, col("cutoff"))
    scores = (
        with_macro_metrics(
            confusion_counts(
                predictions, by=["trial", "cutoff", "fold"], weight="n_equal"
            )
        )
        .groupBy("trial", "cutoff")
        .agg(
            count("*").cast("int").alias("n_folds"),
            avg("macro_precision").alias("mean_score"),
            F.min("macro_precision").alias("min_score"),
            F.max("macro_precision").alias("max_score"),
        )
    )
    global_window = Window.partitionBy()
    has_best_score = (
        col("mean_score") >= F.max("mean_score").over(global_window) - SCORE_TOLERANCE
    )
    return (
        scores.withColumn("top_trial", when(has_best_score, col("trial")))
        .withColumn("is_best", col("trial") == F.min("top_trial").over(global_window))
        .drop("top_trial")
    )


def _audit_leakage(df: DataFrame, scheme: str) -> DataFrame:
    is_train = in_split(TRAIN)
    is_test = in_split(TEST)
    split_counts = [
        count_if(is_train).alias("n_train"),
        count_if(is_test).alias("n_test"),
    ]
    order_stats = (
        df.groupBy("order_id")
        .agg(*split_counts)
        .agg(
            total("n_test").alias("n_test"),
            total("n_test", col("n_train") > 0).alias("n_shared_order"),
        )
    )
    per_customer = (
        df.filter(col(CUSTOMER).isNotNull())
        .groupBy(CUSTOMER)
        .agg(
            *split_counts,
            total(LABEL, is_test).alias("n_positive"),
            avg(when(is_train, col(SCORE))).alias("mean_by_customer"),
        )
        .filter(col("n_train") > 0)
    )
    n_correct = when(col("prediction") == 1, col("n_positive")).otherwise(
        col("n_test") - col("n_positive")
    )
    customer_stats = with_rule_prediction(per_customer).agg(
        total("n_test").alias("n_seen"),
        safe_divide(total(n_correct), total("n_test")).alias("rule_accuracy"),
        count_if(col("n_train") == 1).alias("n_self_only"),
    )
    combined = order_stats.unionByName(customer_stats, allowMissingColumns=True)
    return combined.agg(
        lit(scheme).alias("scheme"),
        *(F.max(name).alias(name) for name in combined.columns),
    )


def split_leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much leakage inflates the rule's accuracy when splitting by row instead of by order."""
    by_row = split_by_row(build_cohort(read_shop(spark, data_dir), with_order=True))
    # Reuse the cohort materialized by the first split to avoid recomputing it.
    by_order = split_by_order(by_row.select("order_id", CUSTOMER, SCORE, LABEL))
    return _audit_leakage(by_row, "by_row").unionByName(
        _audit_leakage(by_order, "by_order")
    )
