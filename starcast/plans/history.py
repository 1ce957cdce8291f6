"""Point-in-time feature and backtest jobs that use only the reviews available at each timestamp."""

from datetime import date
from functools import partial
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, trunc

from starcast.columns import CUSTOMER, FEATURES, LABEL, ORDER_FEATURES, STATE
from starcast.models.classifier import fit_classifier
from starcast.models.comparison import settings_report
from starcast.models.rule import with_rule_prediction
from starcast.models.settings import MAX_FIT_ROWS, Setting
from starcast.operators.cleaning import clean_rows, positive_label
from starcast.operators.encoding import MEAN_COLUMN_BY_KEY, has_means
from starcast.operators.history import with_history, with_known_time
from starcast.operators.metrics import confusion_counts, with_macro_metrics
from starcast.operators.scaling import RobustScaling
from starcast.plans.scoring import final_setting
from starcast.session import run_concurrently, create_local_df
from starcast.sources.shop import read_shop, read_table
from starcast.storage.scratch import materialize, releases_intermediates
from starcast.storage.tables import output_folder, write_reports

__all__ = ["point_in_time_features", "quarterly_backtest"]

_COUNT_COLUMN_BY_KEY = {CUSTOMER: "n_customer_rows", STATE: "n_state_rows"}
_BACKTEST_SCHEMA = (
    "quarter_start date, model string, n_train bigint, "
    "n_rows bigint, n_positive bigint, tn bigint, fp bigint, fn bigint, tp bigint"
)


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add customer and state means as of each clean row's carrier handoff, to avoid leakage from later reviews."""
    shop = read_shop(spark, data_dir)
    reviews = read_table(spark, data_dir, "shop_reviews", answered_at="timestamp_ntz")
    df = timestamped = materialize(
        with_known_time(clean_rows(shop), shop.orders, reviews)
    )
    for key, count_col in _COUNT_COLUMN_BY_KEY.items():
        df = with_history(df, timestamped, key, count_col)
    history_cols = chain.from_iterable(
        (_COUNT_COLUMN_BY_KEY[k], MEAN_COLUMN_BY_KEY[k]) for k in _COUNT_COLUMN_BY_KEY
    )
    base_cols = ("order_id", "carrier_at", "known_at", CUSTOMER, STATE, *ORDER_FEATURES)
    return df.select(*base_cols, *history_cols, positive_label().alias(LABEL))


def _quarter_start(timestamp_col: str) -> Column:
    return trunc(col(timestamp_col).cast("date"), "quarter")


def _backtest_quarter(rows: DataFrame, setting: Setting, start: date) -> list[tuple]:
    train = rows.filter(col("known_in") < start)
    test = rows.filter(col("handed_over_in") == start)
    scaler = RobustScaling.fit(train)
    n_train = train.count()
    forest = fit_classifier(scaler.apply(train), setting)
    predictions = {
        "forest": forest.score(test, scaler.scaled),
        "mean_rule": with_rule_prediction(test),
    }
    return [
        (start, model, n_train, *confusion_counts(scored).first())
        for model, scored in predictions.items()
    ]


@releases_intermediates
def quarterly_backtest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    search_dir: str | None = None,
    max_fit_rows: int | None = MAX_FIT_ROWS,
) -> DataFrame:
    """Backtest the forest and the baseline rule by quarter, refitting the forest on the reviews available before each.

    A quarter is skipped unless its training data contains both classes.
    """
    setting = final_setting(spark, search_dir, max_fit_rows)
    quarter_cols = _quarter_start("known_at").alias("known_in"), _quarter_start(
        "carrier_at"
    ).alias("handed_over_in")
    df = point_in_time_features(spark, data_dir).filter(has_means())
    df = materialize(df.select("order_id", *quarter_cols, *FEATURES, LABEL))
    first_seen = [
        df.filter(col(LABEL) == label).agg(F.min("known_in")).scalar()
        for label in (0, 1)
    ]
    start = col("handed_over_in")
    test_quarters = (
        df.filter((start > first_seen[0]) & (start > first_seen[1]))
        .select(start)
        .distinct()
        .collect()
    )
    counts = run_concurrently(
        spark,
        [
            partial(_backtest_quarter, df, setting, *quarter)
            for quarter in test_quarters
        ],
    )
    backtest = with_macro_metrics(
        create_local_df(spark, chain.from_iterable(counts), _BACKTEST_SCHEMA)
    )
    reports = {
        "backtest": backtest,
        "backtest_setting": settings_report(spark, {"forest": setting}),
    }
    return write_reports(output_folder(spark, out_dir), **reports)["backtest"]
