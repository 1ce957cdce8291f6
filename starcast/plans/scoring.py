"""Jobs that publish the final model, run batch scoring and monitor feature drift.

Scoring jobs take ``model_dir``, the output directory of :func:`final_model_publish`. If it is omitted, they
first fit the same model on the source tables.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starcast.columns import CUSTOMER, FEATURES, LABEL, TEST, TRAIN
from starcast.functions.dates import week_start
from starcast.models.classifier import load_latest_setting
from starcast.models.published import INPUT_COLUMNS, ReviewModel
from starcast.models.settings import MAX_FIT_ROWS, PRESET_SETTINGS, Setting
from starcast.operators.encoding import is_ready
from starcast.operators.facts import unreviewed_items, with_durations, with_finite_price
from starcast.operators.preparation import Preparation
from starcast.operators.scaling import scale_stats
from starcast.operators.splitting import in_split
from starcast.plans.features import prepare
from starcast.sources.shop import read_shop, read_table
from starcast.storage.files import Location
from starcast.storage.scratch import materialize, releases_intermediates
from starcast.storage.tables import Table, VersionLog, output_folder

__all__ = [
    "final_model_publish",
    "request_feature_drift",
    "request_features",
    "score_unreviewed_orders",
]

ITEM_PREDICTION_COLUMNS = (
    "order_id",
    "item_no",
    CUSTOMER,
    "status",
    "probability",
    "prediction",
)
FINAL_MODEL = "tuned_forest"


def holdout_inputs(prepared: Preparation) -> DataFrame:
    """Return the hash, label and unscaled model inputs of each test row."""
    return prepared.rows.filter(in_split(TEST)).select(
        "row_hash", LABEL, *INPUT_COLUMNS
    )


def final_setting(
    spark: SparkSession, search_dir: str | None, max_fit_rows: int | None
) -> Setting:
    """Return the best forest hyperparameters from ``search_dir``, or the preset, with ``max_fit_rows`` applied."""
    setting = (
        load_latest_setting(Location(spark, search_dir) / FINAL_MODEL)
        if search_dir
        else PRESET_SETTINGS[FINAL_MODEL]
    )
    return replace(setting, max_fit_rows=max_fit_rows)


def _fit_and_publish(
    prepared: Preparation, folder: Location, setting: Setting
) -> ReviewModel:
    return ReviewModel.fit(prepared, setting).publish(
        folder, proof=holdout_inputs(prepared).drop(LABEL)
    )


def load_or_publish_model(
    data_dir: str,
    out: Location,
    model_dir: str | None,
    prepared: Preparation | None = None,
) -> ReviewModel:
    """Load the model from ``model_dir`` if given, otherwise from ``out``, where the first run fits and publishes it."""
    folder = Location(out.spark, model_dir) if model_dir else out / "model"
    if model_dir or VersionLog(folder).count():
        return ReviewModel.load(folder)
    return _fit_and_publish(
        prepared or prepare(out.spark, data_dir), folder, PRESET_SETTINGS[FINAL_MODEL]
    )


def final_model_publish(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    search_dir: str | None = None,
    max_fit_rows: int | None = MAX_FIT_ROWS,
) -> DataFrame:
    """Publish the tuned forest with its lookup tables and scaler, and score the holdout set with the saved model."""
    setting = final_setting(spark, search_dir, max_fit_rows)
    prepared = prepare(spark, data_dir)
    scored = _fit_and_publish(prepared, output_folder(spark, model_dir), setting).score(
        holdout_inputs(prepared)
    )
    return scored.select(
        "row_hash", LABEL, is_ready().alias("scored"), "probability", "prediction"
    )


def read_unreviewed_items(spark: SparkSession, data_dir: str) -> DataFrame:
    items = read_table(spark, data_dir, "shop_order_items", item_no="int")
    return unreviewed_items(read_shop(spark, data_dir)._replace(items=items))


@releases_intermediates
def score_unreviewed_orders(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score every item of the unreviewed orders and write the predictions, including rows that cannot be scored."""
    out = output_folder(spark, out_dir)
    scored = load_or_publish_model(data_dir, out, model_dir).score(
        read_unreviewed_items(spark, data_dir)
    )
    return Table(out / "predictions").replace(scored.select(*ITEM_PREDICTION_COLUMNS))


def request_inputs(requests: DataFrame) -> DataFrame:
    """Return the ID, timestamp and unscaled model inputs of each prediction request."""
    return with_durations(with_finite_price(requests)).select(
        "request_id", "requested_at", *INPUT_COLUMNS
    )


def _scaled_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    prepared = prepare(spark, data_dir)
    requests = request_inputs(read_table(spark, data_dir, "score_requests")).distinct()
    return prepared.scaling(TRAIN).apply(prepared.encoding.with_status(requests))


def request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate retried requests and return their scaled features, with a status explaining unscorable ones."""
    return _scaled_requests(spark, data_dir).select("request_id", "status", *FEATURES)


def request_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each scaled request feature's weekly median and IQR, to detect drift from training (median 0, IQR 1)."""
    scorable = _scaled_requests(spark, data_dir).filter(is_ready())
    weekly = materialize(
        scorable.select(week_start(col("requested_at")).alias("week_start"), *FEATURES)
    )
    stats = scale_stats(weekly, by=["week_start"])
    return stats.select(
        "week_start",
        "feature",
        "n_rows",
        "median",
        (col("q3") - col("q1")).alias("iqr"),
    )
