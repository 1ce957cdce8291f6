"""End-to-end study: ingest raw CSV exports, train and save four classifiers, publish the best and score orders."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from starcast.columns import CUSTOMER, TEST, TRAIN
from starcast.functions.hashing import dataset_fingerprint
from starcast.models import comparison
from starcast.models.classifier import Classifier, fit_and_save
from starcast.models.published import INPUT_COLUMNS, ReviewModel
from starcast.models.search import CONCURRENT_FITS, random_search
from starcast.models.settings import (
    DEFAULT_SETTINGS,
    MAX_FIT_ROWS,
    N_TRIALS,
    BoostingSetting,
    ForestSetting,
    sample_trials,
    with_max_fit_rows,
)
from starcast.operators.cleaning import build_cohort, class_counts
from starcast.operators.encoding import MeanEncoding
from starcast.operators.facts import (
    fact_rows,
    first_fact_rows,
    orders_without_children,
    with_durations,
)
from starcast.operators.metrics import class_report, confusion_cells, with_macro_metrics
from starcast.operators.preparation import Preparation
from starcast.operators.scaling import RobustScaling
from starcast.operators.splitting import in_split
from starcast.plans.loading import deduplicate_sources, load_exports
from starcast.session import run_concurrently
from starcast.sources.csv_feeds import DEFAULT_CSV, CsvOptions
from starcast.sources.exports import FEEDS, Exports
from starcast.sources.shop import SHOP_TABLES, Shop
from starcast.storage.files import Location
from starcast.storage.scratch import releases_intermediates
from starcast.storage.tables import (
    Table,
    VersionLog,
    ensure_tables,
    log_report,
    output_folder,
    write_reports,
)

__all__ = ["review_model_study", "study_to_scored_orders"]

_LOAD_TABLES = (*FEEDS, "quarantine", "load_report")
_COHORT_TABLES = ("cohort", "fact_preview")
_FEATURE_TABLES = (
    "features",
    "customer_means",
    "state_means",
    "scale_stats",
    "class_balance",
    "split_sizes",
)
_SEARCHES = {"tuned_forest": ForestSetting, "tuned_boosting": BoostingSetting}


def _build_cohort_tables(shop: Shop) -> dict[str, DataFrame]:
    return {"cohort": build_cohort(shop), "fact_preview": first_fact_rows(shop)}


def _build_feature_tables(cohort: DataFrame) -> dict[str, DataFrame]:
    prepared = Preparation(cohort)
    return {
        "features": prepared.features,
        "customer_means": prepared.encoding.customers,
        "state_means": prepared.encoding.states,
        "scale_stats": prepared.scale_stats(),
        "class_balance": class_counts(cohort),
        "split_sizes": prepared.split_sizes(),
    }


def _fit_models(
    train: DataFrame,
    out: Location,
    n_trials: int,
    max_fit_rows: int | None,
    concurrent_fits: int,
) -> dict[str, Classifier]:
    def tune_model(name: str) -> Classifier:
        trials = with_max_fit_rows(
            sample_trials(_SEARCHES[name], n_trials), max_fit_rows
        )
        result = random_search(train, trials, out / "models" / name, concurrent_fits)
        Table(out / "reports" / f"{name}_trials").replace(result.scores)
        return result.winner

    fit_tasks = {
        name: partial(fit_and_save, train, setting, out / "models" / name)
        for name, setting in with_max_fit_rows(DEFAULT_SETTINGS, max_fit_rows).items()
    }
    fit_tasks |= {name: partial(tune_model, name) for name in _SEARCHES}
    return dict(zip(fit_tasks, run_concurrently(out.spark, fit_tasks.values())))


def _write_model_reports(
    models: dict[str, Classifier], features: DataFrame, folder: Location
) -> dict[str, DataFrame]:
    counts = comparison.model_counts(models, features)
    return write_reports(
        folder,
        model_metrics=with_macro_metrics(counts),
        model_settings=comparison.model_settings(folder.spark, models),
        class_report=class_report(counts.filter(in_split(TEST)), by=["model"]),
        confusion=confusion_cells(counts.filter(in_split(TEST)), by=["model"]),
        importances=comparison.feature_importances(folder.spark, models),
        model_choice=comparison.choice_report(
            comparison.Evaluation(models, counts), searched=_SEARCHES
        ),
    )


def _publish_selected_model(
    name: str, classifier: Classifier, tables: dict[str, DataFrame], out: Location
) -> None:
    """Publish a fitted model with the study's training means and scaler, unless that version is already published."""
    metadata = {"model": name, "fit": VersionLog(out / "models" / name).newest()[0]}
    if VersionLog(out / "model").latest_note() != metadata:
        encoding = MeanEncoding(tables["customer_means"], tables["state_means"])
        scaler = RobustScaling.from_stats(
            tables["scale_stats"].filter(in_split(TRAIN)).collect()
        )
        verification_df = tables["cohort"].select(*INPUT_COLUMNS)
        ReviewModel(classifier, encoding, scaler).publish(
            out / "model", verification_df, **metadata
        )


@releases_intermediates
def review_model_study(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_trials: int = N_TRIALS,
    max_fit_rows: int | None = MAX_FIT_ROWS,
    concurrent_fits: int = CONCURRENT_FITS,
    csv: CsvOptions = DEFAULT_CSV,
) -> DataFrame:
    """Train and save four classifiers from the CSV exports in ``data_dir``, and return their train and test metrics.

    The best of the four is published to ``<out_dir>/model``, ready for scoring.

    Every stage is checkpointed in ``out_dir`` with a fingerprint of its input. Reruns skip completed stages,
    models and search trials, and recompute them only if the exports have changed.
    """
    out = output_folder(spark, out_dir)
    files = (
        Exports(spark, data_dir, csv.feed_paths)
        .listing()
        .withColumn("options", lit(repr(csv)))
    )
    run_stage = partial(
        ensure_tables,
        out / "tables",
        files.agg(dataset_fingerprint(*files.columns)).first()[0],
    )

    tables = run_stage(_LOAD_TABLES, partial(load_exports, spark, data_dir, csv))
    tables |= run_stage(
        _COHORT_TABLES, partial(_build_cohort_tables, deduplicate_sources(tables))
    )
    tables |= run_stage(
        _FEATURE_TABLES, partial(_build_feature_tables, tables["cohort"])
    )
    for name in ("fact_preview", "class_balance", "split_sizes"):
        log_report(name, tables[name])

    models = _fit_models(
        tables["features"].filter(in_split(TRAIN)),
        out,
        n_trials,
        max_fit_rows,
        concurrent_fits,
    )
    reports = _write_model_reports(models, tables["features"], out / "reports")
    selected_name = reports["model_choice"].filter("chosen").first().model
    _publish_selected_model(selected_name, models[selected_name], tables, out)
    return reports["model_metrics"]


@releases_intermediates
def study_to_scored_orders(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_trials: int = N_TRIALS,
    max_fit_rows: int | None = MAX_FIT_ROWS,
    concurrent_fits: int = CONCURRENT_FITS,
    csv: CsvOptions = DEFAULT_CSV,
) -> DataFrame:
    """Score the exports' unreviewed order lines with the model selected by the study, and write the predictions.

    If ``out_dir`` holds a completed study of the same exports, it is reused without refitting.
    """
    out = output_folder(spark, out_dir)
    review_model_study(
        spark, data_dir, out.path, n_trials, max_fit_rows, concurrent_fits, csv
    )
    shop = deduplicate_sources(
        {feed: Table(out / "tables" / feed).read() for feed in SHOP_TABLES}
    )
    facts = fact_rows(
        shop._replace(
            orders=orders_without_children(shop.orders, shop.reviews),
            reviews=shop.reviews.limit(0),
        )
    )
    order_lines = with_durations(facts.filter(col("product_id").isNotNull()).distinct())
    model_col = lit(VersionLog(out / "model").latest_note()["model"]).alias("model")
    cols = (
        "order_id",
        CUSTOMER,
        "product_id",
        "seller_id",
        "price",
        model_col,
        "status",
        "probability",
        "prediction",
    )
    return Table(out / "predictions").replace(
        ReviewModel.load(out / "model").score(order_lines).select(*cols)
    )
