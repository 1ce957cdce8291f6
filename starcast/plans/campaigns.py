"""Jobs that plan a review campaign: reach estimation, audience selection and expected performance.

As in :mod:`starcast.plans.scoring`, a job first fits the final model if no ``model_dir`` is given.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    least,
    xxhash64,
)

from starcast.columns import CUSTOMER, ORDER_FEATURES, STATE
from starcast.functions.numbers import all_not_null
from starcast.models.published import ReviewModel
from starcast.models.rule import rule_probability
from starcast.models.settings import PRESET_SETTINGS
from starcast.operators.encoding import is_ready
from starcast.operators.facts import join_customers, orders_without_children
from starcast.operators.preparation import Preparation
from starcast.operators.targeting import (
    AUDIENCE_THRESHOLD,
    audience_candidates,
    calibration,
    gain_deciles,
    is_selected,
    threshold_curve,
)
from starcast.plans.features import prepare
from starcast.plans.scoring import (
    FINAL_MODEL,
    holdout_inputs,
    read_unreviewed_items,
    score_unreviewed_orders,
)
from starcast.sources.shop import read_table
from starcast.storage.files import Location
from starcast.storage.scratch import materialize, releases_intermediates
from starcast.storage.tables import Table, output_folder

__all__ = [
    "approx_campaign_reach",
    "audience_overlap",
    "campaign_audience",
    "model_calibration",
    "model_gain_deciles",
    "model_threshold_curve",
    "rule_campaign_audience",
]

# A HyperLogLog (HLL) sketch with 2**15 registers has a standard error of about 0.6%.
REACH_SKETCH_BITS = 15


def _load_or_fit_model(
    spark: SparkSession, model_dir: str | None, prepared: Callable[[], Preparation]
) -> ReviewModel:
    """Load the model from ``model_dir`` if given. Otherwise fit one without saving it, as reports need no copy."""
    if model_dir:
        return ReviewModel.load(Location(spark, model_dir))
    return ReviewModel.fit(prepared(), PRESET_SETTINGS[FINAL_MODEL])


def _score_holdout(
    spark: SparkSession, data_dir: str, model_dir: str | None
) -> DataFrame:
    prepared = prepare(spark, data_dir)
    return (
        _load_or_fit_model(spark, model_dir, lambda: prepared)
        .score(holdout_inputs(prepared))
        .filter(is_ready())
    )


def approx_campaign_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct customers with unreviewed orders per state, to size a campaign before scoring."""
    orders = read_table(spark, data_dir, "shop_orders")
    reviews = read_table(spark, data_dir, "shop_reviews")
    # Hash the ID first because HLL sketches ignore empty strings, which are valid IDs here.
    sketch = hll_sketch_agg(xxhash64(CUSTOMER), REACH_SKETCH_BITS)
    return (
        join_customers(
            orders_without_children(orders, reviews),
            read_table(spark, data_dir, "shop_customers"),
        )
        .filter(col(CUSTOMER).isNotNull())
        .groupBy(STATE)
        .agg(
            count("*").alias("n_orders"),
            least(hll_sketch_estimate(sketch), count("*")).alias("n_people"),
        )
    )


@releases_intermediates
def campaign_audience(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score customers with unreviewed orders, and write those likely to review positively to the audience table."""
    output = output_folder(spark, out_dir)
    predictions = score_unreviewed_orders(spark, data_dir, output.path, model_dir)
    candidates = audience_candidates(predictions.filter(is_ready())).withColumn(
        "selected", is_selected()
    )
    scored_customers = Table(output / "rated_people").replace(candidates)
    Table(output / "audience").replace(
        scored_customers.filter("selected").select(CUSTOMER, "probability")
    )
    return scored_customers


def rule_campaign_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a baseline audience using only customers' past review scores, to compare with the model's audience."""
    encoding = prepare(spark, data_dir).encoding
    # All rows of a customer get the same probability, so aggregate before joining the lookup table.
    return (
        read_unreviewed_items(spark, data_dir)
        .filter(all_not_null(ORDER_FEATURES))
        .join(encoding.states, STATE, "left_semi")
        .groupBy(CUSTOMER)
        .agg(count("*").alias("n_rows"), count_distinct("order_id").alias("n_orders"))
        .join(
            encoding.customers.select(
                CUSTOMER, rule_probability().alias("probability")
            ),
            CUSTOMER,
        )
        .filter(is_selected())
    )


def audience_overlap(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Count the customers selected by the model, the rule, both or neither, to show what the model adds."""
    model = _load_or_fit_model(spark, model_dir, partial(prepare, spark, data_dir))
    scored_items = model.score(read_unreviewed_items(spark, data_dir)).filter(
        is_ready()
    )
    candidates = audience_candidates(
        materialize(scored_items.select(CUSTOMER, "order_id", "probability"))
    )
    selected_by_rule = rule_probability() >= AUDIENCE_THRESHOLD
    return (
        candidates.join(
            model.encoding.customers.select(
                CUSTOMER, selected_by_rule.alias("by_rule")
            ),
            CUSTOMER,
        )
        .groupBy(is_selected().alias("by_model"), "by_rule")
        .agg(count("*").alias("n_people"), avg("probability").alias("mean_probability"))
    )


def model_threshold_curve(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Show how precision and reach on the holdout set change with the probability threshold."""
    return threshold_curve(_score_holdout(spark, data_dir, model_dir))


def model_gain_deciles(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Show how many positive reviews a campaign captures by targeting the top-scoring deciles."""
    return gain_deciles(_score_holdout(spark, data_dir, model_dir))


def model_calibration(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Check on the holdout set whether probabilities are calibrated, as campaign budgeting assumes."""
    return calibration(_score_holdout(spark, data_dir, model_dir))
