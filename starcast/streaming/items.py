"""Score order items as they arrive, using Structured Streaming."""

from pyspark.sql import DataFrame, SparkSession

from starcast.columns import CUSTOMER, DURATION_COLUMNS, MEAN_FEATURES
from starcast.operators.facts import join_customers, join_products, with_durations
from starcast.operators.narrowing import prefilter_for_join
from starcast.plans.scoring import ITEM_PREDICTION_COLUMNS, load_or_publish_model
from starcast.sources.shop import read_table, stream_table
from starcast.storage.scratch import materialize, releases_intermediates
from starcast.storage.tables import Table, output_folder
from starcast.streaming.micro_batches import run_stream

__all__ = ["score_order_item_stream"]


@releases_intermediates
def score_order_item_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Score incoming items using a snapshot of orders, customers and products taken at job start."""
    out = output_folder(spark, out_dir)
    model = load_or_publish_model(data_dir, out, model_dir)
    orders, customers, products = (
        read_table(spark, data_dir, name)
        for name in ("shop_orders", "shop_customers", "shop_products")
    )
    # The model is fixed for the run, so look up the mean encodings once per customer instead of per item.
    features = join_customers(with_durations(orders), model.encoding.apply(customers))
    features = materialize(
        features.select("order_id", CUSTOMER, *DURATION_COLUMNS, *MEAN_FEATURES),
        compact=True,
    )
    predictions = Table(out / "item_predictions")

    def score_batch(items: DataFrame, batch_id: int) -> None:
        enriched = join_products(
            items, prefilter_for_join(products, items, "product_id")
        )
        enriched = enriched.join(
            prefilter_for_join(features, items, "order_id"), "order_id", "left"
        )
        predictions.append(
            model.score_encoded(enriched).select(*ITEM_PREDICTION_COLUMNS), batch_id
        )

    stream = stream_table(spark, data_dir, "shop_order_items", item_no="int")
    run_stream(stream, score_batch, out / "checkpoints" / "item_predictions", interval)
    return predictions.read()
