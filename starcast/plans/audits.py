"""Data quality checks for the source tables, joins and cleaning steps."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    get,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from starcast.columns import (
    CLEAN_COLUMNS,
    CUSTOMER,
    DATE_STRING_COLUMNS,
    TIMESTAMP_COLUMNS,
    DURATION_COLUMNS,
    FACT_COLUMNS,
    SCORE,
    STATE,
)
from starcast.functions.numbers import safe_divide, total
from starcast.operators import cleaning
from starcast.operators.facts import weighted_fact_rows, with_durations
from starcast.operators.quantiles import approx_quantiles
from starcast.session import create_local_df
from starcast.sources.shop import Shop, read_shop, read_table
from starcast.storage.scratch import materialize

__all__ = [
    "approx_duration_quantiles",
    "cleaning_funnel",
    "fact_missing_values",
    "join_fanout_profile",
    "source_key_audit",
]

FUNNEL_STAGES = (
    "joined",
    "chronology",
    "outliers",
    "complete",
    "distinct",
    "repeated_state",
    "repeat_customer",
)
STAGE_NUMBERS = {stage: number for number, stage in enumerate(FUNNEL_STAGES, start=1)}
DURATION_PERCENTS = (1, 5, 25, 50, 75, 95, 99)


def _count_rows_per_key(key: str, **tables: DataFrame) -> DataFrame:
    """Count each table's rows per value of ``key``. Aggregating a union avoids joining the tables."""
    tagged = [df.select(key, lit(name).alias("source")) for name, df in tables.items()]
    counts = [count_if(col("source") == name).alias(name) for name in tables]
    return reduce(DataFrame.unionByName, tagged).groupBy(key).agg(*counts)


def _audit_link(
    relationship: str, child: DataFrame, parent: DataFrame, key: str
) -> DataFrame:
    n_children = col("n_children")
    n_parents = col("n_parents")
    return _count_rows_per_key(key, n_children=child, n_parents=parent).agg(
        lit(relationship).alias("link"),
        total(n_children).alias("n_rows"),
        count_if(n_children > 0).alias("n_keys"),
        total(n_children, n_parents == 0).alias("n_orphan_rows"),
        total(n_parents, n_children == 0).alias("n_unused_parents"),
        coalesce(F.max(n_children), lit(0)).alias("max_rows_per_key"),
    )


def source_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the five foreign keys for orphan rows, unreferenced parent rows and key skew."""
    shop = read_shop(spark, data_dir)
    audits = [
        _audit_link("order_customer", shop.orders, shop.customers, "customer_id"),
        _audit_link("review_order", shop.reviews, shop.orders, "order_id"),
        _audit_link("item_order", shop.items, shop.orders, "order_id"),
        _audit_link("item_product", shop.items, shop.products, "product_id"),
        _audit_link(
            "item_seller",
            shop.items,
            read_table(spark, data_dir, "shop_sellers"),
            "seller_id",
        ),
    ]
    return reduce(DataFrame.unionByName, audits)


def join_fanout_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fact table's fan-out from joining orders to reviews and items."""
    per_order = _count_rows_per_key(
        "order_id",
        n_orders=read_table(spark, data_dir, "shop_orders"),
        n_reviews=read_table(spark, data_dir, "shop_reviews"),
        n_items=read_table(spark, data_dir, "shop_order_items"),
    )
    rows_per_order = greatest("n_reviews", lit(1)) * greatest("n_items", lit(1))
    return (
        per_order.filter(col("n_orders") > 0)
        .groupBy("n_reviews", "n_items")
        .agg(F.sum("n_orders").alias("n_orders"))
        .withColumn("n_fact_rows", col("n_orders") * rows_per_order)
    )


def fact_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the null values and unparseable dates in each fact column before cleaning."""
    parsed_columns = dict(zip(DATE_STRING_COLUMNS, TIMESTAMP_COLUMNS))

    def profile_column(name: str) -> Column:
        is_null = col(name).isNull()
        is_unparseable = (
            ~is_null & col(parsed_columns[name]).isNull()
            if name in parsed_columns
            else lit(False)
        )
        return struct(
            lit(name).alias("column_name"),
            total("n_copies").alias("n_rows"),
            total("n_copies", is_null).alias("n_null"),
            total("n_copies", is_unparseable).alias("n_unreadable"),
        )

    return (
        weighted_fact_rows(read_shop(spark, data_dir))
        .agg(array(*map(profile_column, FACT_COLUMNS)).alias("profiles"))
        .select(inline("profiles"))
        .withColumn(
            "missing_share",
            safe_divide(col("n_null") + col("n_unreadable"), col("n_rows")),
        )
    )


def _apply_repeat_filter_stage(df: DataFrame, key: str, stage: int) -> DataFrame:
    """Advance rows that passed the previous stage to ``stage`` if their key occurs more than once among them."""
    passed_previous = col("last_stage") == stage - 1
    singletons = materialize(
        cleaning.find_singleton_keys(df.filter(passed_previous), key)
    )
    last_stage = when(passed_previous & col("lone_salt").isNull(), stage).otherwise(
        col("last_stage")
    )
    return (
        df.join(singletons, cleaning.singleton_join_condition(key), "left")
        .withColumn("last_stage", last_stage)
        .select(*df.columns)
    )


def _facts_with_last_stage(shop: Shop) -> DataFrame:
    """Return deduplicated fact rows with ``n_copies`` and ``last_stage``, the number of the last stage passed."""
    is_chronological = cleaning.is_chronological()
    has_valid_durations = is_chronological & cleaning.DEFAULT_BOUNDS.contain_row()
    last_stage = (
        when(has_valid_durations & cleaning.is_complete(), STAGE_NUMBERS["distinct"])
        .when(has_valid_durations, STAGE_NUMBERS["outliers"])
        .when(is_chronological, STAGE_NUMBERS["chronology"])
        .otherwise(STAGE_NUMBERS["joined"])
    )
    deduplicated = (
        weighted_fact_rows(shop)
        .groupBy(*CLEAN_COLUMNS)
        .agg(F.sum("n_copies").alias("n_copies"))
    )
    facts = cleaning.with_salt(deduplicated).withColumn("last_stage", last_stage)
    facts = materialize(
        facts.select(CUSTOMER, STATE, SCORE, "salt", "n_copies", "last_stage")
    )
    facts = _apply_repeat_filter_stage(facts, STATE, STAGE_NUMBERS["repeated_state"])
    return _apply_repeat_filter_stage(facts, CUSTOMER, STAGE_NUMBERS["repeat_customer"])


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, customers and positive reviews remaining after each cleaning step."""
    customer_aggs, stage_aggs = [], []
    for stage, number in STAGE_NUMBERS.items():
        passed_stage = col("last_stage") >= number
        weight = col("n_copies") if number < STAGE_NUMBERS["distinct"] else lit(1)
        rows_col = f"rows_{number}"
        positive_col = f"positive_{number}"
        prev_rows_col = f"rows_{max(number - 1, 1)}"
        customer_aggs += [
            total(weight, passed_stage).alias(rows_col),
            total(weight, passed_stage & (cleaning.positive_label() == 1)).alias(
                positive_col
            ),
        ]
        stage_aggs.append(
            struct(
                lit(number).alias("stage_no"),
                lit(stage).alias("stage"),
                total(rows_col).alias("n_rows"),
                (total(prev_rows_col) - total(rows_col)).alias("n_dropped"),
                count_if(col(CUSTOMER).isNotNull() & (col(rows_col) > 0)).alias(
                    "n_customers"
                ),
                total(positive_col).alias("n_positive"),
            )
        )
    per_customer = (
        _facts_with_last_stage(read_shop(spark, data_dir))
        .groupBy(CUSTOMER)
        .agg(*customer_aggs)
    )
    return per_customer.agg(array(*stage_aggs).alias("stages")).select(inline("stages"))


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of the three durations over all orders, to review the outlier bounds."""
    orders = with_durations(read_table(spark, data_dir, "shop_orders"))
    estimates = approx_quantiles(
        orders, DURATION_COLUMNS, [pct / 100 for pct in DURATION_PERCENTS]
    )
    quantile_grid = [
        (name, index, pct)
        for name in DURATION_COLUMNS
        for index, pct in enumerate(DURATION_PERCENTS)
    ]
    return (
        create_local_df(spark, quantile_grid, "feature string, index int, pct int")
        .join(estimates, "feature", "left")
        .select(
            col("feature").alias("duration"),
            "pct",
            coalesce("n_rows", lit(0)).alias("n_values"),
            get("quantiles", "index").alias("days"),
        )
    )
