from collections import Counter, defaultdict
from dataclasses import replace
from statistics import fmean

import pytest
from pyspark.sql.functions import avg, col, count

from starcast.models.published import INPUT_COLUMNS, ReviewModel, VerificationError
from starcast.operators.scaling import RobustScaling
from starcast.plans import campaigns, campaigns_sql, features_sql, scoring, scoring_sql
from starcast.sources.shop import read_table
from starcast.storage.files import Location
from starcast.storage.tables import VersionLog, read_output
from starcast.streaming.requests import score_request_stream
from tests.support import assert_same_rows, macro_precision, collect_sorted, run_sql


def test_published_model_scores_only_usable_test_rows_with_acceptable_precision(
    published, medium_dir, rule_precision
):
    encoded_rows = run_sql(medium_dir, features_sql.MEAN_ENCODED_ROWS).to_pylist()
    expected = [
        (row["row_hash"], row["positive"], row["usable"])
        for row in encoded_rows
        if row["split"] == "test"
    ]
    assert sorted(row[:3] for row in published.held_out) == sorted(expected)
    for row in published.held_out:
        assert (
            row.scored == (row.probability is not None) == (row.prediction is not None)
        )

    confusion = Counter((row.positive, row.prediction) for row in published.held_out)
    assert (
        macro_precision(
            confusion[0, 0], confusion[0, 1], confusion[1, 0], confusion[1, 1]
        )
        >= rule_precision - 0.05
    )


def test_failed_verification_keeps_previous_model_version(
    spark, published, medium_dir, monkeypatch
):
    folder = Location(spark, published.folder)
    model = ReviewModel.load(folder)
    previous_version = VersionLog(folder).latest()
    verification_df = scoring.request_inputs(
        read_table(spark, medium_dir, "score_requests")
    ).select(*INPUT_COLUMNS)
    corrupted_scaling = RobustScaling(
        model.scaling.medians | {"mean_by_customer": 0.0}, model.scaling.divisors
    )

    monkeypatch.setattr(
        ReviewModel,
        "_read",
        classmethod(lambda *_: replace(model, scaling=corrupted_scaling)),
    )
    with pytest.raises(VerificationError):
        model.publish(folder, verification_df)
    assert VersionLog(folder).latest() == previous_version


def test_missing_model_raises_instead_of_refitting(spark, medium_dir, tmp_path):
    with pytest.raises(FileNotFoundError):
        scoring.score_unreviewed_orders(spark, medium_dir, model_dir=str(tmp_path))


def test_reports_are_consistent_for_refitted_and_saved_models(
    spark, published, medium_dir
):
    scored_rows = [row for row in published.held_out if row.scored]
    curve = collect_sorted(
        campaigns.model_threshold_curve(spark, medium_dir),
        "threshold_pct",
        "n_selected",
        "precision",
    )
    assert [n for _, n, _ in curve] == [
        sum(row.probability >= pct / 100 for row in scored_rows) for pct in range(101)
    ]
    assert curve[50][2] > curve[0][2]

    deciles = collect_sorted(
        campaigns.model_gain_deciles(spark, medium_dir, published.folder),
        "decile",
        "n_positive",
        "lift",
    )
    assert sum(n for _, n, _ in deciles) == sum(row.positive for row in scored_rows)
    assert deciles[0][2] > 1 > deciles[9][2]

    bins = collect_sorted(
        campaigns.model_calibration(spark, medium_dir, published.folder), "n_rows"
    )
    assert sum(n for (n,) in bins) == len(scored_rows)


def test_campaign_audience_is_built_from_scored_unreviewed_items(
    spark, published, medium_dir, tmp_path
):
    campaigns.campaign_audience(spark, medium_dir, str(tmp_path), published.folder)
    customers = campaigns.campaign_audience(
        spark, medium_dir, str(tmp_path), published.folder
    ).collect()
    predictions_df = read_output(spark, f"{tmp_path}/predictions")
    expected_statuses = run_sql(medium_dir, scoring_sql.UNREVIEWED_ITEM_STATUSES)
    assert_same_rows(
        predictions_df.drop("probability", "prediction"), expected_statuses
    )

    items_by_customer = defaultdict(list)
    for row in predictions_df.collect():
        assert (row.status == "ready") == (row.probability is not None)
        if row.status == "ready":
            items_by_customer[row.customer_unique_id].append(row)
    assert len(customers) == len(items_by_customer)
    for customer in customers:
        items = items_by_customer[customer.customer_unique_id]
        assert (customer.n_rows, customer.n_orders) == (
            len(items),
            len({row.order_id for row in items}),
        )
        assert customer.probability == pytest.approx(
            fmean(row.probability for row in items), abs=1e-14
        )
    selected = sorted(
        (row.customer_unique_id, row.probability)
        for row in customers
        if row.probability >= 0.5
    )
    assert collect_sorted(read_output(spark, f"{tmp_path}/audience")) == selected

    rule_audience = set(
        run_sql(medium_dir, campaigns_sql.RULE_CAMPAIGN_AUDIENCE)[
            "customer_unique_id"
        ].to_pylist()
    )
    overlap = campaigns.audience_overlap(spark, medium_dir, published.folder).collect()
    expected = Counter(
        (customer.selected, customer.customer_unique_id in rule_audience)
        for customer in customers
    )
    assert {(row.by_model, row.by_rule): row.n_people for row in overlap} == expected


def test_score_is_independent_of_other_rows_in_batch(spark, published, medium_dir):
    model = ReviewModel.load(Location(spark, published.folder))
    requests_df = scoring.request_inputs(
        read_table(spark, medium_dir, "score_requests")
    )
    is_expensive = col("price") > 300
    assert_same_rows(
        model.score_batch(requests_df.filter(is_expensive)),
        model.score(requests_df).filter(is_expensive),
    )


def test_edge_case_items_get_expected_status(spark, odd_dir):
    predictions_df = scoring.score_unreviewed_orders(spark, odd_dir).drop(
        "probability", "prediction"
    )
    assert_same_rows(
        predictions_df, run_sql(odd_dir, scoring_sql.UNREVIEWED_ITEM_STATUSES)
    )


@pytest.mark.parametrize("data", ["medium_dir", "odd_dir"])
def test_approx_campaign_reach_is_within_tolerance(request, spark, data):
    data_dir = request.getfixturevalue(data)
    exact = {
        row["customer_state"]: row
        for row in run_sql(data_dir, campaigns_sql.EXACT_CAMPAIGN_REACH).to_pylist()
    }
    estimates = campaigns.approx_campaign_reach(spark, data_dir).collect()
    assert len(estimates) == len(exact)
    for state, n_orders, n_customers in estimates:
        assert n_orders == exact[state]["n_orders"]
        assert (
            1 <= n_customers == pytest.approx(exact[state]["n_people"], rel=0.05, abs=2)
        )


def test_customers_with_high_mean_scores_get_higher_probabilities(
    spark, published, medium_dir
):
    means_df = ReviewModel.load(Location(spark, published.folder)).encoding.customers
    for job in (scoring.score_unreviewed_orders, score_request_stream):
        ready_df = job(spark, medium_dir, model_dir=published.folder).filter(
            "status = 'ready'"
        )
        groups = ready_df.join(means_df, "customer_unique_id").groupBy(
            col("mean_by_customer") >= 3.5
        )
        (_, n_low, avg_low), (_, n_high, avg_high) = collect_sorted(
            groups.agg(count("*"), avg("probability"))
        )
        assert min(n_low, n_high) >= 100 and avg_high > avg_low
