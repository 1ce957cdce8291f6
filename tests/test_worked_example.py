"""Test the reports against hand-calculated results for a synthetic dataset of nine orders.

The cohort has four rows: Ann's orders o1 and o2, and the two items in Bob's order o3. Both train/test splits are
hash-based: the row-level split holds out o2 and the order-level split holds out o3.
"""

from datetime import date, datetime, timedelta

import pytest

from starcast.columns import CUSTOMER, DATE_STRING_COLUMNS, FEATURES, SCORE, STATE
from starcast.plans import audits, baseline, campaigns, cohort, facts, features, scoring
from starcast.streaming.cohort_refresh import cohort_incremental_refresh
from tests.odd_shop import to_arrow_table, write_tables
from tests.support import collect_sorted


def dates(days_to_carrier: float, days_to_estimate: float = 10) -> list[str]:
    return [
        str(datetime(2022, 12, 1) + timedelta(days))
        for days in (0, days_to_carrier, days_to_estimate)
    ]


ORDERS = [
    ("o1", "ann", "SP", dates(2)),
    ("o2", "ann", "SP", dates(3.5, 3)),  # shipped after the estimated delivery date
    (
        "o3",
        "bob",
        "RJ",
        dates(2.5),
    ),  # one order with two items counts as a repeat customer
    ("o4", "cat", "SP", dates(1)),  # Cat's only row after o5 is filtered out
    ("o5", "cat", "AM", dates(1)),  # the only row for state AM
    ("o6", "dan", "SP", dates(0)),  # carrier date is not later than the approval date
    ("o7", "dan", "SP", dates(50)),  # only just qualifies as an outlier
    ("o8", "ann", "SP", dates(4)),  # no review
    (
        "o9",
        None,
        None,
        ["2022-12-01", "soon", "2022-12-11"],
    ),  # no customer, no items, two reviews
]
# Order o0, product p0 and seller s0 are orphan keys, missing from their parent tables.
BASKETS = {
    "o0": [0],
    "o1": [1, 1],
    "o2": [2],
    "o3": [1, 2],
    "o4": [1],
    "o5": [1],
    "o6": [1],
    "o7": [1],
    "o8": [1, 2],
}
PRICES = [5.0, 10.0, 30.0]
SCORES = [
    ("o0", 5),
    ("o1", 5),
    ("o2", 2),
    ("o3", 3),
    ("o4", 5),
    ("o5", 1),
    ("o6", 5),
    ("o7", 3),
    ("o9", 4),
    ("o9", 1),
]
ANSWERED_AT_OVERRIDES = {"o3": datetime(2023, 1, 1), "o2": None}
REQUESTS = [
    (1, datetime(2024, 1, 1), "ann", "SP", 3, 30.0, *dates(3)),
    (1, datetime(2024, 1, 1), "ann", "SP", 3, 30.0, *dates(3)),
    (2, datetime(2024, 1, 7, 23, 59), "bob", "RJ", 1, 10.0, *dates(2.5)),
    (3, datetime(2024, 1, 8), "bob", "SP", 1, 10.0, *dates(2.5, 11)),
    (4, datetime(2024, 1, 8), "cat", "AM", 1, float("nan"), *dates(2.5)),
    (5, datetime(2024, 1, 8), "cat", "AM", 1, 10.0, *dates(2.5)),
    (6, datetime(2024, 1, 8), "bob", "AM", 1, 10.0, *dates(2.5)),
]


@pytest.fixture(scope="module")
def shop_dir(tmp_path_factory) -> str:
    def build_table(columns, rows):
        return to_arrow_table([dict(zip(columns, row, strict=True)) for row in rows])

    orders = [
        (order_id, f"c-{order_id}", *timestamps)
        for order_id, _, _, timestamps in ORDERS
    ]
    customers = [
        (f"c-{order_id}", customer, "town", state)
        for order_id, customer, state, _ in ORDERS
        if customer
    ]
    customers.append(("c-idle", "eve", "town", "SP"))
    reviews = [
        (order_id, score, ANSWERED_AT_OVERRIDES.get(order_id, datetime(2022, 12, 31)))
        for order_id, score in SCORES
    ]
    items = [
        (order_id, item_no, f"p{product_idx}", f"s{product_idx}", PRICES[product_idx])
        for order_id, basket in BASKETS.items()
        for item_no, product_idx in enumerate(basket, start=1)
    ]
    products = [("p1", "toys", 1), ("p2", "books", 3), ("p3", "tools", 2)]
    sellers = [("s1", "north", "SP"), ("s2", "south", "RJ"), ("s3", "west", "AM")]
    request_columns = [
        "request_id",
        "requested_at",
        CUSTOMER,
        STATE,
        "product_photos_qty",
        "price",
        *DATE_STRING_COLUMNS,
    ]
    tables = {
        "shop_orders": build_table(
            ["order_id", "customer_id", *DATE_STRING_COLUMNS], orders
        ),
        "shop_customers": build_table(
            ["customer_id", CUSTOMER, "customer_city", STATE], customers
        ),
        "shop_reviews": build_table(["order_id", SCORE, "answered_at"], reviews),
        "shop_order_items": build_table(
            ["order_id", "item_no", "product_id", "seller_id", "price"], items
        ),
        "shop_products": build_table(
            ["product_id", "product_category_name", "product_photos_qty"], products
        ),
        "shop_sellers": build_table(
            ["seller_id", "seller_city", "seller_state"], sellers
        ),
        "score_requests": build_table(request_columns, REQUESTS),
    }
    return write_tables(tmp_path_factory.mktemp("worked_example"), tables)


def approx_rows(*rows: tuple) -> list:
    return [pytest.approx(row, abs=1e-9) for row in rows]


def test_key_audit_counts_orphans_and_unreferenced_parents(spark, shop_dir):
    assert collect_sorted(audits.source_key_audit(spark, shop_dir)) == [
        ("item_order", 12, 9, 1, 1, 2),
        ("item_product", 12, 3, 1, 1, 8),
        ("item_seller", 12, 3, 1, 1, 8),
        ("order_customer", 9, 9, 1, 1, 1),
        ("review_order", 10, 9, 1, 1, 2),
    ]


def test_orders_without_reviews_or_items_produce_fact_rows(spark, shop_dir):
    profile_df = audits.join_fanout_profile(spark, shop_dir)
    assert collect_sorted(profile_df) == [
        (0, 2, 1, 2),
        (1, 1, 5, 5),
        (1, 2, 2, 4),
        (2, 0, 1, 2),
    ]


def test_missing_values_are_counted_per_fact_row(spark, shop_dir):
    profiles = {
        column: stats
        for column, *stats in collect_sorted(
            audits.fact_missing_values(spark, shop_dir)
        )
    }
    assert profiles.pop("order_delivered_carrier_date") == [13, 0, 2, 2 / 13]
    for column in ("order_id", "order_approved_at", "order_estimated_delivery_date"):
        assert profiles.pop(column) == [13, 0, 0, 0]
    # Both o8 rows have a null score, and both o9 rows are null in all other remaining columns.
    assert list(profiles.values()) == [[13, 2, 0, 2 / 13]] * 9


def test_cleaning_funnel_counts_dropped_rows_per_step(spark, shop_dir):
    assert collect_sorted(audits.cleaning_funnel(spark, shop_dir)) == [
        (1, "joined", 13, 0, 4, 5),
        (2, "chronology", 10, 3, 4, 3),
        (3, "outliers", 9, 1, 3, 3),
        (4, "complete", 7, 2, 3, 3),
        (5, "distinct", 6, 1, 3, 2),
        (6, "repeated_state", 5, 1, 3, 2),
        (7, "repeat_customer", 4, 1, 2, 1),
    ]


def test_rejection_reason_is_first_failed_check(spark, shop_dir):
    assert collect_sorted(
        cohort.rejected_fact_rows(spark, shop_dir), "order_id", "reason"
    ) == [
        ("o6", "chronology"),
        ("o7", "outlier"),
        *[("o8", "incomplete")] * 2,
        *[("o9", "missing_date")] * 2,
    ]


def test_items_with_unmatched_product_and_seller_are_retained(spark, shop_dir):
    assert collect_sorted(
        facts.item_seller_details(spark, shop_dir).drop("order_id", "item_no")
    ) == [
        *[("p1", "s1", 10, "toys", 1, "north", "SP")] * 8,
        *[("p2", "s2", 30, "books", 3, "south", "RJ")] * 3,
        ("p0", "s0", 5, None, None, None, None),
    ]


@pytest.mark.parametrize(
    ("report", "expected"),
    [
        (cohort.class_balance, [(0, 3, 0.75, 1), (1, 1, 0.25, 2)]),
        (
            cohort.state_positive_reviews,
            [("RJ", 2, 0, 1, 0, 3), ("SP", 2, 1, 1, 0.5, 3.5)],
        ),
        (
            cohort.repeat_customer_profile,
            [("ann", 2, 2, 2, 1, 1, 3.5, False), ("bob", 2, 1, 2, 1, 0, 3, True)],
        ),
        (
            cohort.positive_share_by_delay,
            [(2, False, 3, 1, 1 / 3, 11 / 3), (3, True, 1, 0, 0, 2)],
        ),
    ],
)
def test_cohort_reports_return_expected_aggregates(spark, shop_dir, report, expected):
    assert collect_sorted(report(spark, shop_dir)) == approx_rows(*expected)


def test_incremental_refresh_adds_earlier_rows_when_buyer_becomes_repeat_customer(
    spark, shop_dir
):
    cohort_rows = collect_sorted(
        cohort_incremental_refresh(spark, shop_dir), CUSTOMER, SCORE, "entered_load"
    )
    assert cohort_rows == [("ann", 2, 3), ("ann", 5, 3), ("bob", 3, 2), ("bob", 3, 2)]


def test_grouped_split_keeps_order_rows_in_same_split(spark, shop_dir):
    splits = collect_sorted(
        features.order_grouped_split(spark, shop_dir), "order_id", "split"
    )
    assert splits == [("o1", "train"), ("o2", "train"), ("o3", "test"), ("o3", "test")]


def test_leakage_audit_compares_order_and_row_splits(spark, shop_dir):
    audit_df = baseline.split_leakage_audit(spark, shop_dir)
    assert collect_sorted(audit_df) == [
        ("by_order", 2, 0, 0, 0, 0),
        ("by_row", 1, 0, 1, 0, 1),
    ]


def test_feature_profile_uses_only_training_rows(spark, shop_dir):
    assert collect_sorted(
        features.feature_label_profile(spark, shop_dir)
    ) == approx_rows(
        ("days_expec_del_vs_actual_del", 3, 7.5, 8, 8, 7.5, 1),
        ("days_pay_delivery", 3, 2, 2.5, 2, 2.5, -1),
        ("mean_by_customer", 3, 3, 5, 5, 3, 1),
        ("mean_by_state", 3, 3, 5, 5, 3, 1),
        ("price", 3, 10, 30, 10, 20, -0.5),
        ("product_photos_qty", 3, 1, 3, 1, 2, -0.5),
        ("days_pay_expect", 3, -10, -10, -10, -10, None),
    )


def test_cross_validation_uses_out_of_fold_means(spark, shop_dir):
    # Ann's 5-star row (out-of-fold mean 2) is classified correctly for cutoffs up to 2.
    # Her 2-star row (out-of-fold mean 5) is always misclassified.
    low_cutoff_rows = [
        (trial, 0.75 + trial / 4, 2, 0.5, 0, 1, trial == 1) for trial in range(1, 6)
    ]
    high_cutoff_rows = [
        (trial, 0.75 + trial / 4, 2, 0, 0, 0, False) for trial in range(6, 18)
    ]
    assert (
        collect_sorted(baseline.rule_cutoff_cross_validation(spark, shop_dir))
        == low_cutoff_rows + high_cutoff_rows
    )


def test_rule_campaign_audience_ignores_held_out_scores(spark, shop_dir):
    assert collect_sorted(campaigns.rule_campaign_audience(spark, shop_dir)) == [
        ("ann", 2, 1, 1.0)
    ]


def test_request_features_are_scaled_with_training_statistics(spark, shop_dir):
    # The medians are 1, 10, 2.5, 7.5, -10, 3 and 3, and the divisors 1, 10, 0.25, 0.25, 1, 1 and 1.
    assert sorted(
        collect_sorted(scoring.request_features(spark, shop_dir))
    ) == approx_rows(
        (1, "ready", 2, 2, 2, -2, 0, 2, 2),
        (2, "ready", 0, 0, 0, 0, 0, 0, 0),
        (3, "ready", 0, 0, 0, 4, -1, 0, 2),
        (4, "incomplete", 0, None, 0, 0, 0, None, None),
        (5, "unseen_customer", 0, 0, 0, 0, 0, None, None),
        (6, "unseen_state", 0, 0, 0, 0, 0, 0, None),
    )


def test_feature_drift_groups_deduplicated_ready_requests_by_week_starting_monday(
    spark, shop_dir
):
    week1_stats = zip(FEATURES, [1, 1, 1, -1, 0, 1, 1], [1, 1, 1, 1, 0, 1, 1])
    week2_stats = zip(FEATURES, [0, 0, 0, 4, -1, 0, 2])
    expected = [
        (date(2024, 1, 1), feature, 2, median, iqr)
        for feature, median, iqr in week1_stats
    ]
    expected += [
        (date(2024, 1, 8), feature, 1, median, 0) for feature, median in week2_stats
    ]
    assert collect_sorted(scoring.request_feature_drift(spark, shop_dir)) == sorted(
        expected
    )
