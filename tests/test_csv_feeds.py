import csv
import io
from collections import Counter
from random import Random

import pytest

from starcast.plans import cohort, cohort_sql, loading
from starcast.sources.csv_feeds import CsvOptions
from starcast.sources.exports import FEEDS, Exports
from starcast.storage.tables import read_output
from starcast.streaming.review_files import csv_review_file_stream
from tests import odd_shop
from tests.csv_reading import (
    read_exports,
    loaded_values,
    read_file,
    read_records,
    write_folder,
)
from tests.support import assert_same_rows, collect_sorted, run_sql, session_settings


@pytest.fixture(params=["medium_dir", "odd_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_review_scan(spark, data_dir):
    expected = Counter(
        (
            export["file_id"],
            parsed_values["order_id"],
            parsed_values["review_score"],
            raw_values.get("review_comment"),
        )
        for export in read_exports(data_dir)
        if export["feed"] == "shop_reviews"
        for outcome, raw_values, parsed_values in read_file(
            "shop_reviews", export["csv_text"]
        )[1]
        if outcome != "malformed"
    )
    assert Counter(collect_sorted(loading.csv_review_scan(spark, data_dir))) == expected


def test_load_accounts_for_every_file_and_record(spark, data_dir, tmp_path):
    exports = read_exports(data_dir)
    expected_report = Counter()
    expected_quarantine = Counter()
    for export in exports:
        status, records = read_file(export["feed"], export["csv_text"])
        outcomes = Counter(outcome for outcome, _, _ in records)
        n_with_invalid_values = sum(
            outcome == "loaded"
            and any(
                column in raw_values and value is None
                for column, value in parsed_values.items()
            )
            for outcome, raw_values, parsed_values in records
        )
        counts = (
            outcomes["loaded"],
            outcomes["malformed"],
            outcomes["null_key"],
            n_with_invalid_values,
        )
        expected_report[(export["file_id"], export["feed"], status, *counts)] += 1
        reasons = [
            (status, None),
            *(
                (record[0], record_no)
                for record_no, record in enumerate(records, start=1)
            ),
        ]
        expected_quarantine.update(
            (export["file_id"], *reason) for reason in reasons if reason[0] != "loaded"
        )

    loading.csv_source_load(spark, data_dir, str(tmp_path))
    assert (
        Counter(collect_sorted(loading.csv_source_load(spark, data_dir, str(tmp_path))))
        == expected_report
    )
    for feed in FEEDS:
        expected = Counter(
            tuple(parsed_values.values())
            for parsed_values in loaded_values(exports, feed)
        )
        assert (
            Counter(collect_sorted(read_output(spark, f"{tmp_path}/{feed}")))
            == expected
        )
    quarantine_df = read_output(spark, f"{tmp_path}/quarantine")
    assert (
        Counter(collect_sorted(quarantine_df, "file_id", "reason", "record_no"))
        == expected_quarantine
    )
    assert_same_rows(loading.csv_quarantine(spark, data_dir), quarantine_df)


def test_infers_feed_from_directory_or_file_name(spark, tmp_path):
    input_dir = tmp_path / "in box+1"
    (input_dir / "shop_sellers").mkdir(parents=True)
    (input_dir / "shop_sellers" / "100% são.CSV").write_text(
        "seller_id,seller_city,seller_state\ns,x,y\n"
    )
    (input_dir / "shop_reviews_2024-01.csv").write_text(
        "order_id,review_score\no,5\no,4\n"
    )
    (input_dir / "shop_orders.csv").write_text("")
    (input_dir / "coupons.csv").write_text("code\nx\n")
    (input_dir / "notes.txt").write_text("not an export")
    assert collect_sorted(
        loading.csv_source_load(spark, str(input_dir)), "feed", "status", "n_loaded"
    ) == [
        ("coupons", "unknown_feed", 0),
        ("shop_orders", "empty", 0),
        ("shop_reviews", "loaded", 2),
        ("shop_sellers", "loaded", 1),
    ]


def test_unescaped_quote_does_not_corrupt_other_records(spark, tmp_path):
    # Synthetic input with intentionally malformed quoting.
    (tmp_path / "shop_reviews.csv").write_text(
        'order_id,review_score,review_comment\na,1,5" nail\nb,2,"x, y"\n'
    )
    reviews_df = loading.csv_review_scan(spark, str(tmp_path))
    assert collect_sorted(reviews_df, "order_id", "review_comment") == [
        ("a", '5" nail'),
        ("b", "x, y"),
    ]


def test_arbitrary_text_round_trips_through_csv(spark, tmp_path):
    # Generate random comments from character sequences that commonly break CSV parsers.
    fragments = [
        ",",
        '"',
        '""',
        "\n",
        "\r\n",
        "\n\n",
        "\\",
        " ",
        "\t",
        "\0",
        "#",
        "'",
        "a",
        "é",
        "\ufeff",
        "\U0001f4e6",
    ]
    rng, exports, expected = Random(5), [], []
    for file_id in range(200):
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        line_terminator = rng.choice(["\n", "\r\n"])
        columns = rng.sample(["order_id", "review_score", "review_comment"], 3)
        writer = csv.DictWriter(
            buffer, columns, quoting=quoting, lineterminator=line_terminator
        )
        writer.writeheader()
        for score in range(rng.randrange(6)):
            order_id, comment = (
                "".join(rng.choices(fragments, k=rng.randrange(7))) for _ in range(2)
            )
            writer.writerow(
                {"order_id": order_id, "review_score": score, "review_comment": comment}
            )
            expected.append((file_id, order_id or None, score, comment or None))
        exports.append(
            {"file_id": file_id, "feed": "shop_reviews", "csv_text": buffer.getvalue()}
        )
    data_dir = odd_shop.write_tables(
        tmp_path, {"csv_files": odd_shop.to_arrow_table(exports)}
    )
    assert Counter(collect_sorted(loading.csv_review_scan(spark, data_dir))) == Counter(
        expected
    )


def repackage_exports(exports: list[dict]) -> list[dict]:
    """Duplicate and shuffle each export's records, then split them into two fully quoted files with reversed columns."""
    result = []
    for export in exports:
        header, *records = read_records(export["csv_text"]) or [[]]
        records = [
            record + [""] * (len(header) - len(record)) for record in records * 2
        ]
        Random(1).shuffle(records)
        for chunk in (records[::2], records[1::2]):
            buffer = io.StringIO()
            csv.writer(buffer, quoting=csv.QUOTE_ALL).writerows(
                record[::-1] for record in (header, *chunk)
            )
            result.append(
                {
                    "file_id": len(result),
                    "feed": export["feed"],
                    "csv_text": buffer.getvalue(),
                }
            )
    return result


def test_cohort_is_independent_of_export_file_layout(spark, medium_dir, tmp_path):
    exports = read_exports(medium_dir)
    sources = {
        feed: odd_shop.to_arrow_table(loaded_values(exports, feed)) for feed in FEEDS
    }
    expected = run_sql(
        odd_shop.write_tables(tmp_path, sources), cohort_sql.LABELLED_COHORT
    )

    assert_same_rows(
        loading.csv_to_labelled_cohort(spark, medium_dir, f"{tmp_path}/out"), expected
    )
    class_balance_df = read_output(spark, f"{tmp_path}/out/class_balance")
    assert_same_rows(class_balance_df, run_sql(str(tmp_path), cohort_sql.CLASS_BALANCE))
    repackaged_dir = write_folder(tmp_path / "in", repackage_exports(exports))
    assert_same_rows(loading.csv_to_labelled_cohort(spark, repackaged_dir), expected)

    loading.csv_source_load(spark, repackaged_dir, f"{tmp_path}/loaded")
    assert_same_rows(cohort.labelled_cohort(spark, f"{tmp_path}/loaded"), expected)


def test_batch_and_stream_discover_review_files_by_prefix_or_directory(spark, tmp_path):
    input_dir = tmp_path / "shop_orders" / "in"
    review_files = [
        "shop_reviews_1.csv",
        "shop_reviews_jan.csv",
        "shop_reviews_part2.csv",
        "shop_reviews/2024/a.csv",
    ]
    for name in [*review_files, "reviews.csv", "shop_order_items.csv"]:
        (input_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (input_dir / name).write_text(
            f"order_id,review_score\n{name},5\n" * (1000 if "items" in name else 1)
        )
    # The shop_order_items file exceeds this limit, so the test fails if that unrelated feed is read.
    with session_settings(spark, {"spark.sql.sources.binaryFile.maxLength": "1000"}):
        assert collect_sorted(
            loading.csv_review_scan(spark, str(input_dir)), "order_id"
        ) == sorted(zip(review_files))
        assert collect_sorted(
            csv_review_file_stream(spark, str(input_dir), f"{tmp_path}/out")
        ) == [(5, 1, 4)]
    quarantine_df = read_output(spark, f"{tmp_path}/out/review_quarantine")
    assert collect_sorted(quarantine_df, "feed", "reason") == [
        ("reviews", "unknown_feed")
    ]


def test_split_and_whole_file_reads_produce_same_tables_and_quarantine(
    spark, odd_dir, tmp_path
):
    input_dir = write_folder(tmp_path, read_exports(odd_dir))
    # Synthetic records covering multiline values, missing keys and extra fields.
    templates = [
        'o{},5,"a\n\n""b"",\r\nc"\r\n',
        "o{},4,plain\n\n",
        ",{},\n",
        "o{},3,x,surplus\n",
        'o{},2,"\n"\n',
    ]
    records = (Random(index).choice(templates).format(index) for index in range(9000))
    (tmp_path / "shop_reviews_big.csv").write_text(
        "order_id,review_score,review_comment\n" + "".join(records)
    )
    small_partition_conf = {
        "spark.sql.files.maxPartitionBytes": "20000",
        "spark.sql.files.openCostInBytes": "1",
    }
    with session_settings(spark, small_partition_conf):
        assert (
            Exports(spark, input_dir)
            .lines()
            .filter("file_id LIKE '%big.csv'")
            .select("piece")
            .distinct()
            .count()
            > 5
        )
        split_tables = loading.load_exports(
            spark, input_dir, CsvOptions(split_files=True)
        )
        reviews_df = loading.csv_review_scan(
            spark, input_dir, CsvOptions(split_files=True)
        )
    assert_same_rows(reviews_df, loading.csv_review_scan(spark, input_dir))
    for name, expected_df in loading.load_exports(spark, input_dir).items():
        assert_same_rows(split_tables[name], expected_df)


def test_feed_supports_custom_file_name_and_date_format(spark, tmp_path):
    header = ",".join(FEEDS["shop_orders"])
    (tmp_path / "dump.txt").write_text(
        f"{header}\no,c, 03.02.2023 17:05 ,2023-02-04,3.2.2023 17:05\n"
    )
    options = CsvOptions({"shop_orders": "dump.txt"}, date_format="dd.MM.yyyy HH:mm")
    orders_df = loading.load_exports(spark, str(tmp_path), options)["shop_orders"]
    assert collect_sorted(orders_df) == [("o", "c", "2023-02-03 17:05:00", None, None)]
