import hashlib
from datetime import date, datetime

from pyspark.sql.functions import col, lit

from starcast.functions.dates import days_between, parse_timestamp, week_start
from starcast.functions.hashing import dataset_fingerprint, hash_bucket, seeded_hash
from starcast.functions.numbers import finite_or_null, format_integer
from starcast.session import create_local_df


def evaluate(spark, column_fn, values, data_type="string") -> list:
    df = create_local_df(spark, [(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(column_fn(col("value"))).collect()]


def test_parse_timestamp_parses_valid_strings(spark):
    expected = {
        "2024-02-29": datetime(2024, 2, 29),
        "  2018-01-03T23:59:59 ": datetime(2018, 1, 3, 23, 59, 59),
        "1678-01-01 00:00:00": datetime(1678, 1, 1),
        "2261-12-31": datetime(2261, 12, 31),
        "2017-10-15 00:30:00": datetime(2017, 10, 15, 0, 30),
    }
    assert evaluate(spark, parse_timestamp, expected) == list(expected.values())


def test_parse_timestamp_returns_null_for_invalid_strings(spark):
    dates = [
        None,
        "",
        "today",
        "2023-02-29",
        "2023-1-5",
        "1677-12-31",
        "2262-01-01",
        "\t2023-01-05",
        "2023-01-05\n",
    ]
    times = ["24:00:00", "10:00:60", "10:00", "10:00:00.5", "10:00:00Z", " 10:00:00"]
    assert set(
        evaluate(
            spark, parse_timestamp, [*dates, *(f"2023-01-05 {time}" for time in times)]
        )
    ) == {None}


def test_days_between_ignores_dst_transitions(spark):
    start = parse_timestamp(lit("2018-02-17 12:00:00"))
    ends = ["2018-02-18 12:00:00", "2018-02-17 06:00:00", None]
    assert evaluate(
        spark, lambda end: days_between(start, parse_timestamp(end)), ends
    ) == [1.0, -0.25, None]


def test_weeks_start_on_monday(spark):
    timestamps = ["2024-01-07 23:59:59", "2024-01-08"]
    week_starts = evaluate(
        spark, lambda column: week_start(parse_timestamp(column)), timestamps
    )
    assert week_starts == [date(2024, 1, 1), date(2024, 1, 8)]


def test_non_finite_values_become_null(spark):
    values = [float("nan"), float("inf"), float("-inf"), None, -1e308]
    assert evaluate(spark, finite_or_null, values, "double") == [
        None,
        None,
        None,
        None,
        -1e308,
    ]


def test_format_integer_rounds_and_avoids_scientific_notation(spark):
    values = [0.5, -2.5, -0.2, 0.49999999999999994, 1e17, 1e20]
    assert evaluate(spark, format_integer, values, "double") == [
        "1",
        "-3",
        "0",
        "0",
        str(10**17),
        str(10**20),
    ]


def test_seeded_hash_and_bucket_match_hashlib_md5(spark):
    hashes = evaluate(spark, lambda value: seeded_hash(7, value, lit("é")), ["a", None])
    assert hashes == [
        hashlib.md5(text.encode()).hexdigest() for text in ("7:a|é", "7:|é")
    ]
    bucket = int(hashlib.md5(b"7:a").hexdigest()[:8], 16) % 5
    assert evaluate(spark, lambda value: hash_bucket(7, value, 5), ["a"]) == [bucket]


def test_fingerprint_depends_on_content_but_not_partitioning(spark):
    dfs = [spark.range(100), spark.range(100).repartition(7), spark.range(1, 101)]
    original, repartitioned, shifted = (
        df.agg(dataset_fingerprint("id")).first()[0] for df in dfs
    )
    assert original == repartitioned != shifted
