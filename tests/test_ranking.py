"""Test distributed ranking and quantiles against in-memory sorting."""

import hashlib
import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, desc

from starcast.operators import ranking
from starcast.operators.quantiles import exact_quantiles
from starcast.session import create_local_df
from tests.support import collect_sorted, session_settings


def test_positions_are_consecutive_across_range_partitions_and_ties(spark):
    df = spark.range(3000).select(
        "id", (col("id") % 3 == 0).alias("side"), (col("id") % 7 / 2).alias("score")
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        ranked_rows = ranking.with_position(
            df, [desc("score"), "id"], within=["side"]
        ).collect()
    for side in (True, False):
        sorted_rows = sorted(
            (row for row in ranked_rows if row.side == side),
            key=lambda row: (-row.score, row.id),
        )
        assert [row.position for row in sorted_rows] == list(
            range(1000 if side else 2000)
        )
        assert {row.group_size for row in sorted_rows} == {len(sorted_rows)}


@pytest.mark.parametrize(
    "share", [Fraction(0), Fraction(1, 5), Fraction(1, 2), Fraction(1)]
)
@pytest.mark.parametrize("max_candidates", [1, 10_000])
def test_lowest_hash_fraction_is_exact_when_most_hashes_collide(
    spark, monkeypatch, share, max_candidates
):
    monkeypatch.setattr(ranking, "MAX_CANDIDATES", max_candidates)
    rows = [(hashlib.md5(bytes(i)).hexdigest()[:7], i) for i in range(300)]
    rows += [("8000000", tiebreaker) for tiebreaker in (None, *range(400))]
    df = create_local_df(spark, rows, "hash string, tie int").repartition(5)
    sorted_rows = sorted(rows, key=lambda row: (row[0], row[1] is not None, row[1]))
    selected_df = df.filter(ranking.in_lowest_hash_fraction(df, "hash", ["tie"], share))
    assert set(collect_sorted(selected_df)) == set(
        sorted_rows[: math.ceil(share * len(rows))]
    )


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(3)
    groups = {
        "single": np.array([4.0]),
        "pair": np.array([-1.0, 2.0]),
        "constant": np.full(50, 7.0),
        "hot value": np.concatenate([np.zeros(700), rng.normal(size=1300)]),
        "long tail": rng.lognormal(0, 30, 1001) * rng.choice([-1, 1], 1001),
        "one bucket": 100 + rng.random(998) * 1e-6,
    }
    values = np.concatenate(list(groups.values()))
    names = [name for name, group_values in groups.items() for _ in group_values]
    table = pa.table(
        {
            "name": names,
            "x": values,
            "y": -values,
            "absent": pa.nulls(len(names), pa.float64()),
        }
    )
    probabilities = [0, 0.25, 0.5, 0.501, 0.75, 1]
    result_df = exact_quantiles(
        spark.createDataFrame(table).repartition(4),
        ["x", "y", "absent"],
        probabilities,
        ["name"],
    )
    rows = result_df.collect()
    assert len(rows) == 2 * len(groups)
    for row in rows:
        group_values = groups[row.name] * (1 if row.feature == "x" else -1)
        assert row.n_rows == len(group_values)
        assert row.quantiles == pytest.approx(
            np.quantile(group_values, probabilities), rel=1e-13
        )
