from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from starcast.llm.edit_embedding import EditEmbedding, is_within_edit_distance
from starcast.llm.edit_fingerprints import (
    bands_to_hex,
    edit_distance_components,
    fingerprint,
    fingerprint_similarity,
)
from starcast.session import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    smallest_reachable,
    with_edge_case_ids,
)
from tests.support import collect_sorted


def edit_distance(first: str, second: str) -> int:
    row = list(range(len(second) + 1))
    for i, a in enumerate(first, start=1):
        prev_row, row = row, [i]
        for j, b in enumerate(second):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[-1] + 1))
    return row[-1]


def apply_random_edits(rng: Random, text: str, n_edits: int) -> str:
    for _ in range(n_edits):
        position = rng.randrange(len(text))
        text = (
            text[:position]
            + rng.choice(["", "#" + text[position]])
            + text[position + 1 :]
        )
    return text


def fingerprint_samples(texts: list[str]) -> np.ndarray:
    return EditEmbedding().bands(pa.array(texts)).view(np.uint8)


@given(st.text("abé", max_size=9), st.text("abé", max_size=9))
def test_is_within_edit_distance_matches_reference_levenshtein(first, second):
    distance = edit_distance(first, second)
    assert [is_within_edit_distance(first, second, limit) for limit in range(10)] == [
        limit >= distance for limit in range(10)
    ]


def test_fingerprint_is_independent_of_batching():
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    assert np.array_equal(
        fingerprint_samples(texts),
        np.vstack([fingerprint_samples([text]) for text in texts]),
    )


def test_hamming_distance_grows_with_edit_distance_despite_position_shifts():
    rng = Random(1)
    texts = [random_text(rng, 600) for _ in range(30)]
    match_rates = [
        (
            fingerprint_samples(texts)
            == fingerprint_samples([apply_random_edits(rng, text, n) for text in texts])
        ).mean()
        for n in (0, 1, 10, 300)
    ]
    assert match_rates == sorted(match_rates, reverse=True)
    assert (
        match_rates[0] == 1
        and match_rates[1] > 0.95
        and match_rates[2] > 0.75
        and match_rates[3] < 0.5
    )


def test_long_text_is_sampled_uniformly():
    rng = Random(2)
    alphabet = [chr(0x4E00 + i) for i in range(500)]
    prefix, *suffixes = (
        "".join(rng.choices(alphabet, k=length)) for length in (150_000, 50_000, 50_000)
    )
    first, second = fingerprint_samples([prefix + suffix for suffix in suffixes])
    assert 0.62 < (first == second).mean() < 0.88


def test_similarity_is_fraction_of_matching_samples(spark):
    text = random_text(Random(3), 100)
    pairs = [
        (1, text, text),
        (2, None, ""),
        (3, text, text[:300] + text[:200]),
        (4, text, None),
    ]
    a = fingerprint(col("a"))
    b = fingerprint(col("b"))
    fingerprints_df = create_local_df(
        spark, pairs, "key int, a string, b string"
    ).select("key", a.alias("a"), b.alias("b"))
    assert collect_sorted(
        fingerprints_df.select(
            "key",
            fingerprint_similarity(col("a"), col("b")),
            F.length(bands_to_hex(col("a"))),
        )
    ) == [
        (key, np.equal(*fingerprint_samples([first or "", second or ""])).mean(), 256)
        for key, first, second in pairs
    ]


def test_edit_distance_components_match_brute_force(spark):
    rng = Random(4)
    originals = [random_text(rng, 300) for _ in range(12)]
    variants = [
        apply_random_edits(rng, text, n_edits)
        for text in originals
        for n_edits in (0, 1, 4, 12)
    ]
    texts = dict(
        enumerate(
            [
                None,
                "",
                EDGE_CASE_TEXTS[-1],
                EDGE_CASE_TEXTS[-1] + "!",
                *variants,
                *originals,
            ]
        )
    )
    edges = [
        (a, b)
        for a, b in combinations(texts, 2)
        if is_within_edit_distance(texts[a] or "", texts[b] or "", 5)
    ]
    components_df = edit_distance_components(
        make_documents(spark, with_edge_case_ids(texts)), max_edits=5
    )
    assert collect_sorted(components_df) == list(
        smallest_reachable(texts, edges).items()
    )
    assert edit_distance_components(make_documents(spark, [])).collect() == []
