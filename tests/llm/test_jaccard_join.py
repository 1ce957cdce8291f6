from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from starcast.llm import components, jaccard_join
from starcast.llm.jaccard_join import drop_near_duplicates, similarity_components
from starcast.llm.queries import near_duplicate_components
from starcast.llm.set_trie import SetTrie
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    read_column,
    smallest_reachable,
    with_edge_case_ids,
    split_words,
)
from tests.support import collect_sorted


def similar_pairs(sets: dict[int, set], threshold: Fraction) -> list[tuple[int, int]]:
    overlaps = ((a, b, len(sets[a] & sets[b])) for a, b in combinations(sets, 2))
    return [
        (a, b)
        for a, b, overlap in overlaps
        if overlap and overlap >= threshold * (len(sets[a]) + len(sets[b]) - overlap)
    ]


def brute_force(
    texts: dict, shingle_size: int = 5, threshold: Fraction = Fraction(4, 5)
) -> list[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        words = split_words(text, lower=True)
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingles[doc_id] = {
            " ".join(words[start : start + shingle_size]) for start in starts
        }
    roots = smallest_reachable(shingles, similar_pairs(shingles, threshold))
    return sorted((doc_id, len(shingles[doc_id]), roots[doc_id]) for doc_id in shingles)


@given(
    st.lists(st.sets(st.integers(0, 9), min_size=1), min_size=1, max_size=12),
    st.integers(1, 10),
)
def test_trie_finds_each_similar_pair_once(sets, threshold_tenths):
    sizes = np.array(list(map(len, sets)))
    threshold = Fraction(threshold_tenths, 10)
    trie = SetTrie(np.concatenate(list(map(sorted, sets))), sizes, sizes)
    pairs = [
        (min(a, b), max(a, b))
        for a, matches in trie.similar_sets(threshold)
        for b in matches
    ]
    assert sorted(pairs) == similar_pairs(dict(enumerate(sets)), threshold)


def test_edge_cases_threshold_ties_and_transitive_chains_match_brute_force(spark):
    words = [f"u{i}" for i in range(200)]
    at_threshold = [" ".join(words[:length]) for length in (14, 12, 10)]
    chain = [" ".join(words[start : start + 60]) for start in (40, 25, 35, 20, 30)]
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS,
                "TWO words",
                "É b",
                "é b",
                *at_threshold,
                *chain,
            ],
            start=-3,
        )
    )
    assert collect_sorted(
        similarity_components(make_documents(spark, with_edge_case_ids(texts)))
    ) == brute_force(texts)


def test_splitting_oversized_blocks_preserves_components(spark, monkeypatch):
    monkeypatch.setattr(components, "MAX_PART_ITEMS", 4)
    monkeypatch.setattr(jaccard_join, "COMMON_DOCUMENTS", 20)
    rng = Random(2)
    texts = {doc_id: random_text(rng, 9, n_distinct=20) for doc_id in range(200)}
    expected = brute_force(texts, 1, Fraction(2, 3))
    assert 20 < len({root for *_, root in expected}) < 180
    assert (
        collect_sorted(
            similarity_components(make_documents(spark, texts.items()), 1, 2 / 3)
        )
        == expected
    )


def test_keeps_one_document_per_component_and_preserves_columns(spark):
    input_df = make_documents(
        spark,
        with_edge_case_ids(
            {1: "same text", 2: "Same  text", 3: None, 4: None, 5: "other"}
        ),
    )
    deduped_df = drop_near_duplicates(input_df)
    assert deduped_df.columns == input_df.columns
    assert collect_sorted(deduped_df, "doc_id", "component_id") == [
        (doc_id, "own component_id") for doc_id in (1, 3, 4, 5)
    ]
    assert drop_near_duplicates(make_documents(spark, [])).collect() == []


def test_near_duplicate_components_match_brute_force(spark, small_dir):
    texts = read_column(small_dir, "documents", "doc_id", "text")
    assert collect_sorted(near_duplicate_components(spark, small_dir)) == brute_force(
        texts
    )
