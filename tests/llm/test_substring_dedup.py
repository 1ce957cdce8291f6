from hashlib import sha256
from random import Random

import numpy as np
import pytest

from starcast.llm import substring_dedup
from starcast.llm.queries import deduplicated_words
from starcast.llm.substring_dedup import remove_repeated_spans, find_repeated_spans
from starcast.llm.text import window_hashes
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    read_column,
    with_edge_case_ids,
    split_words,
)
from tests.support import collect_sorted


def reference_dedup_words(texts: dict, window: int) -> dict[int, list[str]]:
    seen_ngrams, retained_words = set(), {}
    for doc_id in sorted(texts):
        words = split_words(texts[doc_id])
        ngrams = [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        duplicate_indices = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram in seen_ngrams
            for offset in range(window)
        }
        retained_words[doc_id] = [
            word for index, word in enumerate(words) if index not in duplicate_indices
        ]
        seen_ngrams.update(ngrams)
    return retained_words


@pytest.mark.parametrize("window", [1, 4])
def test_dedup_matches_brute_force_on_graph_with_branches_and_cycles(spark, window):
    rng = Random(window)
    overlapping_texts = [
        random_text(rng, rng.randrange(40), n_distinct=6) for _ in range(60)
    ]
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS,
                "a " * 9,
                "a " * 20,
                "a b " * 9,
                "b a " * 5,
                *overlapping_texts,
            ],
            start=-5,
        )
    )
    source_df = make_documents(spark, with_edge_case_ids(texts))
    result_df = remove_repeated_spans(source_df, window)
    assert result_df.columns == [*source_df.columns, "n_removed"]
    rows = result_df.collect()
    expected = reference_dedup_words(texts, window)
    assert sorted((row.doc_id, split_words(row.text)) for row in rows) == sorted(
        expected.items()
    )
    for row in rows:
        assert (row.n_words, row.cut) == (
            len(split_words(texts[row.doc_id])),
            "own cut",
        )
        assert row.n_removed == row.n_words - len(expected[row.doc_id])
        assert row.n_removed or row.text == texts[row.doc_id]


def test_removes_long_passage_as_one_span_and_preserves_remaining_whitespace(spark):
    passage = random_text(Random(1), 200)
    multiline_passage = passage.replace(" ", "\n ")
    rows = [
        (1, f"first {passage}"),
        *(
            (doc_id, f"A{doc_id}\n\nb{doc_id}\t{multiline_passage} c{doc_id}")
            for doc_id in (2, 3, 4)
        ),
    ]
    source_df = make_documents(spark, rows)
    spans = collect_sorted(find_repeated_spans(source_df))
    assert [span[:3] for span in spans] == [(2, 2, 202), (3, 2, 202), (4, 2, 202)]
    assert spans[0][3:] == (1, 1)
    assert (
        remove_repeated_spans(source_df).filter("doc_id = 3").first().text
        == "A3\n\nb3\tc3"
    )


def test_hash_collisions_do_not_remove_words(spark, monkeypatch):
    monkeypatch.setattr(
        substring_dedup,
        "window_hashes",
        lambda *args: window_hashes(*args) % np.uint64(7),
    )
    source_df = make_documents(
        spark, [(doc_id, random_text(Random(doc_id), 30)) for doc_id in range(8)]
    )
    assert (
        collect_sorted(remove_repeated_spans(source_df, 5), "n_removed") == [(0,)] * 8
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_spans(make_documents(spark, [])).collect() == []


def test_job_matches_brute_force(spark, medium_dir):
    texts = read_column(medium_dir, "documents", "doc_id", "text")
    n_words = {doc_id: len(split_words(text)) for doc_id, text in texts.items()}
    assert collect_sorted(deduplicated_words(spark, medium_dir)) == [
        (
            doc_id,
            n_words[doc_id],
            n_words[doc_id] - len(retained_words),
            sha256(" ".join(retained_words).encode()).hexdigest(),
        )
        for doc_id, retained_words in reference_dedup_words(texts, 13).items()
    ]
