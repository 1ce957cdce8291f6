from itertools import product
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from starcast.llm.corpus import resolve_tokenizer_path
from starcast.llm.piece_viterbi import PrefixViterbi
from starcast.llm.queries import SENTENCE_PIECE_MODEL, sentence_piece_ids
from starcast.llm.sentence_pieces import SentencePieces
from starcast.session import create_local_df
from tests.llm.support import EDGE_CASE_TEXTS, make_documents, read_column
from tests.support import collect_sorted

SCORES = st.dictionaries(
    st.text("ab", min_size=2, max_size=4), st.integers(-9, -1)
).map({"a": -5, "b": -4}.__or__)
WORDS = st.lists(
    st.text("ab", min_size=1, max_size=8), min_size=1, max_size=10, unique=True
)


def segment_words(viterbi: PrefixViterbi, words: list[str]) -> dict[str, list[str]]:
    order, pieces = viterbi.segment(pa.array(words))
    return {words[index]: word_pieces for index, word_pieces in zip(order, pieces)}


@given(SCORES, WORDS)
def test_unigram_segmentation_is_optimal_and_scores_each_prefix_once(scores, words):
    viterbi = PrefixViterbi(scores, by_merges=False)
    for word, pieces in segment_words(viterbi, words).items():
        candidates = (
            "".join(map(str.__add__, word, separators)).split()
            for separators in product(("", " "), repeat=len(word))
        )
        best_score = max(
            sum(map(scores.get, candidate))
            for candidate in candidates
            if scores.keys() >= set(candidate)
        )
        assert ("".join(pieces), sum(map(scores.get, pieces))) == (word, best_score)
    assert viterbi.n_nodes_visited == len(
        {word[: end + 1] for word in words for end in range(len(word))}
    )


@given(SCORES, WORDS)
def test_merge_segmentation_matches_reference_bpe(scores, words):
    for word, pieces in segment_words(
        PrefixViterbi(scores, by_merges=True), words
    ).items():
        symbols = list(word)
        while pairs := [
            (-scores[a + b], index)
            for index, (a, b) in enumerate(zip(symbols, symbols[1:]))
            if a + b in scores
        ]:
            index = min(pairs)[1]
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        assert pieces == symbols


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=resolve_tokenizer_path(SENTENCE_PIECE_MODEL)
    )


@pytest.fixture(scope="module")
def pieces():
    return SentencePieces.load(resolve_tokenizer_path(SENTENCE_PIECE_MODEL))


def test_edge_case_texts_match_sentencepiece_ids_and_round_trip(spark, library, pieces):
    rng = Random(1)
    random_texts = [
        "".join(rng.choices("    aeinst.=-\r\n;)é梦🙂͸", k=60)) for _ in range(300)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        *(" " * length + "in" + " " * length for length in range(40)),
    ]
    encoded_df = pieces.encode(
        make_documents(spark, [*enumerate(texts), (3, texts[3])]), verify=True
    )
    rows = pieces.decode(encoded_df.drop("text")).collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        text = texts[row.doc_id]
        assert row.ids == (None if text is None else library.encode(text))
        assert (row.text, row.round_trips, row.tokens) == (text, True, "own tokens")


def test_literal_word_boundary_marker_is_flagged_as_round_trip_failure(spark, pieces):
    assert (
        not pieces.encode(make_documents(spark, [(1, "a▁b")]), verify=True)
        .first()
        .round_trips
    )
    assert pieces.encode(make_documents(spark, [])).collect() == []


def test_decodes_control_unknown_and_invalid_ids(spark, library, pieces):
    rows = [
        (1, [1, *library.encode("Hi"), 2]),
        (2, [None, 10**6]),
        (3, [library.piece_to_id("<0xFF>")]),
    ]
    decoded_df = pieces.decode(
        create_local_df(spark, rows, "doc_id int, ids array<int>")
    )
    assert collect_sorted(decoded_df, "doc_id", "text") == [
        (1, "Hi"),
        (2, "⁇  ⁇ "),
        (3, "�"),
    ]


def test_job_matches_sentencepiece_library(spark, medium_dir, library):
    texts = read_column(medium_dir, "documents", "doc_id", "text")
    expected = [
        (doc_id, len(ids), ids, True)
        for doc_id, ids in zip(texts, map(library.encode, texts.values()))
    ]
    assert collect_sorted(sentence_piece_ids(spark, medium_dir)) == expected
