import zlib
from collections import defaultdict
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starcast.llm.corpus import resolve_tokenizer_path
from starcast.llm.packing import SequencePacker, first_fit_decreasing
from starcast.llm.queries import PACKING_TOKENIZER, packed_pieces
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    read_column,
    with_edge_case_ids,
)


def token_ids(tokenizer_name: str, texts: dict) -> dict[int, list[int]]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    return {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for doc_id, text in texts.items()
    }


@given(st.lists(st.integers(1, 20), max_size=40))
def test_first_fit_decreasing_matches_linear_scan(lengths):
    bin_loads, expected = [0] * len(lengths), {}
    for item in sorted(range(len(lengths)), key=lambda item: -lengths[item]):
        bin_index = next(
            i for i, load in enumerate(bin_loads) if load + lengths[item] <= 20
        )
        expected[item] = bin_index, bin_loads[bin_index]
        bin_loads[bin_index] += lengths[item]
    assert (
        dict(enumerate(zip(*first_fit_decreasing(np.array(lengths, np.int64), 20))))
        == expected
    )


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_documents_can_be_reconstructed_from_packed_sequences(spark, name):
    rng = Random(1)
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *(random_text(rng, rng.randrange(60)) for _ in range(80)),
                "same",
                "same",
            ]
        )
    )
    packer = SequencePacker(
        resolve_tokenizer_path(name), sequence_length=96, pad_id=7, group_documents=30
    )
    sequences = packer.pack(make_documents(spark, with_edge_case_ids(texts))).collect()
    pieces = defaultdict(dict)
    for row in sequences:
        assert len(row.token_ids) == (
            96 if row.n_tokens.bit_count() > 1 else row.n_tokens
        )
        assert set(row.token_ids[row.n_tokens :]) <= {7}
        for doc_id, start, length, end in zip(
            row.doc_ids, row.starts, row.lengths, np.cumsum(row.lengths)
        ):
            assert start not in pieces[doc_id]
            pieces[doc_id][start] = row.token_ids[end - length : end]
    reconstructed = {
        doc_id: [token for start in sorted(doc_pieces) for token in doc_pieces[start]]
        for doc_id, doc_pieces in pieces.items()
    }
    assert reconstructed == token_ids(name, texts)
    assert len({row.sequence_id for row in sequences}) == len(sequences)
    assert len({row.sequence_id >> 32 for row in sequences}) == 4


def test_sequence_with_power_of_two_length_is_not_padded(spark):
    packer = SequencePacker(resolve_tokenizer_path(PACKING_TOKENIZER))
    assert packer.pack(
        make_documents(spark, [(1, None), (2, "")])
    ).first().token_ids == [1, 1]
    assert packer.pack(make_documents(spark, [])).count() == 0


def test_pieces_cover_documents_and_sequences_contiguously_with_low_padding(
    spark, medium_dir
):
    expected = token_ids(
        PACKING_TOKENIZER, read_column(medium_dir, "documents", "doc_id", "text")
    )
    pieces = packed_pieces(spark, medium_dir).collect()
    doc_lengths = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        ids = np.array(expected[piece.doc_id], "<u4")
        assert (piece.start, piece.doc_tokens) == (doc_lengths[piece.doc_id], len(ids))
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.start : piece.start + piece.length]
        )
        doc_lengths[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert doc_lengths == {doc_id: len(ids) for doc_id, ids in expected.items()}
    assert max(sequence_lengths.values()) == 2048
    assert sum(sequence_lengths.values()) > 0.99 * 2048 * len(sequence_lengths)
