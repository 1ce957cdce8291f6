from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from starcast.llm.arrays import find_rows, sum_by
from starcast.llm.components import connected_components
from starcast.llm.shards import (
    BLOCKS_SCHEMA,
    Shards,
    block_row,
    decode_block,
    encode_block,
)
from starcast.llm.text import Words, text_slices
from starcast.session import create_local_df
from starcast.storage.scratch import scratch_space
from tests.llm.support import smallest_reachable, split_words

ANY_LONG = st.integers(-(2**63), 2**63 - 1)
LARGE_ID = st.sampled_from([0, 1, 2, 2**40, 2**40 + 1])


def to_column_arrays(rows: list[tuple], n_columns: int) -> list[np.ndarray]:
    return list(np.array(rows, np.int64).reshape(-1, n_columns).T)


@given(st.lists(st.tuples(ANY_LONG, st.integers(0, 300))), st.booleans())
def test_block_encoding_round_trips(rows, is_sorted):
    columns = to_column_arrays(sorted(rows) if is_sorted else rows, 2)
    assert np.array_equal(decode_block(encode_block(columns)), columns)


@given(
    st.lists(st.tuples(LARGE_ID, LARGE_ID, LARGE_ID)),
    st.lists(st.tuples(LARGE_ID, LARGE_ID, LARGE_ID)),
)
def test_counts_and_lookups_are_exact_for_keys_wider_than_int64(rows, lookup_rows):
    *key_columns, counts = sum_by(to_column_arrays(rows, 3), np.ones(len(rows), bool))
    distinct_rows = list(zip(*key_columns))
    assert list(zip(distinct_rows, counts)) == sorted(Counter(rows).items())
    expected_indices = [
        distinct_rows.index(row) if row in distinct_rows else -1 for row in lookup_rows
    ]
    assert (
        find_rows(key_columns, to_column_arrays(lookup_rows, 3)).tolist()
        == expected_indices
    )


@given(st.lists(st.text(" \t\n\x0b\x0c\r\x1c\xa0aé", max_size=8), max_size=6))
def test_splits_words_on_ascii_whitespace(texts):
    words = Words.split(pa.array(texts, pa.string()))
    tokens = words.distinct.take(words.codes).to_pylist()
    assert [
        tokens[start:end] for start, end in zip(words.offsets, words.offsets[1:])
    ] == list(map(split_words, texts))


def test_slices_cover_all_texts_without_splitting_any():
    texts = pa.array(["a" * length for length in (3, 500, 0, 40, 40, 40, 40)])
    slices = text_slices(texts, max_bytes=100)
    assert len(slices) > 2
    assert pa.concat_arrays([texts[row_slice] for row_slice in slices]) == texts


def batches_to_df(spark, batches):
    return create_local_df(
        spark,
        [row.values() for batch in batches for row in batch.to_pylist()],
        BLOCKS_SCHEMA,
    )


@pytest.mark.parametrize("fanout", [512, 3])
def test_routes_records_to_shards_with_single_or_multi_stage_shuffle(spark, fanout):
    shards = Shards(count=20, n_tasks=3, fanout=fanout)
    keys = np.arange(3000)
    batches = [shards.send(0, shards.of(chunk), [chunk]) for chunk in np.split(keys, 3)]
    assert max(map(len, batches)) == min(fanout, 20)

    def process_shard(inbox):
        (shard_keys,) = inbox.read(0, 1)
        yield pa.record_batch(
            {
                "key": shard_keys,
                "shard": np.full(len(shard_keys), inbox.shard),
                "n": np.full(len(shard_keys), len(shard_keys)),
            }
        )

    rows = shards.reduce(
        batches_to_df(spark, batches),
        process_shard,
        "key bigint, shard bigint, n bigint",
    ).collect()
    shard_ids = shards.of(keys)
    assert sorted(map(tuple, rows)) == list(
        zip(keys, shard_ids, np.bincount(shard_ids)[shard_ids])
    )


def test_hot_key_lookups_are_split_across_partitions_with_replicated_table(spark):
    shards = Shards(count=8, n_tasks=8, fanout=512)
    table_batches = [
        block_row(shard, 0, [np.array([shard + 100])], load=1 if shard else 1000)
        for shard in range(8)
    ]
    lookup_batches = [
        shards.send(1, np.zeros(5, np.int64), [np.arange(5) * index])
        for index in range(60)
    ]

    def process_shard(inbox):
        yield block_row(inbox.shard, 0, inbox.read(0, 1), load=len(inbox.read(1, 1)[0]))

    partitions = (
        shards.look_up(
            batches_to_df(spark, table_batches),
            batches_to_df(spark, lookup_batches),
            process_shard,
        )
        .filter("shard = 0")
        .collect()
    )
    assert sum(partition.load for partition in partitions) == 300
    assert max(partition.load for partition in partitions) <= 100
    assert {tuple(decode_block(partition.block)[0]) for partition in partitions} == {
        (100,)
    }


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = np.random.default_rng(1)
    chain = rng.permutation(60).tolist()
    edges = [*zip(chain, chain[1:]), *((199, leaf) for leaf in range(100, 199))]
    edges += [(a, b) for a, b in rng.integers(200, 300, (60, 2)).tolist() if a != b]
    edges_df = create_local_df(
        spark,
        [sorted(edge, reverse=True) for edge in edges],
        "doc_id bigint, component_id bigint",
    )
    with scratch_space(spark) as scratch:
        actual = sorted(map(tuple, connected_components(edges_df, scratch).collect()))
    assert actual == [
        pair
        for pair in smallest_reachable(range(300), edges).items()
        if pair[0] != pair[1]
    ]
