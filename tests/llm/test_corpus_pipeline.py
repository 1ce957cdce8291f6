import pytest
from pyspark.sql.functions import arrays_zip, col, inline, length, lit

import corpus_pipeline
from starcast.llm.queries import PACKING_TOKENIZER, read_documents
from starcast.storage.scratch import materialize
from starcast.storage.tables import read_output
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    read_column,
    with_edge_case_ids,
    split_words,
)
from tests.llm.test_jaccard_join import brute_force
from tests.llm.test_packing import token_ids
from tests.llm.test_substring_dedup import reference_dedup_words


@pytest.fixture(scope="module")
def results(spark, medium_dir, tmp_path_factory):
    out_dir = str(tmp_path_factory.mktemp("pipeline"))
    sequences_df = corpus_pipeline.run(spark, medium_dir, out_dir)
    return [
        *(
            read_output(spark, f"{out_dir}/{name}")
            for name, _ in corpus_pipeline.STAGES[:-1]
        ),
        sequences_df,
    ]


def doc_ids_with_label(data_dir: str, target_label: int) -> set[int]:
    return {
        doc_id
        for doc_id, label in read_column(data_dir, "labels", "doc_id", "toxic").items()
        if label == target_label
    }


def test_removes_over_80_percent_of_toxic_documents_with_few_labels(
    results, medium_dir
):
    toxic_ids = doc_ids_with_label(medium_dir, 1)
    retained_ids = {row.doc_id for row in results[0].collect()}
    assert len(toxic_ids & retained_ids) < 0.2 * len(toxic_ids)


def test_each_stage_processes_previous_stage_output(spark, results, medium_dir):
    *stage_dfs, sequences_df = results
    assert all(
        df.dtypes == read_documents(spark, medium_dir).dtypes for df in stage_dfs
    )
    toxicity_filtered, language_filtered, near_deduped, substring_deduped = (
        dict(df.select("doc_id", "text").collect()) for df in stage_dfs
    )

    non_toxic_ids = doc_ids_with_label(medium_dir, 0)
    assert doc_ids_with_label(medium_dir, 1) - toxicity_filtered.keys()
    assert len(non_toxic_ids & toxicity_filtered.keys()) > 0.98 * len(non_toxic_ids)
    assert language_filtered.items() <= toxicity_filtered.items() and len(
        language_filtered
    ) > 0.98 * len(toxicity_filtered)
    assert near_deduped == {
        root: language_filtered[root] for *_, root in brute_force(language_filtered)
    }
    expected = {
        doc_id: words
        for doc_id, words in reference_dedup_words(near_deduped, 50).items()
        if words
    }
    assert {
        doc_id: split_words(text) for doc_id, text in substring_deduped.items()
    } == expected
    assert stage_dfs[-1].filter(col("n_chars") != length("text")).isEmpty()
    token_counts_df = (
        sequences_df.select(inline(arrays_zip("doc_ids", "lengths")))
        .groupBy("doc_ids")
        .sum("lengths")
    )
    assert dict(token_counts_df.collect()) == {
        doc_id: len(ids)
        for doc_id, ids in token_ids(PACKING_TOKENIZER, substring_deduped).items()
    }


def test_each_stage_handles_edge_cases_and_empty_input(spark, small_dir):
    texts = dict(enumerate([*EDGE_CASE_TEXTS, "the and of to in that " * 20]))
    null_column_types = {"lang": "string", "source": "string", "n_chars": "bigint"}
    input_df = make_documents(spark, with_edge_case_ids(texts)).withColumns(
        {name: lit(None).cast(null_column_types[name]) for name in null_column_types}
    )
    for name, stage in corpus_pipeline.STAGES:
        result_df = materialize(stage(spark, input_df, small_dir))
        assert not result_df.isEmpty()
        if name != "packing":
            assert result_df.dtypes == input_df.dtypes
            assert result_df.first().n_words == "own n_words"
        assert stage(spark, input_df.limit(0), small_dir).collect() == []
