"""Pipeline that turns raw documents into packed training sequences.

Filters by toxicity and language, removes near-duplicate documents and repeated passages, then tokenises and packs
the result. Each stage takes the Spark session, the previous stage's output and the input data directory, from
which the two filters read their training data.

Usage: python corpus_pipeline.py DATA_DIR OUT_DIR
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from starcast.llm.corpus import resolve_tokenizer_path
from starcast.llm.jaccard_join import drop_near_duplicates
from starcast.llm.language_id import filter_by_language
from starcast.llm.language_profiles import fit_profiles
from starcast.llm.packing import SequencePacker
from starcast.llm.queries import PACKING_TOKENIZER, fit_toxicity, read_documents
from starcast.llm.substring_dedup import remove_repeated_spans
from starcast.session import build_session
from starcast.storage.scratch import temporary_tables
from starcast.storage.tables import Table, output_folder


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Null and empty texts are scored like any other."""
    return fit_toxicity(spark, sf_dir).drop_toxic(docs)


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that do not confidently match a labelled language, including null and empty texts."""
    return filter_by_language(docs, fit_profiles(read_documents(spark, sf_dir)))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each cluster of exact and near duplicates. Drop null ids and duplicate rows."""
    return drop_near_duplicates(docs)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 or more words seen in an earlier document, and drop documents emptied as a result."""
    deduped = remove_repeated_spans(
        docs.select("doc_id", "text", struct("*").alias("original"))
    )
    row = (
        col("original")
        .withField("text", col("text"))
        .withField("n_chars", length("text").cast("bigint"))
    )
    is_emptied = (col("n_removed") > 0) & (col("n_removed") == col("n_words"))
    return deduped.filter(~is_emptied).select(row.alias("row")).select("row.*")


def pack_token_sequences(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Tokenise and pack into sequences of 2,048 tokens. A null or empty text yields only the EOS token."""
    return SequencePacker(resolve_tokenizer_path(PACKING_TOKENIZER)).pack(docs)


STAGES = [
    ("toxicity", filter_toxicity),
    ("language_id", filter_language),
    ("near_duplicates", deduplicate_documents),
    ("substring_dedup", deduplicate_passages),
    ("packing", pack_token_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, write each stage's output to ``out_dir``, and return the packed sequences."""
    output_root = output_folder(spark, out_dir)
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        with temporary_tables(spark):
            docs = Table(output_root / name).replace(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "data_dir", help="folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("out_dir", help="folder for the result of each stage")
    arguments = parser.parse_args()
    run(
        build_session("starcast corpus pipeline"), arguments.data_dir, arguments.out_dir
    )
