"""Helpers for reading document tables and normalising them for the corpus operators."""

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    crc32,
    lit,
    max_by,
    octet_length,
    struct,
)

from starcast.llm.workers import limit_arrow_batches
from starcast.operators.sampling import bounded_sample
from starcast.storage.files import Location
from starcast.storage.scratch import materialize

SAMPLE_SEED = 11
# Parquet row groups are not splittable, so a table below this size per core may be read by a single task.
_MIN_BYTES_PER_CORE = 4_000_000


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str, spread_by: str | None = None
) -> DataFrame:
    """Read ``<name>.parquet``. If it is too small to use all cores, repartition by ``spread_by`` when given."""
    limit_arrow_batches(spark)
    location = Location(spark, data_dir) / f"{name}.parquet"
    df = spark.read.parquet(location.path)
    n_cores = spark.sparkContext.defaultParallelism
    fs, path = location.hadoop()
    if (
        spread_by
        and fs.getContentSummary(path).getLength() < n_cores * _MIN_BYTES_PER_CORE
    ):
        return df.repartition(n_cores, spread_by)
    return df


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"Name the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(tokenizer_dir, name)


def document_id() -> Column:
    return col("doc_id").cast("bigint").alias("doc_id")


def document_text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def in_fold(n_folds: int, fold: int) -> Column:
    """Return whether a document belongs to ``fold``, based on the CRC-32 of its id as a string."""
    return crc32(col("doc_id").cast("string")) % n_folds == fold


@dataclass(frozen=True)
class Corpus:
    """Documents deduplicated by ``doc_id``, with size statistics that operators use to partition their work.

    Rows with a null id are dropped. For duplicate ids, one row with the lexicographically greatest text is kept.
    """

    rows: DataFrame
    n_documents: int
    n_bytes: int

    @classmethod
    def of(cls, documents: DataFrame) -> "Corpus":
        limit_arrow_batches(documents.sparkSession)
        df = documents.filter(col("doc_id").isNotNull())
        id_stats = df.groupBy("doc_id").agg(
            count("*").alias("n_rows"),
            F.max(octet_length(document_text())).alias("n_bytes"),
        )
        n_documents, n_rows, n_bytes = id_stats.agg(
            count("*"), F.sum("n_rows"), F.sum("n_bytes")
        ).first()
        if (n_rows or 0) > n_documents:
            row_structs = df.select("doc_id", document_text(), struct("*").alias("row"))
            df = (
                row_structs.groupBy("doc_id")
                .agg(max_by("row", "text").alias("row"))
                .select("row.*")
            )
        return cls(df, n_documents, n_bytes or 0)

    @property
    def spark(self) -> SparkSession:
        return self.rows.sparkSession

    @property
    def texts(self) -> DataFrame:
        return self.rows.select(document_id(), document_text())

    @property
    def ordered_texts(self) -> DataFrame:
        """:attr:`texts` sorted within partitions, so that task retries see the same batches."""
        return self.texts.sortWithinPartitions("doc_id")


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` labelled documents by id hash, returning ``doc_id``, ``text`` and a 0/1 ``label``.

    Null labels are ignored. If a document has multiple labels, the maximum is used.
    """
    valid_labels = labels.select(
        document_id(), (col(label_col).cast("int") > 0).cast("int").alias("label")
    ).dropna()
    sampled_labels = bounded_sample(valid_labels, ["doc_id"], max_rows, SAMPLE_SEED)
    return (
        documents.select(document_id(), document_text())
        .join(broadcast(sampled_labels.distinct()), "doc_id")
        .groupBy("doc_id")
        .agg(F.max("text").alias("text"), F.max("label").alias("label"))
    )


def exclude_documents(documents: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join ``documents`` against ``rejected`` on ``doc_id``.

    The ids are materialised first, so that Spark has size statistics and broadcasts them only if they are small.
    """
    rejected_ids = materialize(rejected.select("doc_id").distinct())
    return documents.join(
        rejected_ids,
        documents["doc_id"].eqNullSafe(rejected_ids["doc_id"]),
        "left_anti",
    )
