"""Locality-sensitive fingerprints for edit distance, and near-duplicate clustering based on them.

A fingerprint samples the random walks of :mod:`~starcast.llm.edit_embedding` over the whole text. Texts that share
a band become candidate pairs and are verified by exact edit distance, so there are no false positives. The false
negative rate increases with the number of edits and decreases with the number of walks and bands.

Null text is treated as empty, and identical texts have identical fingerprints. Rows are fingerprinted independently.
Clustering drops rows with a null ``doc_id`` and deduplicates by id (see :class:`~starcast.llm.corpus.Corpus`). Other
columns are ignored, and empty input produces empty output.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    arrow_udf,
    bit_count,
    coalesce,
    col,
    explode,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    shiftrightunsigned,
    size,
    transform,
    unhex,
    zip_with,
)

from starcast.llm.arrays import matrix_to_list_array
from starcast.llm.components import connected_components_by_key, merge_labels
from starcast.llm.corpus import Corpus, exclude_documents
from starcast.llm.edit_embedding import (
    SAMPLES_PER_BAND,
    EditEmbedding,
    is_within_edit_distance,
)
from starcast.llm.text import text_slices
from starcast.storage.scratch import materialize, scratch_space

DEFAULT_EMBEDDING = EditEmbedding()
MAX_EDITS = 16
TEXT_BYTES_PER_PART = 4_000_000


def fingerprint(text: Column, embedding: EditEmbedding = DEFAULT_EMBEDDING) -> Column:
    """Compute the LSH bands of a text as an array of 64-bit words."""

    def bands(texts: pa.Array) -> pa.Array:
        return matrix_to_list_array(
            np.vstack([embedding.bands(texts[chunk]) for chunk in text_slices(texts)])
        )

    return arrow_udf(bands, "array<bigint>")(coalesce(text.cast("string"), lit("")))


def bands_to_hex(bands: Column) -> Column:
    return lower(
        array_join(transform(bands, lambda band: lpad(F.hex(band), 16, "0")), "")
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching samples in two fingerprints: 1 for identical texts, near 0 for unrelated ones."""
    differences = zip_with(left, right, lambda a, b: a.bitwiseXOR(b))
    # OR each byte's bits into its lowest bit, which then flags whether that sample differs.
    for shift in (4, 2, 1):
        differences = _or_fold_bands(differences, shift)
    mismatch_counts = transform(
        differences, lambda band: bit_count(band.bitwiseAND(0x0101010101010101))
    )
    return 1 - aggregate(mismatch_counts, lit(0), lambda acc, x: acc + x) / (
        size(left) * SAMPLES_PER_BAND
    )


def _or_fold_bands(bands: Column, shift: int) -> Column:
    return transform(
        bands, lambda band: band.bitwiseOR(shiftrightunsigned(band, shift))
    )


def _link_texts(max_edits: int, tile: pa.RecordBatch, labels: np.ndarray) -> np.ndarray:
    texts = tile["text"].to_pylist()
    bands = tile["bands"].flatten().to_numpy().reshape(len(tile), -1)
    for i, text in enumerate(texts):
        for j in np.flatnonzero((bands[:i] == bands[i]).any(axis=1)):
            if labels[j] != labels[i] and is_within_edit_distance(
                texts[j], text, max_edits
            ):
                merge_labels(labels, np.array([j, i]))
    return labels


def edit_distance_components(
    documents: DataFrame,
    max_edits: int = MAX_EDITS,
    embedding: EditEmbedding = DEFAULT_EMBEDDING,
) -> DataFrame:
    """Map each document to the smallest id in its near-duplicate cluster (or its own id), as ``component_id``.

    Two texts are connected if they share a band and their edit distance in code points is at most ``max_edits``.
    """
    texts = Corpus.of(documents).texts
    with scratch_space(documents.sparkSession) as scratch:
        digests = scratch.store(
            texts.select("doc_id", unhex(sha2("text", 256)).alias("digest"))
        )
        min_ids = scratch.store(
            digests.groupBy("digest").agg(F.min("doc_id").alias("original"))
        )
        canonical_ids = scratch.store(
            digests.join(min_ids, "digest").select("doc_id", "original")
        )

        deduped = exclude_documents(
            texts, canonical_ids.filter(col("doc_id") != col("original"))
        )
        share = (octet_length("text") / TEXT_BYTES_PER_PART).alias("share")
        fingerprints = scratch.store(
            deduped.select(
                "doc_id", share, fingerprint(col("text"), embedding).alias("bands")
            )
        )
        keys = fingerprints.select(explode("bands").alias("key"), "doc_id", "share")
        components = connected_components_by_key(
            keys,
            fingerprints.join(texts, "doc_id"),
            partial(_link_texts, max_edits),
            scratch,
        )
        return materialize(
            canonical_ids.join(
                components.withColumnRenamed("doc_id", "original"), "original", "left"
            ).select(
                "doc_id", coalesce("component_id", "original").alias("component_id")
            )
        )
