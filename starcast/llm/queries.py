"""Predefined jobs that each apply one operator to a full table in ``data_dir``.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic), ``pages`` (page_id,
url, html) and ``embeddings`` (vec_id, embedding), each stored as ``<name>.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    crc32,
    lit,
    regexp_replace,
    sha2,
    trim,
)

from starcast.llm.corpus import in_fold, read_corpus_table, resolve_tokenizer_path
from starcast.llm.jaccard_join import similarity_components
from starcast.llm.katz import KatzModel
from starcast.llm.language_id import identify_page_languages
from starcast.llm.language_profiles import fit_profiles
from starcast.llm.neighbours import NeighbourIndex
from starcast.llm.packing import SequencePacker
from starcast.llm.quality import QUALITY_THRESHOLD, fit_quality_model
from starcast.llm.sentence_pieces import SentencePieces
from starcast.llm.substring_dedup import remove_repeated_spans
from starcast.llm.toxicity import TOXICITY_THRESHOLD, ToxicityModel
from starcast.llm.vocabulary import encode_corpus

PACKING_TOKENIZER = "word_bpe_49k.json"
SENTENCE_PIECE_MODEL = "piece_bpe_32k.model"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents", spread_by="doc_id")


def _with_prediction(
    scores: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 2,048-token sequences, and return each piece's placement and token id checksum."""
    packer = SequencePacker(resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir))
    return packer.place(read_documents(spark, data_dir), ids_crc32=crc32("ids"))


def _is_toxicity_holdout() -> Column:
    return in_fold(3, 1)


def fit_toxicity(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit the toxicity model, holding out the labels of a third of the documents."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(
        ~_is_toxicity_holdout()
    )
    return ToxicityModel.fit(read_corpus_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, and flag the evaluation set as ``held_out``."""
    scores = fit_toxicity(spark, data_dir).score(read_documents(spark, data_dir))
    return _with_prediction(scores, _is_toxicity_holdout(), TOXICITY_THRESHOLD)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality. A quarter are excluded from training and flagged as ``held_out``."""
    held_out = in_fold(4, 2)
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    model = fit_quality_model(read_corpus_table(spark, data_dir, "documents"), labels)
    return _with_prediction(
        model.score(read_documents(spark, data_dir)), held_out, QUALITY_THRESHOLD
    )


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of every web page, using language profiles fitted on the documents."""
    profiles = fit_profiles(read_documents(spark, data_dir))
    return identify_page_languages(
        read_corpus_table(spark, data_dir, "pages", spread_by="page_id"), profiles
    )


def deduplicated_words(
    spark: SparkSession, data_dir: str, window: int = 13
) -> DataFrame:
    """Remove spans duplicated from earlier documents, and return word counts and a hash of the remaining text."""
    deduplicated = remove_repeated_spans(
        read_documents(spark, data_dir).select("doc_id", "text"), window
    )
    single_spaced = trim(
        regexp_replace(coalesce("text", lit("")), r" [\t-\r ]++|[\t-\r][\t-\r ]*+", " ")
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2(single_spaced, 256).alias("kept_sha256")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram model fitted on the same corpus, with a seventh ``held_out``."""
    held_out = in_fold(7, 2)
    corpus = encode_corpus(read_documents(spark, data_dir), is_training=~held_out)
    train_tokens = (
        lit(corpus.vocabulary.counts.n_tokens).cast("bigint").alias("train_tokens")
    )
    scores = KatzModel.fit(corpus).score(corpus)
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def sentence_piece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode every document as SentencePiece ids, and flag whether they round-trip to the original text."""
    tokenizer = SentencePieces.load(
        resolve_tokenizer_path(SENTENCE_PIECE_MODEL, tokenizer_dir)
    )
    encoded = tokenizer.encode(read_documents(spark, data_dir), verify=True)
    return encoded.select(
        "doc_id", array_size("ids").alias("n_pieces"), "ids", "round_trips"
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents linked by a Jaccard similarity of at least 0.8 on five-word shingles."""
    return similarity_components(read_documents(spark, data_dir))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each one whose id is divisible by 100."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return NeighbourIndex.build(embeddings).search(
        embeddings.filter(col("vec_id") % 100 == 0)
    )
