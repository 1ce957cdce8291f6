"""Language identification that combines text and page metadata using Bayes' rule.

    P(language | page)  ~  P(text | language)  P(declared language | language)  P(language | address)

The last two factors are estimated from the corpus itself, by summing text-based predictions (soft votes) per declared
language and per address. Each address prior is smoothed towards its parent's: host, domain, suffix, whole corpus. The
sums are leave-one-out, so a row's own text is not counted twice. A long text dominates the posterior, while a short or
empty one is classified by its metadata.

Null text is treated as empty, and a null or unknown declaration or address contributes no evidence. Ties are broken
alphabetically. Every input row, including duplicates, yields one result. Profiles with no languages yield ``und``.
"""

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_max,
    array_position,
    coalesce,
    col,
    create_map,
    element_at,
    exp,
    explode,
    greatest,
    lit,
    log,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    size,
    split,
    substring_index,
    transform,
    when,
    zip_with,
)

from starcast.functions.evaluation import with_pushdown_barrier
from starcast.llm.arrays import matrix_to_list_array
from starcast.llm.corpus import exclude_documents
from starcast.llm.language_profiles import LanguageProfiles
from starcast.llm.text import text_batches
from starcast.storage.scratch import materialize

UNDETERMINED = "und"
MIN_CONFIDENCE = 0.65
# A text with a lower fraction of known letters is in an unsupported script, or has no letters at all.
MIN_KNOWN_LETTERS = 0.5
# Smoothing pseudo-count: the parent's prior has the weight of this many child rows.
PRIOR_ROWS = 10.0
# Prior weights of the declared language and the country-code TLD, before updating on corpus evidence.
DECLARATION_TRUST, SUFFIX_TRUST = 0.8, 0.5

# TLDs of countries with one dominant language.
COUNTRY_SUFFIXES = {
    "de": ("at", "de"),
    "en": ("au", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe"),
    "fr": ("fr",),
    "it": ("it",),
    "ja": ("jp",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "zh": ("cn", "tw"),
}

# From general to specific: the last one, two and three hostname labels, then the full hostname if it is longer.
_ADDRESS_LEVELS = ("suffix", "domain", "subdomain", "host")
_HOST = r"\A\s*(?:[a-z][a-z0-9+.-]*:)?(?://)?(?:[^/?#@]*@)?([^/?#:\s]*[^/?#:\s.])"
_DECLARATIONS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([a-z]+)""",
    r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?([a-z]+)""",
)
# Comments, code and navigation boilerplate don't indicate the page's language. If unclosed, match to end of input.
_NOT_CONTENT = r"(?is)<(?:!--.*?(?:-->|\z)|(script|style|nav|footer)\b.*?(?:</\1\s*>|\z)|[^<>]*+>)|&#?\w++;"


def host_name(url: Column) -> Column:
    return nullif(regexp_extract(lower(url), _HOST, 1), lit(""))


def declared_language(html: Column) -> Column:
    """Extract the language code, without its region, from the ``html`` tag, falling back to a ``meta`` tag."""
    return coalesce(
        *(
            nullif(regexp_extract(html, pattern, 1), lit(""))
            for pattern in _DECLARATIONS
        )
    )


def page_text(html: Column) -> Column:
    return regexp_replace(html, _NOT_CONTENT, " ")


def _address_levels(host: Column) -> list[Column]:
    n_labels = size(split(host, r"\."))
    names = [
        substring_index(host, ".", -count) for count in range(1, len(_ADDRESS_LEVELS))
    ] + [host]
    return [
        when(n_labels > depth, names[depth]).alias(level)
        for depth, level in enumerate(_ADDRESS_LEVELS)
    ]


def _with_softmax(df: DataFrame, output_col: str, log_weights: Column) -> DataFrame:
    """Add the softmax of ``log_weights`` as the array column ``output_col``."""
    return (
        df.select("*", with_pushdown_barrier(logs=log_weights))
        .withColumn("odds", transform("logs", lambda x: exp(x - array_max("logs"))))
        .withColumn("total", aggregate("odds", lit(0.0), lambda acc, x: acc + x))
        .select(
            *df.columns,
            with_pushdown_barrier(
                **{output_col: transform("odds", lambda x: x / col("total"))}
            ),
        )
    )


def _with_text_evidence(df: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Replace ``text`` with ``log_likelihood`` and ``vote``: per-language probabilities, all zero if unreadable."""
    broadcast_profiles = df.sparkSession.sparkContext.broadcast(vars(profiles))

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_profiles = LanguageProfiles(**broadcast_profiles.value)
        for batch in text_batches(batches, local_profiles.batch_bytes):
            log_likelihood, known_fraction = local_profiles.weigh(batch["text"])
            scored = batch.drop_columns("text").append_column(
                "log_likelihood", matrix_to_list_array(log_likelihood)
            )
            yield scored.append_column(
                "is_readable", pa.array(known_fraction >= MIN_KNOWN_LETTERS)
            )

    schema = f"{df.drop('text').schema.toNullable().toDDL()}, log_likelihood array<double>, is_readable boolean"
    scored = _with_softmax(
        df.mapInArrow(score_batches, schema), "vote", col("log_likelihood")
    )
    return scored.withColumn(
        "vote", transform("vote", lambda prob: prob * col("is_readable").cast("int"))
    )


def _with_leave_one_out_votes(
    evidence: DataFrame, n_languages: int
) -> tuple[DataFrame, list[float]]:
    """Add leave-one-out vote totals for the row's key at each level, and also return the corpus-wide totals."""
    levels = (*_ADDRESS_LEVELS, "declared")
    keys = create_map(
        *(part for level in levels for part in (lit(level), col(level))),
        lit("all"),
        lit(""),
    )
    votes = array(*(F.sum(col("vote")[index]) for index in range(n_languages)))
    # Pre-aggregate before the shuffle, and materialize the totals so Spark can split skewed hosts in the joins.
    keyed = evidence.select(explode(keys).alias("level", "key"), "vote").dropna(
        subset="key"
    )
    vote_totals = materialize(keyed.groupBy("level", "key").agg(votes.alias("votes")))
    for level in levels:
        lookup = vote_totals.filter(col("level") == level).select(
            col("key").alias(level), "votes"
        )
        loo_votes = zip_with(
            coalesce("votes", "vote"),
            "vote",
            lambda total, x: greatest(total - x, lit(0.0)),
        )
        evidence = (
            evidence.join(lookup, level, "left")
            .withColumn(f"{level}_votes", loo_votes)
            .drop("votes")
        )
    corpus_row = vote_totals.filter(col("level") == "all").first()
    return evidence, corpus_row.votes if corpus_row else [0.0] * n_languages


def _with_address_prior(
    df: DataFrame, languages: Sequence[str], corpus_votes: Sequence[float]
) -> DataFrame:
    tld_matches = [
        col("suffix").isin(*COUNTRY_SUFFIXES.get(language, ()))
        for language in languages
    ]
    weight = when(array_contains(array(*tld_matches), True), SUFFIX_TRUST).otherwise(
        0.0
    )
    base_rates = [
        (votes + 1) / (sum(corpus_votes) + len(languages)) for votes in corpus_votes
    ]
    prior = [
        (1 - weight) * rate + when(match, weight).otherwise(0.0)
        for rate, match in zip(base_rates, tld_matches)
    ]
    df = df.withColumn("prior", array(*prior))
    for level in _ADDRESS_LEVELS:
        n_rows = aggregate(f"{level}_votes", lit(PRIOR_ROWS), lambda acc, x: acc + x)
        smoothed = zip_with(
            f"{level}_votes",
            "prior",
            lambda votes, prior: (votes + PRIOR_ROWS * prior) / col("n"),
        )
        df = (
            df.select("*", with_pushdown_barrier(n=n_rows))
            .withColumn("prior", smoothed)
            .drop("n")
        )
    return df


def _declaration_likelihood(
    languages: Sequence[str], corpus_votes: Sequence[float]
) -> Column:
    """Estimate P(this row's declared language | language) for each language."""

    def estimate_likelihood(index: int, language: str) -> Column:
        is_match = (col("declared") == language).cast("int")
        prior = DECLARATION_TRUST * is_match + (1 - DECLARATION_TRUST) / len(languages)
        n_rows = corpus_votes[index] - col("vote")[index] + PRIOR_ROWS
        return coalesce(
            (col("declared_votes")[index] + PRIOR_ROWS * prior) / n_rows, lit(1.0)
        )

    return array(
        *(
            estimate_likelihood(index, language)
            for index, language in enumerate(languages)
        )
    )


def identify_languages(
    df: DataFrame,
    profiles: LanguageProfiles,
    key: str,
    text: Column,
    address: Column,
    declared: Column,
) -> DataFrame:
    """Return each row's ``key``, most likely ``language``, ``confidence`` and ``is_readable`` flag.

    ``address`` is a URL or any other source identifier, and ``declared`` is a language tag such as ``de-AT``.
    """
    languages = profiles.languages
    if not languages:
        defaults = {
            "language": lit(UNDETERMINED),
            "confidence": lit(0.0),
            "is_readable": lit(False),
        }
        return df.select(key).withColumns(defaults)
    tag = regexp_extract(lower(declared.cast("string")), "[a-z]+", 0)
    inputs = df.select(
        col(key).alias("row_key"),
        coalesce(text.cast("string"), lit("")).alias("text"),
        when(tag.isin(*languages), tag).alias("declared"),
        *_address_levels(host_name(address.cast("string"))),
    )
    votes, corpus_votes = _with_leave_one_out_votes(
        materialize(_with_text_evidence(inputs, profiles)), len(languages)
    )
    metadata_scores = zip_with(
        "prior",
        _declaration_likelihood(languages, corpus_votes),
        lambda a, b: log(a * b),
    )
    log_posterior = zip_with("log_likelihood", metadata_scores, lambda a, b: a + b)
    posteriors = _with_softmax(
        _with_address_prior(votes, languages, corpus_votes), "posterior", log_posterior
    )
    confidence = array_max("posterior")
    language = element_at(
        lit(list(languages)), array_position("posterior", confidence).cast("int")
    )
    return posteriors.select(
        col("row_key").alias(key),
        language.alias("language"),
        confidence.alias("confidence"),
        "is_readable",
    )


def identify_page_languages(pages: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Run :func:`identify_languages` on web pages with ``page_id``, ``url`` and ``html`` columns."""
    html = col("html")
    return identify_languages(
        pages, profiles, "page_id", page_text(html), col("url"), declared_language(html)
    )


def filter_by_language(
    documents: DataFrame,
    profiles: LanguageProfiles,
    languages: Sequence[str] | None = None,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Keep readable documents confidently identified as one of ``languages`` (default: all profile languages).

    ``source`` is used as the address. All columns are preserved, and rows sharing an id are kept or dropped together.
    """
    predictions = identify_languages(
        documents, profiles, "doc_id", col("text"), col("source"), lit(None)
    )
    is_target_language = col("language").isin(
        *(profiles.languages if languages is None else languages)
    )
    passes_filter = (
        col("is_readable") & is_target_language & (col("confidence") >= min_confidence)
    )
    return exclude_documents(documents, predictions.filter(~passes_filter))
