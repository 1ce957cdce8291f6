from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, when

from starcast.llm.language_id import (
    identify_languages,
    identify_page_languages,
    filter_by_language,
)
from starcast.llm.language_profiles import fit_profiles
from starcast.llm.queries import page_languages, read_documents
from starcast.session import create_local_df
from tests.llm.support import EDGE_CASE_TEXTS, make_documents, read_column
from tests.support import collect_sorted

ENGLISH = "the quick brown fox jumps over the lazy dog while they watch"
GERMAN = "der schnelle braune fuchs springt über den faulen hund und sie schauen zu"
PAGES_SCHEMA = "page_id bigint, url string, html string"


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [
        (1, ENGLISH, "en"),
        (2, GERMAN, "DE"),
        (3, None, "en"),
        (4, "unlabelled", None),
        (None, ENGLISH, "en"),
    ]
    return fit_profiles(
        create_local_df(spark, rows, "doc_id bigint, text string, lang string")
    )


def test_falls_back_to_page_metadata_when_text_is_uninformative(spark, profiles):
    # All URLs are synthetic.
    background_pages = [("https://de.shop.example/a", GERMAN)] * 30 + [
        ("http://news.example/", ENGLISH)
    ] * 40
    cases = [
        ("HTTP://user@DE.shop.example.:80/x", "", "de"),
        ("https://new.shop.example/", None, "de"),
        ("https://other.example/", "<p>123</p>", "en"),
        ("https://unseen.at/", "", "de"),
        (None, "<html class=x lang='de-AT'>", "de"),
        (None, '<meta content="de" http-equiv="Content-Language">', "de"),
        ("not an address", '<html lang="xx">', "en"),
        (
            "https://de.shop.example/",
            f"<html lang=de><nav>{GERMAN}</nav><p>{ENGLISH}<script>{GERMAN}",
            "en",
        ),
    ]
    pages_df = create_local_df(
        spark,
        [(page_id, *page[:2]) for page_id, page in enumerate(cases + background_pages)],
        PAGES_SCHEMA,
    )
    result_df = identify_page_languages(pages_df, profiles).filter(
        col("page_id") < len(cases)
    )
    assert collect_sorted(result_df, "page_id", "language") == [
        (page_id, case[2]) for page_id, case in enumerate(cases)
    ]


def test_posterior_matches_reference_calculation(spark, profiles):
    rng = Random(1)
    words = [*ENGLISH.split(), *GERMAN.split()]
    hosts = ["a.one", "b.one", "c.two"]
    rows = [
        (key, rng.choice(words), rng.choice(hosts), rng.choice(["de", "en"]))
        for key in range(40)
    ]
    likelihood = np.exp(profiles.weigh(pa.array([row[1] for row in rows]))[0])
    text_probs = likelihood / likelihood.sum(axis=1, keepdims=True)
    expected = []
    for key, _, host, declared_lang in rows:
        other_rows = [row for row in rows if row[0] != key]
        prior = (text_probs.sum(axis=0) + 1) / (len(rows) + 2)
        for host_suffix in (host[-3:], host):
            matching_keys = [
                row[0] for row in other_rows if row[2].endswith(host_suffix)
            ]
            prior = (text_probs[matching_keys].sum(axis=0) + 10 * prior) / (
                len(matching_keys) + 10
            )
        declared_counts = text_probs[
            [row[0] for row in other_rows if row[3] == declared_lang]
        ].sum(axis=0)
        declared_prior = np.where(
            np.array(profiles.languages) == declared_lang, 0.9, 0.1
        )
        joint = (
            likelihood[key]
            * prior
            * (declared_counts + 10 * declared_prior)
            / (text_probs.sum(axis=0) - text_probs[key] + 10)
        )
        expected.append(
            (
                key,
                profiles.languages[joint.argmax()],
                pytest.approx(joint.max() / joint.sum()),
                True,
            )
        )
    input_df = create_local_df(
        spark, rows, "vote bigint, prior string, host string, declared string"
    )
    assert (
        collect_sorted(
            identify_languages(
                input_df, profiles, "vote", *map(col, input_df.columns[1:])
            )
        )
        == expected
    )


def test_filter_keeps_identifiable_documents_in_target_languages(spark, profiles):
    rows = [
        *enumerate(EDGE_CASE_TEXTS[:3]),
        (10, ENGLISH * 3000),
        (11, GERMAN),
        (11, GERMAN),
        (12, "日本語 の 文章"),
        (13, "1 2"),
    ]
    input_df = make_documents(spark, rows).withColumn(
        "source", when(col("doc_id") > 1, "feed")
    )
    filtered_df = filter_by_language(input_df, profiles)
    assert filtered_df.columns == input_df.columns
    assert collect_sorted(filtered_df, "doc_id") == [(10,), (11,), (11,)]
    assert collect_sorted(
        filter_by_language(input_df, profiles, ["en"]), "doc_id", "language"
    ) == [(10, "own language")]


def test_empty_tables(spark, profiles):
    assert (
        identify_page_languages(
            create_local_df(spark, [], PAGES_SCHEMA), profiles
        ).collect()
        == []
    )
    empty_profiles = fit_profiles(
        create_local_df(spark, [], "doc_id bigint, text string, lang string")
    )
    result_df = identify_page_languages(
        create_local_df(spark, [(1, None, "a")], PAGES_SCHEMA), empty_profiles
    )
    assert collect_sorted(result_df) == [(1, "und", 0, False)]


def test_held_out_accuracy_exceeds_98_percent(spark, medium_dir):
    documents_df = read_documents(spark, medium_dir)
    is_held_out = col("doc_id") % 3 == 0
    trained_profiles = fit_profiles(documents_df.filter(~is_held_out), max_fit_rows=400)
    input_cols = col("text"), col("source"), lit(None)
    result_df = identify_languages(
        documents_df.filter(is_held_out), trained_profiles, "doc_id", *input_cols
    )
    labels = read_column(medium_dir, "documents", "doc_id", "lang")
    assert (
        np.mean([row.language == labels[row.doc_id] for row in result_df.collect()])
        > 0.98
    )


def test_most_page_languages_match_url_path(spark, medium_dir):
    urls = read_column(medium_dir, "pages", "page_id", "url")
    rows = page_languages(spark, medium_dir).collect()
    assert len(rows) == len(urls)
    assert np.mean([f"/{row.language}/" in urls[row.page_id] for row in rows]) > 0.97
