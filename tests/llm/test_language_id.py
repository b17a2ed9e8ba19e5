"""Tests for language identification. The pages, hosts and language samples are synthetic."""

import re

import numpy as np
import pytest

from outskirts.functions.columns import create_small_dataframe
from outskirts.llm import queries
from outskirts.llm.language_id import TextModel, identify_languages
from tests.llm.corpus import generate_text

PAGES_SCHEMA = "page_id bigint, url string, html string"
SYLLABLES = {
    "de": "sch ung ein ber keit ü ach",
    "en": "th ing er wh on ly ed",
    "fr": "eau oi que é ment ou le",
}


def text(language, seed=0, n_words=40):
    return generate_text(n_words, seed, SYLLABLES[language])


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (text(tag[:2].lower(), seed, 200), tag)
        for tag in ("de", "EN", "fr-CA")
        for seed in range(10)
    ]
    rows += [(None, "de"), ("xyz", None), ("xyz", "?")]
    return TextModel.fit(
        create_small_dataframe(spark, rows, "text string, lang string")
    )


def predict_page_languages(spark, model, rows):
    pages_df = create_small_dataframe(spark, rows, PAGES_SCHEMA).selectExpr(
        "*", "'extra' AS host", "'extra' AS votes", "1 AS language"
    )
    results = identify_languages(pages_df, model).collect()
    assert len(results) == len(rows)
    return {row.page_id: row for row in results}


def test_classifies_held_out_phrases(model):
    assert model.languages == ["de", "en", "fr"]
    phrases = [
        (lang, text(lang, 100 + seed, 4)) for lang in SYLLABLES for seed in range(50)
    ]
    assert all(
        model.languages[np.argmax(model.likelihoods(phrase.encode()))] == lang
        for lang, phrase in phrases
    )


def test_falls_back_to_weaker_signals_when_stronger_ones_are_missing(
    spark, model, any_size
):
    crawl = [
        (100 + k, f"https://news.alpha.com/{k}", f'<html lang="fr">{text("fr", k)}')
        for k in range(30)
    ]
    crawl += [
        (200 + k, f"https://site{k}.com/", f'<html lang="en">{text("en", k)}')
        for k in range(60)
    ]
    crawl += [
        (300 + k, f"https://site{k}.shop/", f"<p>{text('de', k)}") for k in range(25)
    ]
    cases = {
        1: ("https://news.alpha.com/x", "404", "fr"),
        2: ("HTTP://me@Other.Alpha.com.:8080", "", "fr"),
        3: ("https://unseen.shop/", None, "de"),
        4: ("unseen.fr/page", "", "fr"),
        5: ("https://unseen.org/", "", "en"),
        6: ("https://unseen.net/", "<HTML class=x LANG='fr-BE'>", "fr"),
        7: (None, '<meta content="fr" http-equiv="Content-Language">', "fr"),
        8: (
            "https://news.alpha.com/y",
            f'<html lang="fr"><script>{text("en", 1, 500)}</script>{text("de")}',
            "de",
        ),
    }
    results = predict_page_languages(
        spark,
        model,
        crawl + [(page_id, url, html) for page_id, (url, html, _) in cases.items()],
    )
    assert {page_id: results[page_id].language for page_id in cases} == {
        k: case[2] for k, case in cases.items()
    }
    assert (
        results[2].host,
        results[2].text_language,
        results[6].declared_language,
    ) == ("other.alpha.com", None, "fr")
    # Page 5 relies only on the crawl-wide prior: 60 of the 116 pages with text are English, with add-one smoothing.
    assert results[5].confidence == pytest.approx(61 / 119, abs=1e-3)


def test_handles_edge_case_pages_and_empty_input(spark, model, odd_docs, no_docs):
    rows = [(1, None, None), (2, "", "<!-- never closed"), (None, "::/", "<" * 50_000)]
    rows.append((3, "x", text("de", 1, 100_000)))
    results = predict_page_languages(spark, model, rows + rows[-1:])
    assert [
        (results[page_id].language, results[page_id].confidence)
        for page_id in (1, 2, None)
    ] == [("und", 0)] * 3
    assert (results[3].language, results[3].confidence) == ("de", 1)
    assert predict_page_languages(spark, model, []) == {}
    assert TextModel.fit(odd_docs).languages == ["en"]
    assert (
        predict_page_languages(spark, TextModel.fit(no_docs), rows)[3].language == "und"
    )


def test_predictions_match_language_codes_in_url_paths(spark, data_dir, stored):
    results = {
        row.page_id: row for row in queries.page_languages(spark, data_dir).collect()
    }
    pages = [page for page in stored("pages") if page["url"] and page["html"]]
    for column in ("language", "text_language"):
        is_correct = [
            results[page["page_id"]][column] == re.search(r"\w/(\w\w)/", page["url"])[1]
            for page in pages
        ]
        assert sum(is_correct) > 0.97 * len(is_correct)
