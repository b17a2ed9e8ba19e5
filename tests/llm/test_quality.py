import re
from collections import Counter
from random import Random

from outskirts.llm import queries
from outskirts.llm.quality import LikelihoodRatio, score_quality
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    sort_rows,
    generate_text,
    collect_sorted,
    make_documents_with_conflicts,
    split_words,
)

COUNT_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_counts(doc_id, text):
    tokens = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    n_repeats = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(tokens) < 50 or 100 * n_repeats > 50 * len(tokens)
    return (
        doc_id,
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeats,
        failed,
    )


def fit_likelihood_ratio(docs, in_target="true", in_raw="true"):
    return LikelihoodRatio.fit(
        docs.selectExpr("text", f"{in_target} AS in_target", f"{in_raw} AS in_raw")
    )


def test_counts_match_reference_for_edge_case_and_repetitive_texts(spark):
    rng = Random(10)
    rows = [
        (
            100 + k,
            "".join(rng.choices(["a", "b", "#", " ", " ", "\n", "\r\n"], k=8 * k)),
        )
        for k in range(60)
    ]
    rows += EDGE_CASE_ROWS
    docs = make_documents_with_conflicts(spark, rows)
    scored_df = score_quality(docs, fit_likelihood_ratio(docs))
    assert collect_sorted(scored_df, *COUNT_COLUMNS) == sort_rows(
        reference_counts(*row[:2]) for row in rows
    )
    assert set(collect_sorted(scored_df, "words")) == {("extra",)}
    assert set(collect_sorted(scored_df, "base_failed", "kept", "log_ratio")) == {
        (True, False, 0.0),
        (False, True, 0.0),
    }


def test_filter_generalizes_beyond_target_set_without_python_udfs(spark):
    clean_rows = [(k, generate_text(200, k)) for k in range(120)]
    noisy_rows = [
        (200 + k, generate_text(200, k).replace(" ", ("!!! ", " | ", "$$ ")[k % 3]))
        for k in range(30)
    ]
    docs = make_documents(spark, clean_rows + noisy_rows).repartition(2)
    filtered_df = score_quality(docs, fit_likelihood_ratio(docs, "doc_id < 40")).where(
        "kept"
    )
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(range(120))
    assert not re.search(
        "Python|Pandas|Arrow",
        filtered_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_log_ratios_are_zero_when_target_or_raw_set_is_empty(odd_docs, no_docs):
    model = fit_likelihood_ratio(odd_docs, "boolean(NULL)")
    assert (
        set(model.log_ratios)
        == set(fit_likelihood_ratio(odd_docs, in_raw="false").log_ratios)
        == {0}
    )
    assert score_quality(no_docs, fit_likelihood_ratio(no_docs)).isEmpty()


def test_corpus_quality_decisions_match_rules_and_labels(spark, data_dir, stored):
    decisions = {
        row.doc_id: row for row in queries.quality_decisions(spark, data_dir).collect()
    }
    expected = [
        reference_counts(doc["doc_id"], doc["text"]) for doc in stored("documents")
    ]
    assert sort_rows(
        tuple(row[name] for name in COUNT_COLUMNS) for row in decisions.values()
    ) == sort_rows(expected)
    labelled = [
        (label["quality"], decisions[label["doc_id"]]) for label in stored("labels")
    ]
    matches = [
        row.kept == quality
        for quality, row in labelled
        if quality is not None and not row.base_failed
    ]
    assert sum(matches) > 0.98 * len(matches)
