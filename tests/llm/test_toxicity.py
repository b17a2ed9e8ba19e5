import zlib
from random import Random

import pytest

from outskirts.functions.columns import create_small_dataframe
from outskirts.llm import queries
from outskirts.llm.toxicity import Lexicon, drop_toxic, learn_lexicon, score_toxicity
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    generate_text,
    collect_sorted,
    make_documents_with_conflicts,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"


def score(text, lexicon=None):
    return (lexicon or Lexicon()).judge(text.encode())[0]


# The insults in these tests and their obfuscated variants are synthetic test data.
@pytest.mark.parametrize(
    "disguise",
    [
        "IDIOT!!",
        "1d10t",
        "іdіоt",
        "ΙDΙΟΤ",
        "ｉｄｉｏｔ",
        "id\u200biot",
        "id!ot",
        "$tup1d",
        "1oser",
        "«moron»",
    ],
)
def test_obfuscation_does_not_change_insult_score(disguise):
    assert score(f"what a {disguise} you are") == score("what a idiot you are") > 0.5


def test_ignores_allowlisted_phrases_and_substring_matches():
    assert score("an idiot-proof oxymoron about pond scum") == score("") < 0.05
    assert score("pond scum, you scum") > 0.5
    assert (
        score("trashy", Lexicon({"trash*": 9.0}))
        > 0.5
        > score("a trash can", Lexicon({"trash*": 9.0}))
    )
    assert score("idiot", Lexicon({}, ())) < 0.05


def test_scores_are_length_normalized_and_cover_full_text():
    assert score(generate_text(2000, 1) + " idiot") < 0.05
    assert score(generate_text(2000, 1) + " idiot moron" * 20) > 0.9


def test_learns_new_stems_without_overfitting_to_near_duplicates(spark):
    rng = Random(11)

    def make_text(seed, is_toxic):
        slurs = ["grozz" + generate_text(1, rng.random()) for _ in range(3 * is_toxic)]
        return " ".join([generate_text(80, seed), *slurs])

    rows = [(k, make_text(k, k % 6 == 0), k % 6 == 0) for k in range(400)]
    rows += [(-k, make_text(0, True) + f" {k}", True) for k in range(1, 30)]
    docs = make_documents(spark, [row[:2] for row in rows])
    labels = [(k, int(is_toxic)) for k, _, is_toxic in rows if k < 300] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    lexicon = learn_lexicon(
        docs, create_small_dataframe(spark, labels, LABELS_SCHEMA), max_examples=250
    )
    assert collect_sorted(
        score_toxicity(docs, lexicon), "doc_id", "is_toxic"
    ) == sorted(((k, t) for k, _, t in rows), key=repr)


def test_preserves_edge_case_rows_and_uses_default_lexicon_for_single_class(
    spark, odd_docs, no_docs
):
    lexicon = learn_lexicon(
        odd_docs, create_small_dataframe(spark, [(6, 0), (1, 0)], LABELS_SCHEMA)
    )
    assert (
        lexicon
        == learn_lexicon(no_docs, create_small_dataframe(spark, [], LABELS_SCHEMA))
        == Lexicon()
    )
    filtered_df = drop_toxic(
        make_documents_with_conflicts(
            spark, [*EDGE_CASE_ROWS, (6, "stupid moron", "a")]
        ),
        lexicon,
    )
    assert filtered_df.columns == odd_docs.columns and collect_sorted(
        filtered_df
    ) == collect_sorted(odd_docs)
    assert set(collect_sorted(score_toxicity(odd_docs, lexicon), "toxicity")) == {
        (score(""),)
    }
    assert drop_toxic(no_docs, lexicon).isEmpty()
    assert (
        learn_lexicon(
            odd_docs, create_small_dataframe(spark, [(1, 1), (2, 0)], LABELS_SCHEMA)
        ).weights
        == lexicon.weights
    )


def test_corpus_held_out_predictions_meet_f1_threshold(spark, data_dir, stored):
    scores = {
        row.doc_id: row for row in queries.toxicity_scores(spark, data_dir).collect()
    }
    assert len(scores) == len(stored("documents"))
    for doc_id, row in scores.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    labelled = [
        (label["toxic"], scores[label["doc_id"]])
        for label in stored("labels")
        if label["toxic"] is not None
    ]
    pairs = [(toxic, row.predicted) for toxic, row in labelled if row.held_out]
    assert 2 * pairs.count((1, 1)) > 0.9 * sum(map(sum, pairs))
