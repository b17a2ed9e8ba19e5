"""Small test corpora. All texts, names, addresses and numbers in these tests are synthetic."""

import re
from random import Random

from outskirts.functions.columns import create_small_dataframe

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
# Names that collide with the operators' own columns, including one duplicate and some case variants.
CONFLICTING_COLUMNS = (
    *(
        "key",
        "KEY",
        "size",
        "Score",
        "spans",
        "redacted",
        "kept",
        "n_words",
        "n_rows",
        "fingerprint",
        "root",
        "row",
    ),
    *(
        "copies",
        "length",
        "shard",
        "held_out",
        "label",
        "toxicity",
        "weight",
        "Words",
        "_salt",
        "_c0",
        "_lookup_key",
    ),
)


def generate_text(
    n_words: int, seed: int, syllables: str = "ka to mi re su na lo pe vi du"
) -> str:
    rng, parts = Random(seed), syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


# (doc_id, text, source)
EDGE_CASE_ROWS = [
    (1, None, "a"),
    (2, "", "a"),
    (3, " \t\r\n\x0b\x0c", None),
    (4, "One", "b"),
    (5, "ÀÉ İß two\u00a0joined\u2028 😀 \x00 ▁ e\u0301\x1f 日本語", "b"),
    (6, generate_text(80, 1), "b"),
    (6, generate_text(80, 1), "b"),
    (7, generate_text(80, 1), None),
    (8, generate_text(70, 2), "a"),
    (8, generate_text(60, 3), "c"),
    (None, generate_text(90, 4), "c"),
    (None, None, None),
    (-9, generate_text(70_000, 5), "a"),
    (10, "x" * 20_000, "é"),
]


def make_documents(spark, rows):
    """Create a documents DataFrame from (doc_id, text) or (doc_id, text, source) tuples."""
    records = [
        (doc_id, text, "en", *(rest or ["web"]), text and len(text) or None)
        for doc_id, text, *rest in rows
    ]
    return create_small_dataframe(spark, records, DOCUMENTS_SCHEMA)


def make_documents_with_conflicts(spark, rows):
    return make_documents(spark, rows).selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def collect_sorted(df, *columns) -> list[tuple]:
    """Collect rows in a deterministic order so that DataFrames can be compared, including duplicates."""
    return sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=repr)
