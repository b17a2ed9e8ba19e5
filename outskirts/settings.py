"""Configurable settings for an anomaly detection run."""

from __future__ import annotations

from dataclasses import dataclass, field

# Tried in this order on files without a byte order mark. Text in a later encoding is rarely valid in an earlier one.
NO_BOM_ENCODINGS = ("ascii", "utf-8", "euc-jp", "cp932")
# Model size is capped because every scoring task receives the full model.
MAX_MODEL_BYTES = 2**30
TREE_BYTES = 8 * 2**10


def _setting(default, description: str):
    return field(default=default, metadata={"meaning": description})


@dataclass(frozen=True)
class Settings:
    """Settings for a run. Out-of-range values raise ``ValueError`` on construction."""

    contamination: float = _setting(0.05, "share of the rows to flag")
    n_trees: int = _setting(200, "number of isolation trees")
    variance_limit: float = _setting(0.01, "drop features whose variance is below this")
    correlation_limit: float = _setting(
        0.95, "drop features that follow an earlier one more closely than this"
    )
    explain_all: bool = _setting(False, "explain every row, not only flagged ones")
    pca_warning_limit: float = _setting(
        0.5, "warn if the map explains less of the variance than this"
    )
    feature_share: float = _setting(
        1.0, "share of the features that each tree may split on"
    )
    seed: int = _setting(42, "seed of all random draws")

    missing_limit: float = _setting(
        0.5, "drop columns with a larger share of missing values"
    )
    label_limit: float = _setting(
        0.5, "text with more distinct values per row gets frequencies, not labels"
    )
    date_sample: int = _setting(
        100, "number of leading values that decide whether text holds dates"
    )
    date_share: float = _setting(
        1.0, "share of those values that must fit one date layout"
    )
    free_form_dates: bool = _setting(
        False, "instead, take text as dates if most of it reads so in any notation"
    )
    encodings: tuple[str, ...] = _setting(
        NO_BOM_ENCODINGS, "encodings to try, in order, on unmarked CSV files"
    )
    guess_encodings: bool = _setting(
        False, "guess each CSV file's code page instead of trying that list"
    )

    def __post_init__(self) -> None:
        rules = {
            "contamination": (0 < self.contamination <= 0.5, "in (0, 0.5]"),
            "n_trees": (
                0 < self.n_trees * TREE_BYTES <= MAX_MODEL_BYTES,
                "at least 1, and fit in 1 GB at 8 KB each",
            ),
            "variance_limit": (self.variance_limit >= 0, "at least 0"),
            "correlation_limit": (0 <= self.correlation_limit <= 1, "in [0, 1]"),
            "pca_warning_limit": (0 <= self.pca_warning_limit <= 1, "in [0, 1]"),
            "feature_share": (0 < self.feature_share <= 1, "in (0, 1]"),
            "seed": (0 <= self.seed < 2**63, "a non-negative 64-bit integer"),
            "missing_limit": (0 <= self.missing_limit < 1, "in [0, 1)"),
            "label_limit": (0 <= self.label_limit <= 1, "in [0, 1]"),
            "date_sample": (self.date_sample >= 1, "at least 1"),
            "date_share": (0 < self.date_share <= 1, "in (0, 1]"),
        }
        for name, (is_valid, expected) in rules.items():
            if not is_valid:
                raise ValueError(
                    f"{name} must be {expected}, not {getattr(self, name)!r}"
                )


DEFAULTS = Settings()
