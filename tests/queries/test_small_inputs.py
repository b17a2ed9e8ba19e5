"""Tests for jobs on empty or tiny inputs, with hand-computed expected results."""

import math
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from outskirts.queries import explanations, features, inbox, incremental, maps, scoring
from outskirts.queries.datasets import CHANNELS
from tests.compare import assert_same_rows, collect_rows


@pytest.fixture
def folder_with(data_dir, tmp_path):
    """Return a function that writes Parquet tables to a temporary data directory.

    Each table is given as column data or as a slice of the test table with the same name.
    """

    def write_tables(**tables) -> str:
        for name, spec in tables.items():
            file_name = f"{name}.parquet"
            table = (
                pq.read_table(Path(data_dir, file_name))[spec]
                if isinstance(spec, slice)
                else pa.table(spec)
            )
            pq.write_table(table, tmp_path / file_name)
        return str(tmp_path)

    return write_tables


ALL, NONE, ONE = slice(None), slice(0), slice(1)
# The sample variances of a to d are 10/3, 10/3, 1/30 and 1/300.
# corr(a, b) = 0.9 and corr(c, d) = 0.949; all other pairs are weakly correlated.
PAYMENTS = {
    "payment_id": [1, 2, 3, 4],
    "a": [-2.0, -1.0, 1.0, 2.0],
    "b": [-2.0, -1.0, 2.0, 1.0],
    "c": [0.1, -0.2, 0.2, -0.1],
    "d": [0.05, -0.05, 0.05, -0.05],
}


def test_empty_input_still_lists_all_features_and_channels(spark, folder_with, table):
    input_dir = folder_with(sensor_readings=NONE, saved_features=ALL, saved_trees=ALL)
    expected_importance = [
        (name, None, None, None, 0) for name in table("saved_features")["feature"]
    ]
    assert_same_rows(
        explanations.shap_importance(spark, input_dir), expected_importance
    )
    expected_profile = [(channel, 0, 0, 0, False, None, None) for channel in CHANNELS]
    assert_same_rows(
        incremental.stream_column_profile(spark, input_dir), expected_profile
    )
    assert (
        maps.pca_quality(spark, input_dir).isEmpty()
        and scoring.weekly_refit(spark, input_dir).isEmpty()
    )


@pytest.mark.parametrize("readings", [NONE, ONE])
def test_what_if_and_patterns_are_empty_without_anomalies(spark, folder_with, readings):
    input_dir = folder_with(
        sensor_readings=readings, saved_features=ALL, saved_trees=ALL
    )
    assert collect_rows(explanations.anomaly_what_if(spark, input_dir)) == []
    assert collect_rows(explanations.anomaly_patterns(spark, input_dir)) == []


def test_single_reading_has_no_correlations_or_explained_variance(spark, folder_with):
    input_dir = folder_with(sensor_readings=ONE)
    assert features.drop_correlated(spark, input_dir).isEmpty()
    assert collect_rows(maps.pca_quality(spark, input_dir).drop("machine_id")) == [
        (1, 0, None, False)
    ]


def test_constant_readings_have_null_explained_variance(spark, folder_with):
    input_dir = folder_with(
        sensor_readings={
            "machine_id": [7, 7, None],
            **dict.fromkeys(CHANNELS, [2.0] * 3),
        }
    )
    assert_same_rows(
        maps.pca_quality(spark, input_dir),
        [(7, 2, 0, None, False), (None, 1, 0, None, False)],
    )


def test_reports_exclusions_when_all_columns_are_dropped(spark, folder_with, tmp_path):
    input_dir = folder_with(
        inbox_files={
            "file_path": ["in/a.csv"],
            "file_bytes": [b"flat,blank\n5,\n5,\n5,1\n"],
        }
    )
    excluded_df = inbox.excluded_columns(spark, input_dir, str(tmp_path / "out"))
    assert_same_rows(excluded_df, [(0, "blank", "sparse"), (1, "flat", "low_variance")])
    assert [part.read_text() for part in (tmp_path / "out").glob("*/*.txt")] == [
        "blank\nflat\n"
    ]


@pytest.mark.parametrize(
    "header, notes", [(b"note", ["007", None, "1.50"]), (b"record_no", [None] * 3)]
)
def test_overseas_note_column_is_optional_and_read_as_string(
    spark, folder_with, header, notes
):
    contents = [
        b"x," + header + b"\n1,007\n2,NA\n",
        b"x," + header + b"\n9,1.50\n",
        b'x\n"open',
    ]
    paths = [f"in/overseas/{name}.csv" for name in "abc"]
    result = inbox.overseas_anomalies(
        spark, folder_with(inbox_files={"file_path": paths, "file_bytes": contents})
    )
    assert_same_rows(
        result.select("row_index", "record_no", "note"), zip(range(3), [0, 1, 0], notes)
    )


def test_selection_sweep_matches_hand_computed_values(spark, folder_with):
    by_thresholds = {
        row[:2]: row[2:]
        for row in collect_rows(
            features.selection_sweep(spark, folder_with(payments=PAYMENTS))
        )
    }
    assert by_thresholds[0.001, 0.8] == (0, 2, ["a", "c"])
    assert by_thresholds[0.001, 0.9] == (0, 1, ["a", "b", "c"])
    assert by_thresholds[0.001, 0.95] == (0, 0, ["a", "b", "c", "d"])
    assert by_thresholds[0.01, 0.99] == (1, 0, ["a", "b", "c"])
    assert by_thresholds[0.1, 0.8] == (2, 1, ["a"])


@pytest.mark.parametrize(
    "n_messages, expected",
    [(0, (None, None, 0, 0)), (3, (math.sqrt(2.5), math.sqrt(2.5), 1, 1))],
)
def test_feature_shift_matches_hand_computed_values(
    spark, folder_with, n_messages, expected
):
    # Payments column a has mean 0, median 0 and population variance 2.5, so 5 has a z-score of sqrt(10).
    feed = pa.table({"message_id": [1, 1, 2], "a": [5.0, 5.0, None]})[:n_messages]
    input_dir = folder_with(
        payments={name: PAYMENTS[name] for name in ("payment_id", "a")},
        payment_feed=feed,
    )
    assert_same_rows(features.feature_shift(spark, input_dir), [("a", *expected)])
