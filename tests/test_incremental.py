"""Stored tables, merges and streams: batch boundaries, restarts and replays must not change any result."""

from datetime import date, datetime
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from outskirts import storage
from outskirts.operators.forest import fit_forest
from outskirts.operators.preparation import prepare_features
from outskirts.plans.merges import CategoryLookup, ScoreStore
from outskirts.plans.model import ImportedForest, fit_model
from outskirts.sources import keyed_table
from outskirts.sources.files import watch_folder
from outskirts.sources.keyed_table import KeyedTable
from outskirts.sources.tables import stream_table
from outskirts.streaming.ingest import CsvIngest, ColumnSpec
from outskirts.streaming.monitoring import RunningAxes, RunningProfile
from outskirts.streaming.scoring import (
    AlertConfig,
    DailyAlertRates,
    ExplainedScores,
    ResultUpsert,
)
from tests import brute_force
from tests.compare import assert_same_rows, collect_rows, make_table, to_pandas

READINGS_SCHEMA = (
    "id bigint, machine bigint, at timestamp_ntz, x double, y double, flat double"
)


def make_reading(k: int) -> tuple:
    x, noise = np.random.default_rng(k).standard_t(3, size=2).tolist()
    event_time = None if k % 17 == 0 else datetime(2024, 11, 1 + k % 3, 23, 30)
    return (
        k,
        k % 4 or None,
        event_time,
        None if k % 11 == 0 else x,
        1e9 + x + noise,
        5.0,
    )


INPUT_BATCHES = [
    [make_reading(k) for k in ids]
    for ids in ([*range(60), 3, 3], range(40, 100), [7], range(100, 120))
]
ALL_ROWS = [row for batch in INPUT_BATCHES for row in batch]


@pytest.fixture(scope="module")
def model(spark):
    df = make_table(spark, READINGS_SCHEMA, ALL_ROWS).selectExpr(
        "array(coalesce(x, 0D), y, flat) AS features"
    )
    return ImportedForest(
        fit_forest(df, ["x", "y", "flat"], len(ALL_ROWS)).between(0, 20),
        [0.0, 1e9, 5.0],
    )


@pytest.fixture(scope="module")
def expected(spark, model):
    """Score and explain the deduplicated readings with the single-node reference implementation."""
    pdf = to_pandas(make_table(spark, READINGS_SCHEMA, set(ALL_ROWS)), "id").astype(
        {"machine": "Int64"}
    )
    features = pdf[["x", "y", "flat"]].fillna(0)
    forest = brute_force.Forest.from_nodes(to_pandas(model.forest.to_nodes(spark)))
    pdf["anomaly_score"] = forest.scores(features)
    pdf["is_alert"] = (pdf["anomaly_score"] > 0.5).astype(int)
    abs_shap = forest.shapley(features[pdf["is_alert"] == 1]).abs()
    assert len(abs_shap)
    return pdf.assign(
        top_feature=abs_shap.idxmax(axis=1), top_shap_value=abs_shap.max(axis=1)
    )


def crash_after_next_batch(job, stream) -> None:
    """Fail the job after it writes a micro-batch but before Spark commits it, forcing a replay on restart."""
    original_each_batch = job.each_batch

    def failing_each_batch(rows, handle):
        return original_each_batch(
            rows, lambda batch_df, batch_id: (handle(batch_df, batch_id), 1 / 0)
        )

    job.each_batch = failing_each_batch
    with pytest.raises(StreamingQueryException, match="division by zero"):
        job.catch_up(stream)


def run_incremental_batches(
    spark,
    base_dir: Path,
    make_job,
    batches=INPUT_BATCHES,
    schema=READINGS_SCHEMA,
    shape=lambda df: df,
    crash=True,
):
    """Run a new job for each batch and return the final result. If `crash` is set, fail and replay the second batch."""
    for batch_index, batch in enumerate(batches):
        make_table(spark, schema, batch).write.mode("append").parquet(
            str(base_dir / "arrivals.parquet")
        )
        stream = shape(stream_table(spark, str(base_dir), "arrivals", schema))
        if crash and batch_index == 1:
            crash_after_next_batch(make_job(str(base_dir / "job")), stream)
        make_job(str(base_dir / "job")).catch_up(stream)
    return make_job(str(base_dir / "job")).catch_up(stream)


def test_explained_scores(spark, tmp_path, model, expected):
    result = run_incremental_batches(
        spark,
        tmp_path,
        lambda path: ExplainedScores(
            spark, path, AlertConfig(model, "id"), ["machine"]
        ),
        crash=False,
    )
    assert_same_rows(result, expected[result.columns])


def test_watermark_bounds_deduplication_state(spark, tmp_path, model):
    job = ExplainedScores(
        spark,
        str(tmp_path / "job"),
        AlertConfig(model, "id", watermark=("at", "2 days")),
    )
    for day in (1, 10):
        rows = [
            (100 * day + k % 5, 1, datetime(2024, 11, day), 0.0, 1e9, 5.0)
            for k in range(10)
        ]
        make_table(spark, READINGS_SCHEMA, rows).write.mode("append").parquet(
            str(tmp_path / "arrivals.parquet")
        )
        query = job.start(
            stream_table(spark, str(tmp_path), "arrivals", READINGS_SCHEMA)
        )
        query.awaitTermination()
    assert job.read().count() == 10
    assert query.lastProgress.stateOperators[0].numRowsTotal == 5


def test_late_readings_update_daily_aggregates(spark, tmp_path, model, expected):
    result = run_incremental_batches(
        spark,
        tmp_path,
        lambda path: DailyAlertRates(
            spark, path, AlertConfig(model, "id"), "machine", "at"
        ),
    )
    daily = expected.assign(day=expected["at"].dt.date).groupby(
        ["machine", "day"], dropna=False, as_index=False
    )
    assert_same_rows(
        result,
        daily.agg(
            n=("id", "size"),
            alerts=("is_alert", "sum"),
            rate=("is_alert", "mean"),
            top=("anomaly_score", "max"),
        ),
    )
    assert date(2024, 11, 3) in {row["day"] for row in result.collect()}


def test_running_profile(spark, tmp_path):
    batches = [
        [(1e9 + 1, None, None), (float("nan"), np.inf, None)],
        [(1e9 + 2, 4.0, None)],
        [(1e9 + 3, None, None)],
    ]
    result = run_incremental_batches(
        spark,
        tmp_path,
        lambda path: RunningProfile(spark, path),
        batches,
        "a double, b double, c double",
    )
    assert_same_rows(
        result,
        [
            ("a", 4, 1, 0, False, 1e9 + 2, 1.0),
            ("b", 4, 2, 1, False, 4.0, None),
            ("c", 4, 4, 0, True, None, None),
        ],
    )


def test_running_axes(spark, tmp_path, model):
    result = run_incremental_batches(
        spark,
        tmp_path,
        lambda path: RunningAxes(spark, path, model.forest.features),
        shape=model.prepare,
    )
    axes, ratios = brute_force.axes_of(
        to_pandas(make_table(spark, READINGS_SCHEMA, ALL_ROWS))[["x", "y"]].fillna(0)
    )
    assert_same_rows(
        result,
        [
            (f"PC{c + 1}", name, axes[c, k], ratios[c])
            for c in (0, 1)
            for k, name in enumerate("xy")
        ],
        1e-6,
    )


def test_upsert_keeps_highest_message_id_regardless_of_arrival_order(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "COMPACT_EVERY", 2)
    history_df = make_table(
        spark, "id bigint, amount double", [(k, float(k)) for k in range(30)]
    )
    model, flagged = fit_model(
        prepare_features(history_df, key="id", carry=["amount"], reusable=True),
        key="id",
    )

    def make_job(path: str) -> ResultUpsert:
        job = ResultUpsert(spark, path, "id", "message", ["amount"])
        job.initialize(model, flagged)
        return job

    schema = "message bigint, id bigint, amount double"
    batches = [
        [(5, 1, 500.0), (2, 1, 2.0), (3, 99, 9.0), (3, 99, 9.0)],
        [(4, 1, 4.0), (6, 2, None)],
        [(1, 99, 1.0), (7, 99, 7.0), (5, 1, 500.0)],
    ]
    result = run_incremental_batches(spark, tmp_path, make_job, batches, schema)
    latest = [(5, 1, 500.0), (6, 2, None), (7, 99, 7.0)] + [
        (None, k, float(k)) for k in range(30) if k not in (1, 2)
    ]
    assert_same_rows(
        result,
        model.transform(
            make_table(spark, schema, latest), ["id", "message", "amount"]
        ).select(result.columns),
    )


def test_files_are_ingested_exactly_once(spark, tmp_path, written):
    # The malformed file is synthetic test data.
    input_files = {
        "a b+c%41.csv": "id,店舗,at\n1,渋谷,2024/1/5\nx,,2024-01-05\n".encode("cp932"),
        "b.csv": "at,ID,id\nNA,9, 2\n".encode("utf-16"),
        "torn.csv": b'id\n"3',
    }
    (input_dir := tmp_path / "in").mkdir()
    (input_dir / "notes.txt").write_text("id\n4\n")
    columns = [
        ColumnSpec("id", "integer"),
        ColumnSpec("shop", "string", "店舗"),
        ColumnSpec("at", "Y/M/D"),
    ]
    for name, content in input_files.items():
        (input_dir / name).write_bytes(content)
        if name == "b.csv":
            crash_after_next_batch(
                CsvIngest(spark, str(tmp_path / "job"), columns),
                watch_folder(spark, str(input_dir)),
            )
        job = CsvIngest(spark, str(tmp_path / "job"), columns)
        result = job.catch_up(watch_folder(spark, str(input_dir)))
    first_path = "in/a b+c%41.csv"
    assert_same_rows(
        result,
        [
            (first_path, 0, 1, "渋谷", datetime(2024, 1, 5), 0),
            (first_path, 1, None, None, None, 2),
            ("in/b.csv", 0, 2, None, None, 0),
        ],
    )
    assert collect_rows(job.set_aside()) == [
        ("in/torn.csv", "malformed", "a quoted field is never closed")
    ]
    assert not storage.exists(
        spark, written["table"]
    ), "a batch must remove its scratch tables"


def test_merged_scores_are_reflagged_but_not_rescored(spark, tmp_path, model, expected):
    store = ScoreStore(spark, str(tmp_path), model, "id")
    store.merge(make_table(spark, READINGS_SCHEMA, []))
    first_version = store.merge(make_table(spark, READINGS_SCHEMA, INPUT_BATCHES[0]))
    updated_df = make_table(spark, READINGS_SCHEMA, ALL_ROWS).selectExpr(
        "id", "if(id < 60, 1000, x) AS x", "y", "flat"
    )
    store.merge(updated_df)
    scores = expected["anomaly_score"]
    in_first_batch = expected["id"] < 60
    was_anomaly = (
        (scores > brute_force.compute_cutoff(scores[in_first_batch]))
        .astype("Int64")
        .where(in_first_batch)
    )
    expected_changes = expected[["id", "anomaly_score"]].assign(
        now=(scores > brute_force.compute_cutoff(scores)).astype(int), was=was_anomaly
    )
    assert_same_rows(store.changes_since(first_version), expected_changes)
    replay_version = store.merge(updated_df)
    assert spark.read.parquet(
        str(tmp_path / "changes" / f"written_in={replay_version}")
    ).isEmpty()


def test_category_merge_preserves_codes_and_deduplicates_messages(
    spark, tmp_path, any_size, monkeypatch
):
    monkeypatch.setattr(keyed_table, "COMPACT_EVERY", 2)
    lookup = CategoryLookup(spark, str(tmp_path), ["c"])
    lookup.create(make_table(spark, "c string", [("m",), (None,), ("m",)]))
    messages_df = make_table(
        spark, "message int, c string", [(1, "z"), (1, "z"), (2, "a"), (3, "nan")]
    )
    lookup.merge(messages_df, "message")
    lookup.merge(messages_df, "message")
    lookup.merge(
        make_table(spark, "message int, c string", [(3, "nan"), (4, "A"), (5, "z")]),
        "message",
    )
    entries = [
        ("m", 0, False, 2),
        ("nan", 1, False, 2),
        ("a", 2, True, 1),
        ("z", 3, True, 2),
        ("A", 4, True, 1),
    ]
    assert_same_rows(lookup.read(), [("c", *entry, entry[-1] / 8) for entry in entries])


def test_keyed_table_versions_and_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["k"])
    schema = "k string, v int"
    assert table.version is None
    for changes in (
        [("a", 1), (None, 1), ("b", 1)],
        [(None, 2), ("c", 2)],
        [(None, 3), ("a", None)],
    ):
        table.upsert(make_table(spark, schema, changes))
    # Simulate an interrupted write, which leaves data files without a manifest.
    make_table(spark, schema, [("b", 99)]).write.parquet(
        str(tmp_path / "changes" / "written_in=3")
    )
    assert_same_rows(table.read(), [("a", None), ("b", 1), ("c", 2), (None, 3)])
    assert len(table.compact()) == 2
    assert table.upsert(make_table(spark, schema, [("c", 4)])) == 3
    assert_same_rows(table.read(), [("a", None), ("b", 1), ("c", 4), (None, 3)])
    assert_same_rows(table.read(1), [("a", 1), ("b", 1), ("c", 2), (None, 2)])


def test_auto_compaction_bounds_directories_scanned_per_read(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "COMPACT_EVERY", 3)
    table = KeyedTable(spark, str(tmp_path), ["k"], newest_by="v")
    for batch_id in range(11):
        table.upsert(
            make_table(
                spark, "k int, v int", [(batch_id % 4, batch_id % 7)], partitions=1
            )
        )
        assert len({Path(file).parent for file in table.read().inputFiles()}) <= 3
    assert_same_rows(table.read(), [(0, 4), (1, 5), (2, 6), (3, 3)])
