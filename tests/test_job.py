"""End-to-end job tests: reports, input validation, failure recovery and reruns."""

import numpy as np
import pandas as pd
import pytest
from pyspark import TaskContext

from outskirts import storage
from outskirts.__main__ import main
from outskirts.errors import InputError, UnfinishedRunError
from outskirts.operators import partitioning
from outskirts.operators.forest import Forest
from outskirts.operators.preparation import prepare_features
from outskirts.plans import job
from outskirts.plans.job import AnomalyJob, detect_anomalies, read_report
from outskirts.plans.model import AnomalyModel, fit_model
from outskirts.session import session_config
from outskirts.settings import Settings
from outskirts.sources import reports
from tests.compare import assert_same_rows, collect_rows, make_table

SMALL_FOREST_SETTINGS = Settings(n_trees=20)


@pytest.fixture(scope="module")
def orders(spark):
    rng = np.random.default_rng(0)
    rows = [
        (
            3 * k,
            rng.normal(),
            None if k % 9 == 0 else rng.normal(),
            "abc"[k % 3],
            7,
            {"k": k},
        )
        for k in range(101)
    ]
    return make_table(
        spark,
        "id bigint, x double, y double, kind string, fixed int, tags map<string, int>",
        rows,
    )


def get_modification_times(directory) -> dict:
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*")}


def fail_if_called(monkeypatch, target, *names: str) -> None:
    for name in names:
        monkeypatch.setattr(
            target, name, lambda *_, name=name, **__: pytest.fail(f"{name} was called")
        )


def test_reports_have_expected_schemas_and_saved_model_reproduces_results(
    spark, orders, tmp_path
):
    run = detect_anomalies(
        spark, orders, str(tmp_path), SMALL_FOREST_SETTINGS, key="id", contamination=0.1
    )
    outputs = {name: read_report(spark, str(tmp_path), name) for name in job.REPORTS}
    assert outputs["result"].columns == [
        *orders.columns,
        "anomaly_score",
        "is_anomaly",
        "top_feature",
        "top_shap_value",
    ]
    assert outputs["pca_2d"].columns == [
        "PC1",
        "PC2",
        *orders.columns,
        "anomaly_score",
        "is_anomaly",
        "top_feature",
    ]
    assert outputs["shap_summary"].columns == ["id", "x", "y", "kind"]
    assert_same_rows(
        outputs["shap_summary"].select("id"),
        outputs["result"].where("is_anomaly = 1").select("id"),
    )
    assert collect_rows(outputs["result"].where("id = 3").select("tags")) == [
        ('{"k":1}',)
    ]
    assert collect_rows(outputs["excluded_columns"]) == [("fixed",)]
    assert collect_rows(outputs["run_summary"]) == [
        (None, None, 101, 6, 3, 1, 10, 10, False)
    ]
    results = run.results(["id"])
    assert_same_rows(
        AnomalyModel.load(spark, run.model_dir)
        .transform(orders, ["id"])
        .select(results.columns),
        results,
        tolerance=0,
    )


def test_interrupted_job_resumes_without_refitting_or_rescoring(
    spark, orders, tmp_path, monkeypatch
):
    work_dir = str(tmp_path / "work")
    output_dir = str(tmp_path / "out")
    expected_df = (
        AnomalyJob(orders, SMALL_FOREST_SETTINGS, "id")
        .results(["id"])
        .drop("pc1", "pc2")
    )
    AnomalyJob(orders, SMALL_FOREST_SETTINGS, "id", work_dir=work_dir).flag()

    fail_if_called(monkeypatch, job, "prepare_features", "fit_forest", "flag_anomalies")
    fail_if_called(monkeypatch, Forest, "path_length")
    AnomalyJob(
        orders.repartition(5), SMALL_FOREST_SETTINGS, "id", work_dir=work_dir
    ).write_reports(output_dir)
    assert_same_rows(
        read_report(spark, output_dir, "result").select(expected_df.columns),
        expected_df,
        tolerance=0,
    )

    mtimes_before = get_modification_times(tmp_path)
    AnomalyJob(orders, SMALL_FOREST_SETTINGS, "id", work_dir=work_dir).write_reports(
        output_dir
    )
    assert get_modification_times(tmp_path) == mtimes_before


def test_fitted_forest_is_reused_after_scoring_failure(
    spark, orders, tmp_path, monkeypatch
):
    def raise_connection_error(*_):
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Forest, "score", raise_connection_error)
        AnomalyJob(orders, SMALL_FOREST_SETTINGS, "id", work_dir=str(tmp_path)).flag()
    expected_df = AnomalyJob(orders, SMALL_FOREST_SETTINGS, "id").results(["id"])
    fail_if_called(monkeypatch, job, "prepare_features", "fit_forest")
    assert_same_rows(
        AnomalyJob(orders, SMALL_FOREST_SETTINGS, "id", work_dir=str(tmp_path)).results(
            ["id"]
        ),
        expected_df,
    )


def test_task_retries_do_not_change_results(orders, as_if_huge):
    def fail_once_after_last_batch(batches):
        yield from batches
        task = TaskContext.get()
        if task.partitionId() == 1 and task.attemptNumber() == 0:
            raise ConnectionError

    keyless_df = orders.drop("tags").union(orders.drop("tags").where("id < 30"))
    flaky_df = keyless_df.mapInArrow(fail_once_after_last_batch, keyless_df.schema)
    assert_same_rows(
        *(
            AnomalyJob(df, SMALL_FOREST_SETTINGS).results(["id"])
            for df in (flaky_df, keyless_df)
        )
    )


def test_work_dir_is_unique_per_input_and_settings(spark, orders, tmp_path):
    swapped_dfs = [
        make_table(spark, "id int, a int, b int", [row])
        for row in ((1, None, 5), (1, 5, None))
    ]
    inputs = [
        orders,
        orders.where("id > 0"),
        orders.union(orders),
        orders.replace("a", "A"),
        *swapped_dfs,
    ]
    jobs = [
        AnomalyJob(df, SMALL_FOREST_SETTINGS, "id", work_dir=str(tmp_path))
        for df in inputs
    ]
    jobs.append(AnomalyJob(orders, Settings(n_trees=21), "id", work_dir=str(tmp_path)))
    jobs.append(
        AnomalyJob(
            orders, SMALL_FOREST_SETTINGS, "id", columns=["x"], work_dir=str(tmp_path)
        )
    )
    assert len({run.work_dir for run in jobs}) == len(jobs)


def test_partially_written_reports_cannot_be_read(spark, orders, tmp_path, monkeypatch):
    def raise_connection_error(*_):
        raise ConnectionError

    AnomalyJob(orders, SMALL_FOREST_SETTINGS, "id").write_reports(str(tmp_path))
    rerun = AnomalyJob(orders.where("id < 150"), SMALL_FOREST_SETTINGS, "id")
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(reports, "write_lines", raise_connection_error)
        rerun.write_reports(str(tmp_path))
    with pytest.raises(UnfinishedRunError):
        read_report(spark, str(tmp_path), "result")
    rerun.write_reports(str(tmp_path))
    assert read_report(spark, str(tmp_path), "result").count() == 50


def test_reports_keep_schema_without_anomalies_and_suffix_duplicate_columns(
    spark, tmp_path
):
    df = make_table(spark, "anomaly_score double, row_index int", [(1.0, 5), (2.0, 5)])
    detect_anomalies(spark, df, str(tmp_path), SMALL_FOREST_SETTINGS)
    result = read_report(spark, str(tmp_path), "result")
    assert result.columns == [
        "row_index.1",
        "anomaly_score.1",
        "row_index",
        *job.RESULT_COLUMNS,
    ]
    assert sorted(row[1:] for row in collect_rows(result)) == [
        (1.0, 5, 0.5, 0, None, None),
        (2.0, 5, 0.5, 0, None, None),
    ]
    assert collect_rows(read_report(spark, str(tmp_path), "shap_summary")) == []


def test_input_dir_requires_two_rows_and_is_never_overwritten(spark, tmp_path):
    (tmp_path / "result").mkdir()
    (tmp_path / "result" / "a.csv").write_text("x\n1\n")
    with pytest.raises(ValueError, match="would replace the input"):
        detect_anomalies(spark, str(tmp_path / "result"), str(tmp_path))
    with pytest.raises(InputError, match="two rows"):
        detect_anomalies(spark, str(tmp_path / "result"), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_cli_writes_reports_in_input_order(spark, tmp_path):
    (tmp_path / "in").mkdir()
    for name, ids in (("a.csv", range(60)), ("b.csv", range(60, 100))):
        (tmp_path / "in" / name).write_text(
            "id,x\n" + "".join(f"{k},{k * k % 17}\n" for k in ids)
        )
    assert (
        main(
            [
                str(tmp_path / "in"),
                str(tmp_path / "out"),
                "--n-trees",
                "20",
                "--explain-all",
                "--ordered",
            ]
        )
        == 0
    )
    result = pd.concat(
        map(pd.read_csv, sorted((tmp_path / "out" / "result").glob("*.csv")))
    )
    assert (
        list(result["id"]) == list(range(100))
        and result["top_feature"].isin(["id", "x"]).all()
    )
    assert main([str(tmp_path / "absent"), str(tmp_path / "out")]) == 1


@pytest.mark.parametrize(
    "file_sizes, spread_bytes",
    [([400], 2**30), ([400], 100), ([30, 200, 0, 170], 2**30)],
)
def test_keyless_rows_are_indexed_in_file_order(
    spark, tmp_path, monkeypatch, file_sizes, spread_bytes
):
    monkeypatch.setattr(partitioning, "_SPREAD_BYTES", spread_bytes)
    pdf = pd.DataFrame(
        {"x": np.random.default_rng(1).permutation(400), "kind": ["a", "b"] * 200}
    )
    (tmp_path / "in").mkdir()
    for file_index, (size, end) in enumerate(zip(file_sizes, np.cumsum(file_sizes))):
        pdf[end - size : end].to_parquet(
            tmp_path / "in" / f"{file_index}.parquet", index=False, row_group_size=50
        )
    with session_config(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        df = spark.read.parquet(str(tmp_path / "in")).where("x >= 10")
        AnomalyJob(df, SMALL_FOREST_SETTINGS).write_reports(
            str(tmp_path / "out"), [job.RESULT], ordered=True
        )
    result = pd.concat(
        map(pd.read_csv, sorted((tmp_path / "out" / "result").glob("*.csv")))
    )
    assert list(result["row_index"]) == list(range(390)) and list(result["x"]) == list(
        pdf["x"][pdf["x"] >= 10]
    )


def test_paths_sort_by_code_point_and_date_inference_uses_first_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(partitioning, "TASK_ROWS", 1000)
    names = ["a b", "a!b", "a+b", "az", "a|"]
    (tmp_path / "in").mkdir()
    for file_index, name in enumerate(names):
        days = [
            f"2024-03-{1 + k % 28:02d}" if file_index == 0 else "soon"
            for k in range(1000)
        ]
        pd.DataFrame({"file": file_index, "day": days}).to_parquet(
            tmp_path / "in" / f"{name}.parquet", index=False
        )
    run = AnomalyJob(
        spark.read.parquet(str(tmp_path / "in")), Settings(n_trees=20, date_sample=1)
    )
    assert_same_rows(
        run.results().select("row_index", "file"), [(k, k // 1000) for k in range(5000)]
    )
    assert "day_dayofweek" in run.model.forest.features


def test_ordered_report_limits_part_files_to_preserve_filename_order(
    orders, tmp_path, monkeypatch, as_if_huge
):
    monkeypatch.setattr(reports, "MAX_ORDERED_PARTS", 2)
    reports.write_csv(reports.sort_across_files(orders, "id"), str(tmp_path))
    part_files = sorted(tmp_path.glob("*.csv"))
    assert len(part_files) == 2 and list(
        pd.concat(map(pd.read_csv, part_files))["id"]
    ) == list(range(0, 301, 3))


def test_keyless_input_resumes_only_with_same_row_order(spark, tmp_path):
    inputs = spark.range(0, 9, 1, 2), spark.range(0, 9, 1, 3), spark.range(8, -1, -1, 2)
    original_dir, repartitioned_dir, reversed_dir = (
        AnomalyJob(df, work_dir=str(tmp_path)).work_dir for df in inputs
    )
    assert original_dir == repartitioned_dir != reversed_dir


def test_ordered_report_requires_ordered_input(orders, as_if_huge):
    with pytest.raises(InputError, match="no order"):
        AnomalyJob(orders, SMALL_FOREST_SETTINGS).report(job.RESULT, ordered=True)
    report = AnomalyJob(
        orders.orderBy("id", ascending=False), SMALL_FOREST_SETTINGS
    ).report(job.RESULT, ordered=True)
    assert collect_rows(report.select("row_index", "id")) == list(
        enumerate(range(300, -1, -3))
    )


def test_fails_fast_when_first_column_name_needs_quoting(orders, tmp_path, monkeypatch):
    fail_if_called(monkeypatch, job, "prepare_features")
    with pytest.raises(InputError, match="needs quotes"):
        AnomalyJob(orders.selectExpr("x AS `x, net`", "id"), key="id").write_reports(
            str(tmp_path)
        )


def test_default_work_dir_excludes_model_and_is_deleted_on_exit(spark, orders):
    run = AnomalyJob(orders, SMALL_FOREST_SETTINGS, "id")
    run.flag()
    file_system, work_dir = storage._resolve_hadoop_path(spark, run.work_dir)
    assert storage.children(spark, run.work_dir) == [
        "scores"
    ] and file_system.cancelDeleteOnExit(work_dir)
    file_system.deleteOnExit(work_dir)


def test_unknown_column_error_includes_column_name(orders):
    with pytest.raises(InputError, match="no column ID"):
        AnomalyJob(orders, key="ID")


def test_passthrough_columns_cannot_shadow_result_columns(orders):
    with pytest.raises(ValueError, match="Cutoff"):
        fit_model(
            prepare_features(
                orders.withColumnRenamed("x", "Cutoff"), columns=["y"], carry=["Cutoff"]
            )
        )


@pytest.mark.parametrize(
    "setting",
    [
        {"contamination": 0},
        {"contamination": 0.51},
        {"feature_share": 0},
        {"feature_share": 1.1},
        {"n_trees": 0},
        {"n_trees": 200_000},
        {"seed": -1},
    ],
)
def test_settings_out_of_range_are_rejected(spark, orders, tmp_path, setting):
    with pytest.raises(ValueError, match=next(iter(setting))):
        detect_anomalies(spark, orders, str(tmp_path), **setting)
