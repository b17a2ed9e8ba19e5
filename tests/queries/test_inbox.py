import io
from itertools import product
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from outskirts.operators.forest import Forest
from outskirts.plans import job
from outskirts.queries import inbox, incremental
from tests import brute_force
from tests.compare import assert_same_rows, collect_rows, to_pandas
from tests.queries.checks import (
    assert_flags_match_scores,
    assert_top_features,
    assert_scores_near_reference,
    assert_run_consistent,
    read_part_files,
)

TYPES = ("integer", "float", "boolean", "string")
# Marker words (receipt, box, quantity, etc.) that identify the code page of each overseas file.
OVERSEAS_WORDS = {
    "cp1252": ("reçu", "quantité", "déjà", "arrivé"),
    "cp1251": ("напечатан", "коробка", "количество"),
    "cp949": ("영수증", "상자가", "수량을"),
    "gbk": ("收据需要", "箱子送到", "数量在"),
}


def overseas_code_page(content: bytes) -> str:
    (codec,) = (
        codec
        for codec, words in OVERSEAS_WORDS.items()
        if any(w.encode(codec) in content for w in words)
    )
    return codec


class ReferenceInbox:
    """Single-machine reference implementation of inbox ingestion."""

    def __init__(self, archive: pd.DataFrame):
        self.contents = dict(zip(archive["file_path"], archive["file_bytes"]))
        csv_paths = sorted(
            p
            for p in self.contents
            if p.startswith("in/") and p.count("/") == 1 and p.endswith(".csv")
        )
        self.files = {
            path: brute_force.read_csv_file(self.contents[path]) for path in csv_paths
        }
        self.sound = {
            path: file for path, file in self.files.items() if file.status == "ok"
        }
        self.records = [
            (path, k, record)
            for path, file in self.sound.items()
            for k, record in enumerate(file.records)
        ]
        names = dict.fromkeys(
            name for file in self.sound.values() for name in file.header
        )
        self.cells = {
            name: [record.get(name) for _, _, record in self.records] for name in names
        }
        self.types = {
            name: brute_force.infer_type([c for c in cells if c is not None])
            for name, cells in self.cells.items()
        }
        self.values = {
            name: [brute_force.cast_cell(c, self.types[name]) for c in self.cells[name]]
            for name in names
        }
        self.preparation = brute_force.Preparation(pd.DataFrame(self.values))


@pytest.fixture(scope="module")
def expected(table):
    return ReferenceInbox(table("inbox_files"))


def test_detect_encodings(spark, data_dir, expected):
    rows = [
        (
            path,
            brute_force.detect_encoding(expected.contents[path]),
            len(expected.contents[path]),
        )
        for path in expected.files
    ]
    assert_same_rows(inbox.detect_encodings(spark, data_dir), rows)


def test_detect_encodings_any_identifies_each_file_encoding(spark, data_dir, expected):
    detected = to_pandas(inbox.detect_encodings_any(spark, data_dir)).set_index(
        "file_path"
    )
    assert sorted(detected.index) == sorted(expected.contents)
    assert detected["confidence"].between(0, 1).all()
    for path, content in expected.contents.items():
        if path in expected.files:
            assert detected.loc[path, "encoding"] == brute_force.detect_encoding(
                content
            ), path
        elif "overseas" in path:
            assert detected.loc[path, "encoding"] == overseas_code_page(content), path
            assert detected.loc[path, "confidence"] > 0.8, path


def test_overseas_anomalies_preserves_text_end_to_end(
    spark, data_dir, expected, written, tmp_path
):
    files = sorted(
        (path, content)
        for path, content in expected.contents.items()
        if "overseas" in path
    )
    tables = [
        pd.read_csv(io.BytesIO(content), encoding=overseas_code_page(content))
        for _, content in files
    ]
    records = pd.concat(tables, ignore_index=True)
    result = to_pandas(
        inbox.overseas_anomalies(spark, data_dir, str(tmp_path)), "row_index"
    )
    keys = [
        (path, record_no)
        for (path, _), rows in zip(files, tables)
        for record_no in rows.index
    ]
    assert collect_rows(result[["row_index", "file_path", "record_no"]]) == [
        (k, *key) for k, key in enumerate(keys)
    ]
    assert collect_rows(result[["note"]]) == collect_rows(records[["note"]])

    preparation = brute_force.Preparation(records)
    reports_dir = tmp_path / "reports"
    assert_scores_near_reference(
        result["anomaly_score"], preparation.features, within=0.04
    )
    assert_run_consistent(spark, result, preparation, written["run"], reports_dir)
    assert collect_rows(
        read_part_files(reports_dir / job.RESULT).sort_values("row_index")[
            records.columns
        ]
    ) == collect_rows(records)
    assert_same_rows(
        read_part_files(reports_dir / job.FILE_ENCODINGS),
        [(p, overseas_code_page(c)) for p, c in files],
    )


def test_csv_file_check(spark, data_dir, expected, written):
    files = {
        path: expected.files.get(path, brute_force.CsvFile("ignored"))
        for path in expected.contents
    }
    rows = [
        (p, f.status, *((len(f.header), len(f.records)) if f.header else (None, None)))
        for p, f in files.items()
    ]
    assert_same_rows(inbox.csv_file_check(spark, data_dir), rows)
    rejected_df = spark.read.csv(written[job.SET_ASIDE], header=True).toDF(
        "file_path", "status", "reason"
    )
    assert_same_rows(
        rejected_df.where("reason != ''").drop("reason"),
        [row[:2] for row in rows if row[1] not in ("ok", "ignored")],
    )


def assert_lists_unreadable_files(spark, path: str, expected: ReferenceInbox) -> None:
    rejected_df = (
        spark.read.csv(path, header=True)
        .toDF("file_path", "status", "reason")
        .where("reason != ''")
    )
    assert_same_rows(
        rejected_df.drop("reason"),
        [(p, f.status) for p, f in expected.files.items() if f.status != "ok"],
    )


def test_csv_scan(spark, data_dir, expected, written):
    rows = [
        (path, k, name, cell)
        for path, k, record in expected.records
        for name, cell in record.items()
    ]
    assert_same_rows(inbox.csv_scan(spark, data_dir), rows)
    assert_lists_unreadable_files(spark, written[job.SET_ASIDE], expected)


def test_row_index(spark, data_dir, expected):
    assert_same_rows(
        inbox.row_index(spark, data_dir),
        [(i, path, k) for i, (path, k, _) in enumerate(expected.records)],
    )


def test_infer_types(spark, data_dir, expected):
    rows = [
        (n, k, t, sum(c is not None for c in expected.cells[n]))
        for k, (n, t) in enumerate(expected.types.items())
    ]
    assert_same_rows(inbox.infer_types(spark, data_dir), rows)


def test_header_layouts(spark, data_dir, expected):
    rows = []
    for header in {tuple(file.header) for file in expected.sound.values()}:
        files = {
            path: file
            for path, file in expected.sound.items()
            if tuple(file.header) == header
        }
        missing = [name for name in expected.types if name not in header]
        rows.append(
            (
                min(files),
                list(header),
                missing,
                len(files),
                sum(len(file.records) for file in files.values()),
            )
        )
    assert_same_rows(inbox.header_layouts(spark, data_dir), rows)


def test_type_conflicts(spark, data_dir, expected):
    rows = []
    for name, cell_type in product(expected.types, ("float", "boolean")):
        cells = [
            (path, k, record[name])
            for path, k, record in expected.records
            if name in record
        ]
        cast_failures = [
            cell for cell in cells if brute_force.cast_cell(cell[-1], cell_type) is None
        ]
        if len(cast_failures) <= len(cells) / 10:
            rows += [(name, cell_type, *cell) for cell in cast_failures]
    assert_same_rows(inbox.type_conflicts(spark, data_dir), rows)


def test_csv_load_table(spark, data_dir, expected, written):
    rows = [
        (
            index,
            name,
            *(
                value if cell_type == expected.types[name] else None
                for cell_type in TYPES
            ),
        )
        for name, values in expected.values.items()
        for index, value in enumerate(values)
        if value is not None
    ]
    assert_same_rows(inbox.csv_load_table(spark, data_dir), rows, tolerance=0)
    assert_lists_unreadable_files(
        spark, f"{written['loaded']}/{job.SET_ASIDE}", expected
    )


def test_folder_feature_matrix(spark, data_dir, expected):
    z_scores = expected.preparation.standardized(expected.preparation.features)
    rows = [
        (index, name, k, value)
        for k, name in enumerate(z_scores)
        for index, value in enumerate(z_scores[name])
    ]
    assert_same_rows(inbox.folder_feature_matrix(spark, data_dir), rows)


def test_excluded_columns(spark, data_dir, expected, written):
    excluded = expected.preparation.excluded
    assert_same_rows(
        inbox.excluded_columns(spark, data_dir),
        [(k, *entry) for k, entry in enumerate(excluded)],
    )
    assert collect_rows(spark.read.text(written[job.EXCLUDED_COLUMNS])) == [
        (name,) for name, _ in excluded
    ]


def test_detect_anomalies_is_consistent_with_summary_and_rerun(
    spark, data_dir, expected, written
):
    result = to_pandas(inbox.detect_anomalies(spark, data_dir), "row_index")
    preparation = expected.preparation
    n_rows = len(expected.records)
    assert list(result["row_index"]) == list(range(n_rows))
    assert list(result["file_path"]) == [path for path, _, _ in expected.records]
    np.testing.assert_allclose(
        result[["pc1", "pc2"]], preparation.coordinates(preparation.features), atol=1e-7
    )
    assert_scores_near_reference(result["anomaly_score"], preparation.features)
    assert_flags_match_scores(result)

    saved_forest = Forest.load(spark, str(Path(written["run"], "model", "forest")))
    forest = brute_force.Forest.from_nodes(to_pandas(saved_forest.to_nodes(spark)))
    shap = forest.shapley(preparation.features[result["is_anomaly"] == 1])
    np.testing.assert_allclose(
        result["anomaly_score"], forest.scores(preparation.features), atol=1e-12
    )
    assert_top_features(result, shap)
    shap_report = job.read_report(spark, written["reports"], job.SHAP_SUMMARY)
    assert shap_report.columns == ["row_index", *preparation.names]
    assert_same_rows(shap_report, shap.reset_index())
    predictions = collect_rows(result[list(job.RESULT_COLUMNS)])
    full_rows = [
        (index, *row, *predictions[index])
        for index, row in enumerate(zip(*expected.values.values()))
    ]
    assert_same_rows(
        job.read_report(spark, written["reports"], job.RESULT), full_rows, tolerance=0
    )

    file_summaries = []
    for path, records in result.groupby("file_path"):
        flags = records["is_anomaly"]
        top_record_no = int(records["anomaly_score"].argmax())
        score, top_feature = records.iloc[top_record_no][
            ["anomaly_score", "top_feature"]
        ]
        file_summaries.append(
            (
                path,
                len(records),
                int(flags.sum()),
                flags.mean(),
                score,
                top_record_no,
                top_feature,
            )
        )
    assert_same_rows(inbox.anomalies_by_file(spark, data_dir), file_summaries)

    n_excluded = len(preparation.excluded)
    pca_warning = bool(brute_force.axes_of(preparation.features)[1].sum() < 0.5)
    file_counts = len(expected.sound), len(expected.files) - len(expected.sound)
    sizes = n_rows, len(expected.types), len(preparation.names), n_excluded
    assert collect_rows(inbox.run_summary(spark, data_dir)) == [
        (*file_counts, *sizes, len(shap), len(shap), pca_warning)
    ]
    assert collect_rows(inbox.detect_anomalies_rerun(spark, data_dir)) == [
        (n_rows, n_rows, 2, n_excluded, len(shap), len(shap))
    ]


def test_stream_csv_ingest(spark, data_dir, expected):
    rows = []
    for path, record_no, record in expected.records:
        cells = [
            record.get(column.header or column.name)
            for column in incremental.ORDER_COLUMNS
        ]
        values = [
            brute_force.cast_cell(cell, column.type)
            for cell, column in zip(cells, incremental.ORDER_COLUMNS)
        ]
        rows.append((path, record_no, *values, values.count(None) - cells.count(None)))
    assert_same_rows(incremental.stream_csv_ingest(spark, data_dir), rows, tolerance=0)
