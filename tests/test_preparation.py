from datetime import datetime, timedelta
from decimal import Decimal

import numpy as np
import pytest

from outskirts import storage
from outskirts.errors import InputError
from outskirts.operators.categories import (
    FREQUENCY,
    LABEL,
    CategoryCounts,
    approx_cardinality,
    category_stats,
    count_categories,
    frequency_encode,
    impute_mode,
    label_encode,
)
from outskirts.operators.moments import Moments
from outskirts.operators.preparation import Preparation, prepare_features
from outskirts.operators.profile import profile_columns
from outskirts.operators.roles import assign_roles, drop_sparse_columns, encode_booleans
from outskirts.operators.selection import evaluate_features
from outskirts.settings import Settings
from outskirts.sources.tables import union_by_name
from tests import brute_force
from tests.compare import (
    assert_same_rows,
    make_column_table,
    collect_column,
    collect_rows,
    count_input_rows,
    make_table,
    to_pandas,
)

NAN = float("nan")
MESSY_SCHEMA = """id bigint, amount double, refund double, urgent boolean, ordered string, status string,
                  account string, receipt string, product string, half bigint, sparse bigint, fixed int,
                  price decimal(9, 2), seen timestamp_ntz"""


def messy_row(k: int) -> tuple:
    amount = None if k % 10 == 0 else NAN if k % 37 == 0 else float(k * 7919 % 1000)
    return (
        k,
        amount,
        amount and -2 * amount,
        None if k % 11 == 0 else k % 3 == 0,
        "junk" if k % 150 == 149 else f"{2020 + k % 5}/{k % 12 + 1}/{k * 5 % 28 + 1}",
        [None, "nan", "", "Z", "b", "ｚ", "😀"][k % 7],
        None if k % 50 == 3 else "house" if k % 5 < 2 else f"a{k}",
        f"r{k}",
        f"p{k * k % 251}",
        None if k % 2 else k * 13 % 77,
        None if k % 4 else k,
        7,
        Decimal(k * 31 % 500) / 4,
        datetime(2024, 3, 9) + timedelta(hours=k * 17 % 97),
    )


@pytest.fixture(scope="module")
def messy(spark):
    return make_table(spark, MESSY_SCHEMA, map(messy_row, range(600)), partitions=5)


def test_preparation_matches_reference_implementation(messy, any_size):
    expected = brute_force.Preparation(to_pandas(messy, "id").drop(columns="id"))
    prepared = prepare_features(messy, key="id")
    assert (prepared.names, prepared.preparation.excluded) == (
        expected.names,
        expected.excluded,
    )
    assert {"account", "half"} <= set(prepared.names) and (
        "receipt",
        "low_variance",
    ) in expected.excluded
    assert (
        collect_column(prepared.rows, "features")
        == expected.features.to_numpy().tolist()
    )


def test_saved_preparation_handles_schema_drift(spark, messy, any_size, tmp_path):
    prepare_features(messy, key="id", reusable=True).preparation.save(
        spark, str(tmp_path)
    )
    new_df = make_table(spark, MESSY_SCHEMA, map(messy_row, range(590, 700))).drop(
        "urgent", "status", "seen"
    )
    new_df = new_df.selectExpr(
        "1 AS extra",
        "if(id % 3 = 0, product, 'unseen') AS product",
        "* EXCEPT (product)",
    )
    expected = brute_force.Preparation(
        to_pandas(messy, "id").drop(columns="id")
    ).transform(to_pandas(new_df, "id").assign(seen=np.datetime64("NaT", "s")))
    prepared = Preparation.load(spark, str(tmp_path)).transform(new_df, ["id"])
    assert collect_column(prepared.rows, "features") == expected.to_numpy().tolist()


def test_saving_preparation_in_place_preserves_category_codes(spark, tmp_path):
    df = make_column_table(spark, "string", "abab")
    prepare_features(df, key="id", reusable=True).preparation.save(spark, str(tmp_path))
    Preparation.load(spark, str(tmp_path)).save(spark, str(tmp_path))
    prepared = Preparation.load(spark, str(tmp_path)).transform(df, ["id"])
    assert collect_column(prepared.rows, "features") == [[0], [1], [0], [1]]


def test_singleton_categories_are_scanned_only_when_saving_codebook(spark, tmp_path):
    columns = [
        "string(id) AS receipt",
        "if(id % 4 = 0, 'house', string(id)) AS account",
        "string(id % 3) AS status",
    ]
    df = storage.materialize(spark.range(0, 2000, 1, 4).selectExpr(*columns))

    def fit_and_save():
        codebook = assign_roles(df).categories.codebook(
            {"account": FREQUENCY, "status": LABEL}
        )
        codebook.attach(
            df, {name: name for name in codebook.columns}, fitted_rows=True
        )[0].collect()
        codebook.save(str(tmp_path))

    # Expect three full scans (profile, count, encode), 1,500 singleton accounts read on save, and four repeated values.
    assert 0 < sum(count_input_rows(spark, fit_and_save)) - 3 * 2000 - 1500 < 20


@pytest.mark.parametrize("width", [1, storage.MAX_OPEN_FOLDERS])
@pytest.mark.parametrize(
    "values",
    [
        [],
        [None],
        [None, None],
        [None, "nan"],
        ["nan"],
        ["a", "b"],
        ["a", "a", "", "😀", "ｚ", "ｚ", "ｚ", None],
    ],
)
def test_category_stats_with_singletons_match_full_scan(spark, values, width):
    df = make_column_table(spark, "string", values).selectExpr(
        *(f"x AS x{k}" for k in range(width))
    )
    counts = CategoryCounts.of(
        df, df.columns, {profile.name: profile for profile in profile_columns(df)}
    )
    assert counts.stats == category_stats(count_categories(df, df.columns), df.columns)


def test_partitioned_materialize_preserves_rows_and_session_config(spark):
    df = make_table(
        spark,
        "a int, b boolean, c string",
        [(1, True, "x"), (1, True, "x"), (None, None, "")],
    )
    config = spark.conf.getAll
    materialized_df = storage.materialize(df, partition_by=["a", "b"])
    assert (materialized_df.dtypes, spark.conf.getAll) == (df.dtypes, config)
    assert_same_rows(materialized_df, df)
    assert count_input_rows(spark, materialized_df.where("a IS NULL").collect) == [1]


def test_transform_rejects_preparation_with_missing_medians(spark):
    df = make_column_table(spark, "int", [1, 5, 9])
    with pytest.raises(ValueError, match="reusable"):
        prepare_features(df, key="id").preparation.transform(df)


def test_supports_arbitrary_column_names(spark):
    names = [
        "id",
        "a.b",
        "A.b",
        "x `y`",
        "features",
        "_c0",
        "it's ${x}",
        "d_month",
        "d",
    ]
    rng = np.random.default_rng(0)
    rows = [
        (
            k,
            *rng.normal(size=4).tolist(),
            f"v{k % 3}",
            f"w{k % 7}",
            k % 5,
            f"2024-{k % 11 + 1}-01",
        )
        for k in range(60)
    ]
    df = make_table(
        spark,
        "a int, b double, c double, d double, e double, f string, g string, h int, i string",
        rows,
    ).toDF(*names)
    prepared = prepare_features(df, key="id")
    assert prepared.names == [*names[1:-1], "d_month.1", "d_dayofweek"]
    assert {row["feature"] for row in prepared.long().collect()} == set(prepared.names)


def test_infers_column_roles(spark):
    schema = "a boolean, b double, c int, d string, e string, f string, g date, h double, i array<int>"
    rows = [
        (True, 0.0, 2, "Y", "p", "2024-01-01", datetime(2024, 1, 1).date(), 1.0, [1]),
        (None, 1.0, 0, "N", "q", "2024-01-02", datetime(2024, 1, 2).date(), NAN, [2]),
        (False, NAN, 1, "Y", "r", "2024-01-02", None, None, [3]),
        (None, None, 1, None, None, None, None, None, None),
    ]
    roles = list(assign_roles(make_table(spark, schema, rows)).roles.values())
    assert roles == [
        "boolean",
        "boolean",
        "numeric",
        "label",
        "frequency",
        "label",
        "date",
        "sparse",
        "unsupported",
    ]


@pytest.mark.parametrize(
    "values, message",
    [
        ([], "two rows"),
        ([1.0], "two rows"),
        ([7.0, 7.0, None], "no usable feature"),
        ([None, None], "sparse"),
        ([1.0, -np.inf], "column x"),
    ],
)
def test_invalid_input_is_rejected(spark, values, message):
    with pytest.raises(InputError, match=message):
        prepare_features(make_column_table(spark, "double", values), key="id")


def test_infinite_value_in_sparse_column_is_ignored(spark):
    df = make_table(
        spark, "x double, y double", [(1.0, np.inf), (2.0, None), (3.0, None)]
    )
    assert prepare_features(df).names == ["x"]


def test_exactly_half_missing_column_is_not_dropped(spark):
    df = make_table(
        spark,
        "half double, most double",
        [(1.0, 1.0), (2.0, NAN), (None, None), (NAN, None)],
    )
    assert drop_sparse_columns(df)[0].columns == ["half"]


def test_z_scores_use_population_stddev(spark):
    long_df = prepare_features(
        make_column_table(spark, "int", [1, 2, 3]), Settings(variance_limit=1.0), "id"
    ).long()
    assert collect_column(long_df, "z") == pytest.approx(
        [-1.224745, 0, 1.224745], abs=1e-6
    )


def test_feature_correlated_with_dropped_feature_is_also_dropped():
    moments = Moments.of(
        np.array([[-5, -3, 3, 5], [-4, -4, 4, 4], [-3, -5, 5, 3]], float).T
    )
    results = evaluate_features("abc", moments, 0.01, 0.95)
    assert [(r.reason, r.partner) for r in results] == [
        (None, None),
        ("correlated", "a"),
        ("correlated", "b"),
    ]
    assert results[2].max_correlation == pytest.approx(0.970143, abs=1e-6)


def test_label_encode_assigns_ranks_in_code_point_order(spark, any_size):
    df = make_column_table(
        spark, "string", ["b", "Z", None, "z", "b", "nan", "", "😀", "ｚ"]
    )
    assert collect_column(label_encode(df, ["x"])) == [2, 1, 3, 4, 2, 3, 0, 6, 5]


@pytest.mark.parametrize(
    "values, shares",
    [
        (["a", "a", "nan", "", None], [0.5, 0.5, 0.25, 0.25, 0]),
        ([None, None], [0, 0]),
        ([], []),
    ],
)
def test_frequency_encode_normalizes_by_non_null_count(spark, any_size, values, shares):
    assert (
        collect_column(
            frequency_encode(make_column_table(spark, "string", values), ["x"])
        )
        == shares
    )


@pytest.mark.parametrize(
    "values, fill",
    [(["b", "a", "b", "a"], "a"), ([None], "UNKNOWN"), (["nan", "", "", None], "")],
)
def test_impute_mode_fills_nulls(spark, values, fill):
    imputed = collect_column(
        impute_mode(make_column_table(spark, "string", [*values, None]), ["x"])
    )
    assert imputed == [fill if value is None else value for value in [*values, None]]


def test_encode_booleans_preserves_missing_values(spark):
    df = make_table(
        spark,
        "id int, a boolean, b double, c int, d string",
        [(1, True, NAN, 2, "Y"), (2, None, 0.0, 1, "N")],
    )
    assert_same_rows(
        encode_booleans(df, "id"),
        [(1, "a", 1), (1, "b", None), (2, "a", None), (2, "b", 0)],
    )
    assert collect_rows(encode_booleans(df.select("id", "d"), "id")) == []


def test_approx_cardinality_counts_empty_strings_but_not_nulls(spark):
    df = make_table(
        spark,
        "a string, b string, c string",
        [("", None, "p"), ("x", None, "q"), (None, None, "r"), ("x", None, "R")],
    )
    assert_same_rows(
        approx_cardinality(df),
        [("a", 4, 2, "unsure"), ("b", 4, 0, "label"), ("c", 4, 4, "frequency")],
    )


def test_union_by_name_is_case_sensitive(spark):
    left_df = make_table(spark, "a int, b string", [(1, "x")] * 2)
    right_df = make_table(spark, "b string, A int", [("y", 2)])
    union_df = union_by_name(left_df, right_df)
    assert union_df.columns == ["a", "b", "A"]
    assert_same_rows(union_df, [(1, "x", None), (1, "x", None), (None, "y", 2)])
