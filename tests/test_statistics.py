"""Tests for quantiles, moments, prefix sums and lookup joins on both the small-table and large-table code paths."""

from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import count

from outskirts.operators import partitioning, quantiles
from outskirts.operators.moments import Moments, compute_feature_moments
from outskirts.operators.quantiles import MEDIAN, exact_quantiles, group_quantiles
from tests.compare import (
    assert_same_rows,
    make_column_table,
    get_query_plan,
    count_input_rows,
    make_table,
    to_pandas,
)

QUANTILE_LEVELS = [
    Fraction(0),
    Fraction(1, 3),
    MEDIAN,
    Fraction(19, 20),
    Fraction(999, 1000),
    Fraction(1),
]


def test_exact_quantiles_of_edge_case_distributions(spark, any_size):
    df = spark.range(0, 30_000, 1, 5).selectExpr(
        "double(xxhash64(id)) AS wide",
        "double(id) AS sorted",
        "double(id % 2) AS two_values",
        "if(id % 3 = 0, 0.5D, id / 30000) AS heavy_tie",
        "exp(id / 50) AS heavy_tail",
        "CASE id % 500 WHEN 0 THEN double(id) WHEN 1 THEN double('nan') END AS mostly_missing",
        "7D AS constant",
    )
    pdf = to_pandas(df)
    quantile_specs = [(name, level) for name in df.columns for level in QUANTILE_LEVELS]
    expected = [pdf[name].quantile(float(level)) for name, level in quantile_specs]
    assert exact_quantiles(df, quantile_specs, 30_000) == pytest.approx(
        expected, rel=1e-11
    )


def test_medians_of_few_or_no_values(spark):
    df = make_column_table(spark, "double", [1, 2, 3, 10, None, float("nan")])
    assert exact_quantiles(
        df, [("x", MEDIAN), ("NULL", MEDIAN), ("if(x = 3, x, NULL)", MEDIAN)], 6
    ) == [2.5, None, 3]


def test_missing_values_do_not_trigger_extra_scans(spark):
    df = spark.range(0, 200_000, 1, 4).selectExpr(
        "if(id % 2 = 0, double(id), NULL) AS half_null",
        "if(id % 2 = 0, double(id DIV 8), double('nan')) AS half_nan_with_repeats",
        "if(id < 4, double(id), NULL) AS rare",
        "double(NULL) AS empty",
    )

    def check_medians():
        medians = exact_quantiles(df, [(name, MEDIAN) for name in df.columns], 200_000)
        assert medians == [99_999, 12_499.5, 1.5, None]

    assert count_input_rows(spark, check_medians) == [200_000] * 2


@pytest.mark.parametrize("low, high", [(10, 20), (900, 950), (0, 499), (500, 500)])
def test_quantile_search_recovers_from_incorrect_initial_bounds(low, high):
    values = np.arange(1000.0)
    search = quantiles._QuantileSearch("x", MEDIAN, 10, low, high)
    while not search.done:
        bucketed = np.select(
            [values < search.low, values > search.high], [-np.inf, np.inf], values
        )
        search.advance(1000, *np.unique(bucketed, return_counts=True), is_sampled=False)
    assert search.result == 499.5


def test_group_quantiles(spark, as_if_huge):
    groups = {
        "big": [k % 97 / 7 for k in range(2000)],
        None: [3.0, 1.0],
        "one": [5.0],
        "exact": list(np.arange(21.0)),
    }
    df = make_table(
        spark,
        "g string, x double, n bigint",
        [(g, x, len(xs)) for g, xs in groups.items() for x in xs],
    )
    expected = [(g, len(xs), np.quantile(xs, 0.95)) for g, xs in groups.items()]
    assert_same_rows(group_quantiles(df, "g", "x", "n", Fraction(19, 20)), expected)


def test_moments_are_numerically_stable_with_large_offsets(spark, any_size):
    base = np.random.default_rng(0).integers(100, size=(500, 2)).astype(float)
    matrix = np.column_stack([base, 1e12 - base[:, 0], np.full(500, 24.1)])
    moments = compute_feature_moments(
        make_table(spark, "features array<double>", zip(matrix.tolist()), partitions=7),
        4,
    )
    assert (
        moments.n == 500
        and (moments.minimum == matrix.min(0)).all()
        and (moments.maximum == matrix.max(0)).all()
    )
    np.testing.assert_allclose(
        moments.variance[:3], base.var(0, ddof=1)[[0, 1, 0]], rtol=1e-6
    )
    assert moments.correlation[0, 1:3] == pytest.approx([np.corrcoef(base.T)[0, 1], -1])
    assert (moments.mean[3], moments.variance[3], moments.scale[3]) == (
        24.1,
        0,
        1,
    ) and np.isnan(moments.correlation[3]).all()


def test_moments_pack_unpack_round_trip():
    moments = Moments.of(np.random.default_rng(0).normal(size=(9, 3)))
    assert (Moments.unpack(moments.pack().tolist(), 3).pack() == moments.pack()).all()


@pytest.mark.parametrize("by", [[], ["g"]])
def test_prefix_sums_exclude_current_row(spark, any_size, by):
    pdf = pd.DataFrame(
        {
            "g": ["hot", "hot", None, "hot", "b", "c"] * 100,
            "k": range(600),
            "amount": range(600, 0, -1),
        }
    )
    df = make_table(
        spark, "g string, k bigint, amount bigint", pdf.itertuples(index=False)
    )
    pdf["total"] = (pdf.groupby(by, dropna=False) if by else pdf)[
        "amount"
    ].cumsum() - pdf["amount"]
    assert_same_rows(
        partitioning.with_prefix_sums(df, ["k"], {"total": "amount"}, by, n_rows=600),
        pdf,
    )


def test_skewed_join_keys_are_salted_without_losing_rows(spark, as_if_huge):
    keys = ["hot"] * 300 + [None] * 100 + [f"k{k}" for k in range(100)]
    df = make_table(spark, "k string", zip(keys), partitions=12)
    counts = df.groupBy("k").agg(count("*").alias("n_rows"))
    codes = {"hot": 1, None: 2, "k5": 3, "absent": 4}
    joined_df = partitioning.join_lookup(
        df, make_table(spark, "k string, code int", codes.items()), "k", 1, counts
    )
    assert "SortMergeJoin" in get_query_plan(joined_df)
    assert_same_rows(joined_df, [(key, codes.get(key)) for key in keys])
    assert (
        to_pandas(
            partitioning.with_salt(df, "k", counts).groupBy("k", "_salt").count()
        )["count"].max()
        <= 50
    )


def test_only_small_inputs_are_repartitioned(spark):
    assert (
        partitioning.repartition_if_small(
            spark.range(0, 100, 1, 1)
        ).rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )
    assert "Exchange" not in get_query_plan(
        partitioning.repartition_if_small(spark.range(10**12))
    )
