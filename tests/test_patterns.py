import numpy as np
import pandas as pd
import pytest

from outskirts.functions.centres import squared_distances, init_centres
from outskirts.operators.patterns import find_patterns
from tests import brute_force
from tests.compare import make_table, to_pandas
from tests.queries.checks import assert_patterns_match_profiles

FEATURE_NAMES = ["a", "b", "c"]


def compute_patterns(spark, profiles, partitions: int = 3, **options) -> pd.DataFrame:
    shap_df = make_table(
        spark,
        "id bigint, shap_values array<double>",
        enumerate(map(list, profiles)),
        partitions,
    )
    result = to_pandas(
        find_patterns(shap_df, FEATURE_NAMES, "id", **options), "id"
    ).set_index("id")
    assert_patterns_match_profiles(
        result, pd.DataFrame(profiles, columns=FEATURE_NAMES, dtype=float)
    )
    return result


@pytest.mark.parametrize("seed", range(10))
def test_small_input_is_clustered_optimally(seed):
    rng = np.random.default_rng(seed)
    points = rng.normal(size=(8, 20))
    centres = init_centres(points, np.ones(8), 3, 64, rng)
    assert squared_distances(points, centres).min(1).sum() == pytest.approx(
        brute_force.min_within_cluster_sse(points, 3)
    )


def test_few_distinct_profiles_form_one_cluster_each(spark):
    result = compute_patterns(
        spark,
        [
            [0, 2, -2],
            [1, 0, 0],
            [0, 0, -3],
            [0, 0, -3],
            [1, 0, 0],
            [0, 0, -3],
            [0, 2, -2],
        ],
    )
    assert (
        list(result["pattern_no"]) == [2, 3, 1, 1, 3, 1, 2]
        and "".join(result["pattern_feature"]) == "baccacb"
    )


def test_identical_profiles_form_single_cluster(spark):
    assert set(compute_patterns(spark, [[0.1, -0.7, 0.3]] * 40)["pattern_no"]) == {1}


def test_rare_profiles_form_separate_clusters_in_skewed_data(spark):
    profiles = [[0, 0, 0]] * 3000 + [[k / 1000, 0, 0] for k in range(1, 5)]
    assert (
        compute_patterns(spark, profiles, sample_size=150)["pattern_no"].nunique() == 5
    )


def test_small_sample_finds_rare_distant_cluster_regardless_of_partitioning(spark):
    rng = np.random.default_rng(3)
    labels = np.repeat(range(5), [3000, 1500, 1000, 497, 3])
    centres = np.array([[0, 0, 0], [-2, 0, 0], [0, -2, 0], [0, 0, -2], [-30, -30, 0]])
    profiles = centres[labels] + rng.normal(scale=0.5, size=(len(labels), 3))
    result = compute_patterns(spark, profiles, sample_size=150)
    assert (result["distance"] ** 2).sum() <= brute_force.within_cluster_sse(
        profiles, labels
    )
    assert list(result.index[result["pattern_no"] == 5]) == [5997, 5998, 5999]
    pd.testing.assert_frame_equal(
        result, compute_patterns(spark, profiles, 7, sample_size=150), check_exact=True
    )
