import pytest

from outskirts.functions.columns import create_small_dataframe
from outskirts.operators.forest import NODE_SCHEMA, SCORE, Forest
from outskirts.operators.repairs import suggest_repairs
from tests.compare import get_query_plan, collect_rows

# A value above 1 isolates a row at depth 1 for feature a, depth 2 for b, and depth 3 for c.
NODES = [
    (0, 1, 0, "a", 1.0, 256),
    (0, 2, 1, "b", 1.0, 255),
    (0, 3, 1, None, None, 1),
    (0, 4, 2, "c", 1.0, 254),
    (0, 5, 2, None, None, 1),
    (0, 8, 3, None, None, 253),
    (0, 9, 3, None, None, 1),
]


@pytest.fixture(scope="module")
def forest(spark):
    return Forest.from_nodes(
        create_small_dataframe(spark, NODES, NODE_SCHEMA), ["a", "b", "c"]
    )


@pytest.fixture(scope="module")
def scored(spark, forest):
    def make_scored_df(*rows):
        indexed_rows = [(row_id, *row) for row_id, row in enumerate(rows)]
        schema = "id int, features array<double>, shap_values array<double>"
        return create_small_dataframe(spark, indexed_rows, schema).withColumn(
            SCORE, forest.score()
        )

    return make_scored_df


def test_features_are_reset_in_shap_order_until_row_is_normal(forest, scored):
    cases = [
        ([5, 5, 0.5], [-2, -3, -1], ["b", "a"], True),
        ([5, 5, 5], [-1, -1 - 1e-13, -1], ["a", "b", "c"], True),
        ([0, 5, 0], [-3, -1, -2], ["b"], True),
        ([5, 5, 0], [-1, 2, 0], ["a"], False),
        ([5, 0, 0], [-1e-13, -1, 0], [], False),
    ]
    repairs = suggest_repairs(
        scored(*(case[:2] for case in cases)), forest, [0, 0, 0], cutoff=0.6
    )
    assert collect_rows(repairs.orderBy("id").select("reset_features", "cleared")) == [
        case[2:] for case in cases
    ]
    assert collect_rows(repairs.filter(f"score_after = {SCORE}").select("id")) == [(4,)]
    assert "Exchange" not in get_query_plan(repairs)


def test_score_equal_to_cutoff_is_cleared(forest, scored):
    cutoff = scored(([0, 5, 0], [0, 0, 0])).first()[SCORE]
    repairs = suggest_repairs(
        scored(([5, 5, 0], [-2, -1, 0])), forest, [0, 0, 0], cutoff
    )
    assert collect_rows(repairs.select("reset_features", "score_after", "cleared")) == [
        (["a"], cutoff, True)
    ]


def test_reset_that_increases_score_is_reported(forest, scored):
    (repair,) = suggest_repairs(
        scored(([0, 0, 5], [-1, 0, 1])), forest, [9, 0, 0], cutoff=0.6
    ).collect()
    assert (
        repair.reset_features == ["a"]
        and repair.score_after > repair[SCORE]
        and not repair.cleared
    )
