from datetime import date, datetime

import pytest

from outskirts import storage
from outskirts.functions.dates import DATE_FORMATS, parse_date
from outskirts.functions.free_form_dates import DAY_FIRST, MONTH_FIRST, YEAR_FIRST
from outskirts.operators.dates import detect_free_form_dates, expand_dates
from outskirts.operators.profile import detect_date_layouts
from outskirts.operators.roles import assign_roles
from outskirts.settings import Settings
from tests import brute_force
from tests.compare import (
    assert_same_rows,
    make_column_table,
    collect_column,
    count_input_rows,
    make_table,
)

# The invalid dates below are synthetic test data.
TEXTS = [
    "2024-01-05",
    "2024-1-5",
    "2024/1/5",
    "2024-02-29 9:3",
    "2024/12/31 23:59:59",
    "2024-03-10 02:30:00",
    "2023-02-29",
    "2024-13-01",
    "2024-00-10",
    "2024-01-05 24:00",
    "2024-01-05 10:60",
    "2024-01-05 10:00:60",
    "1677-12-31",
    "1678-01-01",
    "2261/12/31",
    "2262/1/1",
    "9999/12/31",
    "2024-01/05",
    " 2024-01-05",
    "2024-01-05\n",
    "2024-01-05T10:00:00",
    "２０２４-01-05",
    "2024-001-05",
    "24-01-05",
    "",
    None,
]
FREE_FORM = {
    "2024-04-03": datetime(2024, 4, 3),
    "2024/3/10 2:30": datetime(2024, 3, 10, 2),
    "20240403": datetime(2024, 4, 3),
    " 2024.4.3 ": datetime(2024, 4, 3),
    "04/03/2024": datetime(2024, 4, 3),
    "4-3-24": datetime(2024, 4, 3),
    "13.04.1999": datetime(1999, 4, 13),
    "3 Apr 2024": datetime(2024, 4, 3),
    "03-APR-99": datetime(1999, 4, 3),
    "April 3rd, 2024": datetime(2024, 4, 3),
    "1st of August 2024": datetime(2024, 8, 1),
    "Sept. 9, 2024 at 12:05 AM": datetime(2024, 9, 9, 0),
    "Wednesday, 3 April 2024 5pm": datetime(2024, 4, 3, 17),
    "Sat, 06 Apr 2024 08:15:00 +0900": datetime(2024, 4, 6, 8),
    "2024-04-03T21:15:30.123Z": datetime(2024, 4, 3, 21),
    "2024年4月3日": datetime(2024, 4, 3),
    "２０２４年４月１日（月）14時30分": datetime(2024, 4, 1, 14),
    "令和6年4月3日": datetime(2024, 4, 3),
    "平成元年1月8日": datetime(1989, 1, 8),
    "R6.4.3": datetime(2024, 4, 3),
    "2024년 4월 3일": datetime(2024, 4, 3),
    "03APR2024": datetime(2024, 4, 3),
    "03APR2024:10:15:00": datetime(2024, 4, 3, 10),
    "Wed Apr  3 10:00:00 2024": datetime(2024, 4, 3, 10),
    "Wed Apr  3 10:00:00 UTC 2024": datetime(2024, 4, 3, 10),
    "20240403T101500": datetime(2024, 4, 3, 10),
    "20240403211500Z": datetime(2024, 4, 3, 21),
    "10:00 3 Apr 2024": datetime(2024, 4, 3, 10),
    "5 pm on Oct 3, 2024": datetime(2024, 10, 3, 17),
    "24年4月5日": datetime(2024, 4, 5),
    "99/04/05": datetime(1999, 4, 5),
    "2024年4月3日 午後3時": datetime(2024, 4, 3, 15),
    "2024年4月3日午前9時半": datetime(2024, 4, 3, 9),
    "2024년 4월 3일 오후 3시 20분": datetime(2024, 4, 3, 15),
    "3 Apr 2024".ljust(65): datetime(2024, 4, 3),
    "3 Apr 2024 8:00".center(100_000): datetime(2024, 4, 3, 8),
    **dict.fromkeys(
        [
            "2024-04-03 25:00 pm",
            "2024-04-03 13:00 am",
            "2024-04-03 10:00 11:00",
            "3 Apr 2024 " * 1000,
        ]
    ),
    **dict.fromkeys(
        [
            "未定",
            "2023-02-29",
            "9999/12/31",
            "13/13/2024",
            "45321",
            "1.2.3",
            "10.0.0.12",
            "Apr May 2024",
        ]
    ),
    **dict.fromkeys(
        [
            "2024-04-03 25:00",
            "2024-04-03 or later",
            "03-1234-5678",
            "R0000000012",
            "",
            None,
        ]
    ),
}


def parse_texts(spark, texts, layout):
    return collect_column(
        make_column_table(spark, "string", texts).selectExpr(
            "id", f"{parse_date('x', layout)} AS x"
        )
    )


@pytest.mark.parametrize("layout", DATE_FORMATS)
def test_parse_date_requires_valid_date_and_full_format_match(spark, layout):
    assert parse_texts(spark, TEXTS, layout) == [
        brute_force.date_of(text, layout) for text in TEXTS
    ]


def test_parses_free_form_dates(spark):
    assert dict(zip(FREE_FORM, parse_texts(spark, FREE_FORM, MONTH_FIRST))) == FREE_FORM
    day_first = parse_texts(
        spark, ["04/03/2024", "04/13/2024", "Apr 3 2024"], DAY_FIRST
    )
    assert day_first == [
        datetime(2024, 3, 4),
        datetime(2024, 4, 13),
        datetime(2024, 4, 3),
    ]


def test_day_month_order_is_inferred_per_column(spark):
    rows = [
        (f"{day}/4/2024", f"4/{day}/2024", f"item {day}", None) for day in range(1, 20)
    ] + [("soon", None, "1/1/2024", None)]
    df = make_table(
        spark, "paris string, boston string, note string, blank string", rows
    )
    assert detect_free_form_dates(df) == {"paris": DAY_FIRST, "boston": MONTH_FIRST}


def test_year_is_inferred_from_least_varying_outer_field(spark):
    rows = [(day, f"24/04/{day:02d}", f"{day:02d}/04/24") for day in range(1, 29)]
    df = make_table(spark, "id int, tokyo string, paris string", rows)
    expected = {"tokyo": YEAR_FIRST, "paris": DAY_FIRST}
    assert detect_free_form_dates(df) == expected
    assert (
        detect_date_layouts(
            df, list(expected), "id", len(rows), Settings(free_form_dates=True)
        )
        == expected
    )
    assert (
        parse_texts(spark, ["24/04/05", "5 Apr 24", "04/05/2024"], YEAR_FIRST)
        == [datetime(2024, 4, 5)] * 3
    )


def test_expand_dates_appends_five_features_per_column(spark):
    rows = [("2024-01-01 09:30:00", date(2023, 12, 31), 1), ("junk", None, 2)]
    expanded_df = expand_dates(
        make_table(spark, "`at.local` string, day date, id int", rows),
        {"at.local": "Y-M-D h:m:s", "day": None},
    )
    assert (
        expanded_df.columns[:3] == ["id", "at.local_year", "at.local_month"]
        and expanded_df.columns[-1] == "day_dayofweek"
    )
    assert_same_rows(
        expanded_df, [(1, 2024, 1, 1, 9, 0, 2023, 12, 31, 0, 6), (2, *[None] * 10)]
    )


def test_format_detection_uses_first_100_non_null_values(spark, any_size):
    def make_value(k: int, invalid_index: int = -1, start_index: int = 0):
        return (
            None
            if k < start_index or k % 2
            else "junk" if k == invalid_index else "2024/1/5"
        )

    rows = [
        (
            k,
            make_value(k, 198),
            make_value(k, 200),
            make_value(k, 2198, 2000),
            make_value(k, 2200, 2000),
            make_value(k, start_index=2990),
            None,
        )
        for k in range(3000)
    ]
    df = make_table(
        spark,
        "id int, a string, b string, late_a string, late_b string, few string, none string",
        rows,
    )
    assert detect_date_layouts(df, df.columns[1:], "id", 3000) == dict.fromkeys(
        ["b", "late_b", "few"], "Y/M/D"
    )
    assert "a" in detect_date_layouts(df, ["a"], "id", 3000, Settings(date_share=0.8))


def test_format_detection_follows_key_order_in_large_unsorted_table(spark, as_if_huge):
    ids_df = spark.range(0, 400_000, 1, 8).selectExpr("id * 7919 % 400000 AS id")
    df = ids_df.selectExpr(
        "id",
        "if(id < 100, '2024-1-5', 'junk') AS a",
        "if(id = 99, 'junk', '2024-1-5') AS b",
    )
    assert detect_date_layouts(df, ["a", "b"], "id", 400_000) == {"a": "Y-M-D"}


@pytest.mark.parametrize("key_type", ["int", "bigint"])
def test_format_detection_avoids_second_full_scan(spark, any_size, key_type):
    source_df = spark.range(0, 200_000, 1, 8).selectExpr(
        f"{key_type}(id) AS id", "'2024-01-05' AS x"
    )
    df = storage.materialize(source_df)

    def classify_columns():
        result = assign_roles(df, key="id")
        assert (result.roles, result.layouts) == ({"x": "date"}, {"x": "Y-M-D"})

    n_profiling_rows, n_detection_rows = count_input_rows(spark, classify_columns)
    assert n_profiling_rows == 200_000 and n_detection_rows <= 50_000


@pytest.mark.parametrize("early_key", [None, -1, 20, 300])
def test_early_key_does_not_affect_detected_formats(spark, any_size, early_key):
    df = spark.range(0, 2000, 1, 3).selectExpr(
        "id DIV 2 AS repeated_id",
        "if(id < 100, '2024-01-05', 'junk') AS just_enough",
        "if(id < 98, '2024-01-05', 'junk') AS too_few",
        "if(id < 900, NULL, '2024/1/5') AS late",
        "string(NULL) AS empty",
    )
    layouts = detect_date_layouts(
        df, df.columns[1:], "repeated_id", 2000, early_key=early_key
    )
    assert layouts == {"just_enough": "Y-M-D", "late": "Y/M/D"}


@pytest.mark.parametrize(
    "n_rows, layouts", [(100_000, {}), (1_100_000, {"x": "Y-M-D"})]
)
def test_null_keys_sort_first_except_in_large_tables(spark, n_rows, layouts):
    df = spark.range(n_rows).selectExpr(
        "nullif(id, 90000) AS key", "if(id = 90000, 'junk', '2024-01-05') AS x"
    )
    assert assign_roles(df, key="key").layouts == layouts


def test_mixed_formats_are_detected_only_in_free_form_mode(spark):
    df = make_column_table(spark, "string", ["2024-01-05", "2024/1/5", "25.01.2024"])
    assert detect_date_layouts(df, ["x"], "id", 3) == {}
    assert detect_date_layouts(df, ["x"], "id", 3, Settings(free_form_dates=True)) == {
        "x": DAY_FIRST
    }
