"""Column expressions match Python reference implementations on typical and edge-case strings, all synthetic."""

import math

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from pyspark.sql.types import DoubleType, LongType, StringType

from tests.support import naive
from tests.support.awkward import NUMERIC_STRINGS, TIMESTAMP_STRINGS
from tests.support.compare import collect_rows
from tests.support.datasets import utc_datetime
from tillhouse.functions import exact_sums, json_objects, numbers, text, times

# One Spark job checks a whole list of strings, so a few long lists cover more than many short ones.
HYPOTHESIS_SETTINGS = settings(
    max_examples=4, deadline=None, derandomize=True, database=None
)

NUMBER_LIKE_PATTERN = r" ?[+-]?[0-9]{0,22}(\.[09]{0,25})?([eE][+-]?[0-9]{1,2})? ?"
TIMESTAMP_LIKE_PATTERN = r"20[0-9]{2}-[01][0-9]-[0-3][0-9]([ T][0-2][0-9]:[0-6]0:[0-6]0(\.[0-9]{1,7})?(Z|[+-]0[0-9]:[03]0)?)?"


def regex_list_strategy(pattern):
    return st.lists(st.from_regex(pattern, fullmatch=True), min_size=25, max_size=60)


def evaluate(spark, expression, texts):
    df = spark.createDataFrame(pa.table({"text": pa.array(texts, pa.string())}))
    return [
        row["value"]
        for row in collect_rows(df.select(expression(col("text")).alias("value")))
    ]


@HYPOTHESIS_SETTINGS
@given(texts=regex_list_strategy(NUMBER_LIKE_PATTERN))
@example(texts=NUMERIC_STRINGS)
def test_numeric_parsing_matches_python_decimal(spark, texts):
    assert evaluate(spark, numbers.parse_truncated, texts) == [
        naive.number("id", t) for t in texts
    ]
    assert evaluate(spark, numbers.parse_double, texts) == [
        naive.number("total_amount", t) for t in texts
    ]
    assert evaluate(spark, numbers.parse_whole, texts) == [
        naive.parse_csv_id(t) for t in texts
    ]


@HYPOTHESIS_SETTINGS
@given(texts=regex_list_strategy(TIMESTAMP_LIKE_PATTERN))
def test_timestamp_parsing_matches_python_iso_parsing(spark, texts):
    timestamps = [naive.parse_datetime(t) for t in texts]
    assert evaluate(spark, times.parse_instant, texts) == timestamps
    assert evaluate(spark, times.parse_day, texts) == [
        timestamp and timestamp.date() for timestamp in timestamps
    ]


@HYPOTHESIS_SETTINGS
@given(values=st.lists(st.floats(allow_nan=False), min_size=25))
@example(
    values=[
        0.0,
        0.1,
        5e-324,
        math.inf,
        -math.inf,
        *(math.nextafter(2.0**n, 0) for n in range(-1073, 1024)),
    ]
)
def test_splitting_double_into_units_is_lossless(spark, values):
    def round_trip(column):
        return exact_sums.units_to_double(*exact_sums.split(column.cast("double")))

    assert evaluate(spark, round_trip, list(map(repr, values))) == values


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
@pytest.mark.parametrize("ansi", ["true", "false"])
def test_timestamp_functions_are_independent_of_session_config(
    spark, configure, zone, ansi
):
    configure({"spark.sql.session.timeZone": zone, "spark.sql.ansi.enabled": ansi})
    timestamps = [naive.parse_datetime(t) for t in TIMESTAMP_STRINGS]
    formatted = [naive.time_text("timestamp", timestamp) for timestamp in timestamps]
    assert evaluate(spark, times.parse_instant, TIMESTAMP_STRINGS) == timestamps
    assert (
        evaluate(
            spark,
            lambda t: times.format_timestamp(times.parse_instant(t)),
            TIMESTAMP_STRINGS,
        )
        == formatted
    )
    dates = evaluate(
        spark,
        lambda t: times.to_utc_date(times.parse_instant(t)).cast("string"),
        TIMESTAMP_STRINGS,
    )
    assert dates == [timestamp and timestamp[:10] for timestamp in formatted]


def test_older_than_excludes_exact_threshold(spark):
    def is_stale(column):
        return times.older_than(
            times.parse_instant(column), 24, utc_datetime("2025-04-02")
        )

    texts = ["2025-04-01", "2025-03-31 23:59:59.999999", "2026-01-01", None]
    assert evaluate(spark, is_stale, texts) == [False, True, False, False]


def test_strip_matches_python_strip(spark):
    texts = [" a b\t", "\u00a0a\u3000", "\r\n", "", "\u200ba"]
    assert evaluate(spark, text.strip, texts) == [t.strip() for t in texts]


def test_percent_escapes_are_decoded_once(spark):
    cases = {
        "a%2Fb": "a/b",
        "%2541": "%41",
        "A+B": "A+B",
        "50%": "50%",
        "%zz%3a": "%zz:",
        "": "",
    }
    assert evaluate(spark, text.percent_decode, list(cases)) == list(cases.values())


@pytest.mark.parametrize(
    ("data_type", "expected"),
    [
        (LongType(), [7, None, None, None, None, None, None]),
        (DoubleType(), [7.0, 7.5, None, None, None, None, None]),
        (StringType(), [None, None, "7", None, None, None, None]),
    ],
)
def test_json_fields_require_matching_type_and_well_formed_object(
    spark, data_type, expected
):
    # The last two lines are deliberately malformed.
    lines = [
        '{"a": 7}',
        '{"a": 7.5}',
        '{"a": "7"}',
        '{"a": [7]}',
        '{"A": 7}',
        '{"a": 7, "b"',
        '{"a": 7} x',
    ]

    def parse_field(line):
        return json_objects.cast_field(
            json_objects.parse_object(line, ["a"])["a"], data_type
        )

    assert evaluate(spark, parse_field, lines) == expected
