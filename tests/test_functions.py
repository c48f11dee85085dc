"""Edge case tests for column expressions."""

import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from ordersight.functions import geo, numeric, outcomes, text, times
from ordersight.sources.storage import local_table
from tests.markets import DST_GAP_TIMESTAMP, UNPARSEABLE_TIMESTAMPS

A, B = "a", "b"


def evaluate(spark, expression, rows, schema) -> list:
    return [
        value
        for (value,) in local_table(spark, rows, schema).select(expression).collect()
    ]


def test_parse_time_accepts_only_valid_timestamps_in_exact_format(spark):
    inputs = [
        "2024-02-29 23:59:59",
        "  2023-03-12 02:30:00 ",
        None,
        "２０２３-01-01 00:00:00",
        *UNPARSEABLE_TIMESTAMPS,
    ]
    parsed = evaluate(
        spark, times.parse_time(F.col(A)), [(value,) for value in inputs], "a string"
    )
    assert parsed == [datetime(2024, 2, 29, 23, 59, 59), DST_GAP_TIMESTAMP] + [None] * (
        len(inputs) - 2
    )


def test_days_between_is_signed_fractional_and_ignores_dst(spark):
    rows = [
        (datetime(2023, 3, 11, 14, 30), DST_GAP_TIMESTAMP),
        (datetime(2023, 3, 13), datetime(2023, 3, 12)),
        (None, None),
    ]
    days = evaluate(
        spark,
        times.days_between(F.col(A), F.col(B)),
        rows,
        "a timestamp_ntz, b timestamp_ntz",
    )
    assert days == [0.5, -1.0, None]


def test_microseconds_round_trip(spark):
    timestamps = [
        DST_GAP_TIMESTAMP.replace(microsecond=1),
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
    ]
    micros = evaluate(
        spark,
        times.to_micros(F.col(A)),
        [(ts,) for ts in timestamps],
        "a timestamp_ntz",
    )
    assert [times.from_micros(value) for value in micros] == timestamps


def test_season_uses_southern_hemisphere(spark):
    rows = [(datetime(2023, month, 1),) for month in range(1, 13)] + [(None,)]
    expected = (
        ["summer"] * 2
        + ["autumn"] * 3
        + ["winter"] * 3
        + ["spring"] * 3
        + ["summer", None]
    )
    assert evaluate(spark, times.season(F.col(A)), rows, "a timestamp_ntz") == expected


def test_great_circle_distance(spark):
    rows = [
        (0.0, 0.0, 0.0, 1.0),
        (-23.5, -46.6, -23.5, -46.6),
        (10.0, 20.0, -10.0, -160.0),
        (None, 0.0, 0.0, 1.0),
    ]
    distance = geo.great_circle_km(*map(F.col, "abcd"))
    distances = evaluate(
        spark, distance, rows, "a double, b double, c double, d double"
    )
    assert distances == [
        pytest.approx(111.194927),
        0.0,
        pytest.approx(math.pi * 6371),
        None,
    ]


def test_is_late_distinguishes_null_from_false(spark):
    estimated = datetime(2023, 5, 1)
    delivered = datetime(2023, 5, 1, 10)
    rows = [
        (delivered, estimated),
        (estimated, estimated),
        (None, estimated),
        (delivered, None),
    ]
    schema = "order_delivered_customer_date timestamp_ntz, order_estimated_delivery_date timestamp_ntz"
    assert evaluate(spark, outcomes.is_late(), rows, schema) == [
        True,
        False,
        None,
        False,
    ]


def test_smoothed_rate_shrinks_small_samples_toward_baseline(spark):
    smoothed = numeric.smoothed_rate(F.col(A), F.col(B), F.lit(0.1))
    rates = evaluate(
        spark, smoothed, [(0, 0), (3, 5), (300, 980), (None, None)], "a int, b int"
    )
    assert rates == pytest.approx([0.1, 0.2, 0.302, None])


def test_rounded_percent_rounds_half_to_even(spark):
    rows = [(1, 16), (3, 16), (7, 2_000), (1, 3), (1, 0)]
    percents = evaluate(
        spark, numeric.rounded_percent(F.col(A), F.col(B)), rows, "a int, b int"
    )
    assert percents == [6.2, 18.8, 0.4, 33.3, None]


def test_weighted_standard_deviation(spark):
    stddev = numeric.weighted_std(F.col(A), F.col(B))
    assert evaluate(spark, stddev, [(0.1, 30), (0.3, 10)], "a double, b int") == [
        pytest.approx(0.0866025)
    ]
    assert evaluate(spark, stddev, [(0.1, 3), (0.1, 7)], "a double, b int") == [0.0]


@pytest.mark.parametrize(
    "rows, expected",
    [
        (
            [(n, -2 * n) for n in range(11)] + [(None, 5), (99, None)],
            pytest.approx(-1.0),
        ),
        ([(n, n) for n in range(10)] + [(1, None)], None),
        ([(n, 3) for n in range(20)] + [(None, 4)], None),
    ],
    ids=["complete pairs", "too few pairs", "constant side"],
)
def test_correlation(spark, rows, expected):
    assert evaluate(
        spark, numeric.correlation(F.col(A), F.col(B)), rows, "a int, b int"
    ) == [expected]


def test_has_text_treats_unicode_whitespace_as_blank(spark):
    rows = [("",), (" \t\r\n\u00a0\u2003\u0085",), (" . ",), ("\u200b",), (None,)]
    assert evaluate(spark, text.has_text(F.col(A)), rows, "a string") == [
        False,
        False,
        True,
        True,
        None,
    ]


def test_word_tokenization(spark):
    tokens = evaluate(
        spark, text.words(F.col(A)), [("NÃO chegou, chegou müde 12x",)], "a string"
    )
    assert tokens == [["não", "chegou", "chegou"]]


def test_contains_phrase_matches_literally_on_word_boundaries(spark):
    expected = {"a.b": True, "(a.b)": True, "😡a.b_": True, "xa.b a.b": True}
    expected |= {
        "axb": False,
        "éa.b": False,
        "a.b2": False,
        "𝐀a.b": False,
        "a.b𝐀": False,
    }
    actual = evaluate(
        spark,
        text.contains_phrase(F.col(A), "a.b"),
        [(value,) for value in expected],
        "a string",
    )
    assert dict(zip(expected, actual)) == expected
