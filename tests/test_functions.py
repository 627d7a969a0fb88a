"""Tests for the date, money and text column expressions."""

from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from martwright.functions.dates import is_in_run_month, timestamp_literal
from martwright.functions.money import cents_to_dollars, cents_to_whole_dollars
from martwright.functions.text import (
    decode,
    full_name,
    integer_or_null,
    integer_parse_error,
    format_as_integer,
    truncate_to_width,
)
from tests.support import settings


@pytest.fixture
def evaluate(spark):
    return lambda *columns: tuple(spark.range(1).select(*columns).first())


@pytest.mark.parametrize(
    ("cents", "exact", "whole"),
    [
        (150, "1.50", 1),
        (-5, "-0.05", 0),
        (-199, "-1.99", -1),
        (2**31 - 1, "21474836.47", 21474836),
    ],
)
def test_converts_cents_to_exact_and_whole_dollars(evaluate, cents, exact, whole):
    assert evaluate(
        cents_to_dollars(F.lit(cents)), cents_to_whole_dollars(F.lit(cents))
    ) == (Decimal(exact), whole)


@pytest.mark.parametrize(
    ("text", "number", "problem"),
    [
        (" 03 ", 3, None),
        ("+2", 2, None),
        ("-2147483648", -(2**31), None),
        ("0" * 40 + "7", 7, None),
        (None, None, None),
        ("  ", None, "empty"),
        ("2147483648", None, "out_of_range"),
        ("2.5", None, "not_integer"),
        ("4\n", None, "not_integer"),
        ("\t4", None, "not_integer"),
        ("+", None, "not_integer"),
    ],
)
def test_parses_integer_or_reports_parse_error(evaluate, text, number, problem):
    column = F.lit(text).cast("string")
    assert evaluate(integer_or_null(column), integer_parse_error(column)) == (
        number,
        problem,
    )


@pytest.mark.parametrize(
    ("number", "text"),
    [
        (10022.5, "10023"),
        (10022.49, "10022"),
        (1e12, "1000000000000"),
        (float("nan"), None),
    ],
)
def test_format_as_integer_rounds_to_nearest(evaluate, number, text):
    assert evaluate(format_as_integer(F.lit(number))) == (text,)


def test_width_is_counted_in_code_points(evaluate):
    assert evaluate(truncate_to_width(F.lit("𠮷é x"), 3)) == ("𠮷é ",)


def test_missing_middle_name_leaves_two_spaces(evaluate):
    assert evaluate(full_name(F.lit("A"), F.lit(None), F.lit("B"))) == ("A  B",)


def test_decode_returns_null_for_unmapped_code(evaluate):
    mapping = {"Y": "yes", "N": "no"}
    assert evaluate(*(decode(F.lit(code), mapping) for code in "YNy")) == (
        "yes",
        "no",
        None,
    )


def test_run_month_covers_full_calendar_month(evaluate):
    epsilon = timedelta(microseconds=1)
    month_start = datetime(2023, 12, 1)
    next_month_start = datetime(2024, 1, 1)
    timestamps = [
        month_start - epsilon,
        month_start,
        next_month_start - epsilon,
        next_month_start,
    ]
    in_month = evaluate(
        *(
            is_in_run_month(timestamp_literal(ts), datetime(2023, 12, 15))
            for ts in timestamps
        )
    )
    assert in_month == (False, True, True, False)


def test_run_time_is_utc_regardless_of_session_time_zone(spark, evaluate):
    ist_time = datetime(2024, 7, 1, 2, tzinfo=timezone(timedelta(hours=5, minutes=30)))
    with settings(spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}):
        assert evaluate(timestamp_literal(ist_time)) == (datetime(2024, 6, 30, 20, 30),)
