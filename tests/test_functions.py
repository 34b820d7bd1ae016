"""Tests for column expressions and calendar periods."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pytest
from hypothesis import given, strategies
from pyspark.sql.functions import col
from pyspark.sql.types import IntegerType

from vouchbook.functions import periods
from vouchbook.functions.money import to_major_units
from vouchbook.functions.parsing import parse_integer, parse_timestamp
from vouchbook.functions.text import (
    contains_any,
    loose_form,
    phone_digits,
    recode,
    remove_words,
)

# This local time does not exist in the session time zone because of daylight saving.
DST_GAP_TIMESTAMP = datetime(2024, 3, 10, 2, 30)


@pytest.fixture
def check(spark):
    def assert_expression_results(expression, cases):
        df = spark.createDataFrame(
            pa.table({"value": list(cases)}), infer_ntz_schema(cases)
        )
        results = df.select(expression(col("value"))).toArrow().column(0).to_pylist()
        assert dict(zip(cases, results)) == cases

    return assert_expression_results


def infer_ntz_schema(cases):
    return "value timestamp_ntz" if isinstance(next(iter(cases)), datetime) else None


def test_recode_replaces_listed_codes_once(check):
    labels = {"Gold": "top", "top": "best"}
    check(
        lambda code: recode(code, labels),
        {"Gold": "top", "gold": "gold", "": "", None: None},
    )
    check(
        lambda code: recode(code, labels, ignore_case=True),
        {"GOLD": "top", "GOLD ": "GOLD "},
    )
    check(lambda code: recode(code, {}), {"Gold": "Gold"})


def test_keywords_are_matched_literally(check):
    check(
        lambda text: contains_any(text, ["a.c", "%"]),
        {"xa.c": True, "abc": False, None: False},
    )
    check(lambda text: remove_words(text, ["a.c", "退 租"]), {"a.c abc退 租": " abc"})
    check(lambda text: remove_words(text, []), {"abc": "abc"})


def test_loose_form_only_trims_spaces_and_lowercases_ascii(check):
    check(loose_form, {" Moss K ": "moss k", "\tÄİ": "\tÄİ"})


def test_phone_digits_strips_punctuation_and_nulls_placeholders(check):
    check(phone_digits, {"000-12 3": "000123", "000": None, "１２": None, "": None})


def test_to_major_units_is_exact_across_bigint_range(check):
    check(
        to_major_units,
        {-1: Decimal("-0.01"), 2**63 - 1: Decimal("92233720368547758.07")},
    )


def test_integers_are_parsed_strictly(check):
    cases = {
        "+7": 7,
        "-007": -7,
        "1.0": None,
        "5\n": None,
        "１": None,
        str(2**31): None,
    }
    check(lambda text: parse_integer(text, IntegerType()), cases)


def test_timestamps_are_parsed_strictly(check):
    valid_cases = {
        "2024-03-10T02:30:00": DST_GAP_TIMESTAMP,
        "2024-02-29": datetime(2024, 2, 29),
    }
    invalid_inputs = [
        "2023-02-29",
        "0000-01-01",
        "2024-03",
        "2024-03-10 24:00:00",
        "2024-03-10 02:30:00Z",
    ]
    check(parse_timestamp, valid_cases | dict.fromkeys(invalid_inputs))


def test_timestamp_arithmetic_ignores_daylight_saving(check):
    start = periods.midnight(DST_GAP_TIMESTAMP.date())
    check(periods.hour_of, {DST_GAP_TIMESTAMP: datetime(2024, 3, 10, 2)})
    check(lambda ts: periods.seconds_between(start, ts), {datetime(2024, 3, 11): 86400})


def test_periods_include_start_and_exclude_end(check):
    cases = {datetime(2024, 3, 14): True, datetime(2024, 3, 15): False, None: False}
    check(periods.yesterday(date(2024, 3, 15)).holds, cases)


@given(strategies.dates(date(1900, 1, 1), date(2200, 1, 1)))
def test_calendar_period_boundaries_are_consistent(as_of):
    month = periods.month_to_date(as_of)
    quarter = periods.quarter_to_date(as_of)
    previous_month = periods.previous_month(as_of)
    assert previous_month.end == month.start <= as_of == month.end == quarter.end
    assert (
        timedelta(days=28)
        <= previous_month.end - previous_month.start
        <= timedelta(days=31)
    )
    assert (
        quarter.start.month in (1, 4, 7, 10)
        and 0 <= as_of.month - quarter.start.month < 3
    )
