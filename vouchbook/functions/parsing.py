"""Strict parsing of strings into integers and timestamps.

Spark's casts are too lenient for a ledger: they accept ``1.5`` as an integer, ``2024-03`` as a
timestamp and tabs as padding. These expressions validate the format first and return null for
malformed input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import when
from pyspark.sql.types import DataType

_INTEGER = r"\A[+-]?[0-9]+\z"
_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_OF_DAY = r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?"
_TIMESTAMP = rf"\A{_DATE}([ T]{_TIME_OF_DAY})?\z"


def parse_integer(text: Column, integer_type: DataType) -> Column:
    """Parse ASCII digits with an optional sign; return null on malformed input or overflow."""
    return when(text.rlike(_INTEGER), text.try_cast(integer_type))


def parse_timestamp(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date with an optional time of day; return null if invalid."""
    return when(text.rlike(_TIMESTAMP), text.try_cast("timestamp_ntz"))
