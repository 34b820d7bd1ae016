"""Import ledger entries delivered as raw text."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, struct, trim, when
from pyspark.sql.types import StringType, TimestampNTZType

from vouchbook.functions.parsing import parse_integer, parse_timestamp
from vouchbook.sources.schemas import ENTRY_FIELDS
from vouchbook.storage.files import write_with_metrics
from vouchbook.storage.versions import VersionedFolder

log = logging.getLogger(__name__)


class TimestampParseError(ValueError):
    """Raised when a strict import encounters unparseable timestamps."""


def parse_lines(raw_df: DataFrame) -> DataFrame:
    """Parse each line's numeric and timestamp fields into their declared types.

    Surrounding spaces are trimmed and an empty field is a valid null. An unparseable field
    also becomes null and is listed in ``bad_fields``. ``original`` preserves the raw values.
    """
    parsed_columns, bad_field_exprs = {}, []
    for name, data_type in sorted(ENTRY_FIELDS.items()):
        if data_type == StringType():
            continue
        text = trim(name)
        is_timestamp = data_type == TimestampNTZType()
        parsed_columns[name] = (
            parse_timestamp(text) if is_timestamp else parse_integer(text, data_type)
        )
        is_invalid = col(name).isNull() & (trim(f"original.{name}") != "")
        bad_field_exprs.append(when(is_invalid, name))
    parsed_df = raw_df.withColumns(
        {**parsed_columns, "original": struct(*ENTRY_FIELDS)}
    )
    return parsed_df.withColumn("bad_fields", concat_ws(",", *bad_field_exprs))


def import_lines(
    raw_df: DataFrame, output: str, strict: bool = False
) -> dict[str, int]:
    """Atomically publish the accepted and quarantined lines, and return their row counts.

    With ``strict``, an invalid timestamp fails the import and nothing is published.
    """
    parsed_df = parse_lines(raw_df)
    with VersionedFolder(raw_df.sparkSession, output).replacing() as path:
        quarantined = write_with_metrics(
            parsed_df.where("bad_fields != ''"),
            f"{path}/quarantine",
            bad_times="count_if(contains(bad_fields, 'create_time'))",
        )
        if strict and quarantined["bad_times"]:
            raise TimestampParseError(
                f"{quarantined['bad_times']} lines have a bad time; see {path}/quarantine"
            )
        valid_df = parsed_df.where("bad_fields = ''").drop("original", "bad_fields")
        accepted = write_with_metrics(valid_df, f"{path}/accepted")
    log.info(
        "accepted %d lines and quarantined %d", accepted["rows"], quarantined["rows"]
    )
    return {"accepted": accepted["rows"], "quarantined": quarantined["rows"]}


def read_accepted(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest import's valid lines, with all ledger columns typed."""
    return spark.read.parquet(f"{VersionedFolder(spark, output).location()}/accepted")


def read_quarantine(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest import's quarantined lines, with ``original`` text and ``bad_fields``."""
    return spark.read.parquet(f"{VersionedFolder(spark, output).location()}/quarantine")
