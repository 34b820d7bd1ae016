"""Display-formatted CSV export of the reports: Chinese headers, rounded numbers and plain dates."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    regexp_extract,
    struct,
)
from pyspark.sql.types import (
    FractionalType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from vouchbook.functions.periods import day_of, format_run_date
from vouchbook.operators.joins import union_by_name
from vouchbook.operators.ordered import OrderedGroups, running_count
from vouchbook.sources.schemas import build_schema
from vouchbook.storage.versions import VersionedFolder

# Display header for each report column, in column order.
_KPI_HEADERS = {
    "yd_referrers": "昨日推荐官人数",
    "mtd_referrers": "本月至今推荐官人数",
    "yd_active": "昨日活跃推荐官人数",
    "mtd_active": "本月至今活跃推荐官人数",
    "net_active": "月净增活跃推荐官人数",
    "yd_acquired": "昨日拉新人数",
    "mtd_acquired": "本月至今拉新人数",
}
HEADERS = {
    "city_summary": {"city": "城市", "manager_count": "业务员数量", **_KPI_HEADERS},
    "manager_scorecard": {"city": "城市", "manager_name": "业务员姓名", **_KPI_HEADERS},
    "referrer_report": {
        "city": "城市",
        "referrer_name": "推荐官",
        "manager_name": "业务员",
        "referrer_created_at": "创建时间",
        "month_acquired": "当月拉新",
        "yd_acquired": "昨日拉新",
        "lifetime_acquired": "累计拉新",
    },
}

# Escape quotes by doubling, as spreadsheets expect, and preserve spaces and line breaks in names.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def format_for_display(
    df: DataFrame, headers: Mapping[str, str], identifiers: Collection[str] = ()
) -> DataFrame:
    """Cast all columns to strings and rename them to their display headers.

    Timestamps become dates, and fractional columns not in ``identifiers`` are rounded to integers.
    """
    columns = []
    for field in df.schema:
        value = col(field.name)
        if isinstance(field.dataType, (TimestampNTZType, TimestampType)):
            value = day_of(value)
        elif (
            isinstance(field.dataType, FractionalType) and field.name not in identifiers
        ):
            value = F.round(value).cast("long")
        columns.append(value.cast("string").alias(headers.get(field.name, field.name)))
    return df.select(*columns)


def export_reports(
    spark: SparkSession, reports: Mapping[str, DataFrame], output: str, as_of: date
) -> str:
    """Replace the run date's export, and return the folder that holds one subfolder per report.

    A report's files, taken in the order of their names, hold its rows in its own order.
    """
    with _export_folder(spark, output, as_of).replacing(reports=list(reports)) as path:
        for name, report_df in reports.items():
            writer = format_for_display(report_df, HEADERS[name]).write.options(
                **_CSV_OPTIONS
            )
            writer.csv(f"{path}/{name}", quoteAll=True)
    return path


def read_cells(spark: SparkSession, output: str, as_of: date) -> DataFrame:
    """Read the run date's export as one row per data cell; empty if nothing was exported."""
    folder = _export_folder(spark, output, as_of)
    version = folder.latest()
    exported = version.notes["reports"] if version else []
    lines_df = union_by_name(
        *(
            _read_lines(
                spark, name, [f"{folder.location()}/{name}"] if name in exported else []
            )
            for name in HEADERS
        )
    )
    numbered_lines = OrderedGroups.of(
        lines_df, ["report"], ["file_no", "line"]
    ).with_values(row_no=running_count())
    return (
        numbered_lines.rows()
        .selectExpr("report", "row_no", "posexplode(cells)")
        .selectExpr(
            f"'{format_run_date(as_of)}' AS run_stamp",
            "report",
            "row_no",
            "pos + 1 AS column_no",
            "key AS header",
            "coalesce(value, '') AS cell",
        )
    )


def _export_folder(spark: SparkSession, output: str, as_of: date) -> VersionedFolder:
    return VersionedFolder(spark, f"{output}/reports_{format_run_date(as_of)}")


def _read_lines(spark: SparkSession, report_name: str, paths: list[str]) -> DataFrame:
    """Read a report's CSV rows with their file positions. A header mismatch fails the read."""
    headers = list(HEADERS[report_name].values())
    reader = spark.read.schema(build_schema(**dict.fromkeys(headers, StringType())))
    lines_df = reader.options(**_CSV_OPTIONS).csv(
        paths, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    # With multiLine, each file is read sequentially by one task, so IDs increase within a file.
    return lines_df.select(
        lit(report_name).alias("report"),
        regexp_extract("_metadata.file_name", r"^part-(\d+)", 1)
        .cast("long")
        .alias("file_no"),
        struct("_metadata.file_name", monotonically_increasing_id().alias("id")).alias(
            "line"
        ),
        map_from_arrays(lit(headers), array(*headers)).alias("cells"),
    )
