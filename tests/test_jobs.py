"""Tests for batch job output after reruns, empty input and failures."""

import csv
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.ledgers import build_example_tables
from tests.support import (
    NO_COALESCE_CONF,
    Stopped,
    assert_matches_reference,
    assert_same_rows,
    make_change_record,
    configured,
    make_ledger_entry,
    create_df,
    run_sql,
    stopping_at_commit,
    collect_tuples,
    write_tables,
)
from vouchbook.definitions import build_definition_sql
from vouchbook.jobs.archive import archive_detail
from vouchbook.jobs.backfill import backfill_city_summary
from vouchbook.jobs.daily_report import (
    REPORT_SCHEMAS,
    read_report,
    read_reports,
    run_daily_report,
)
from vouchbook.jobs.display_export import (
    HEADERS,
    export_reports,
    format_for_display,
    read_cells,
)
from vouchbook.jobs.version_history import build_version_history, get_ledger_as_of
from vouchbook.plans.ledger.reconciliation import DETAIL_COLUMNS
from vouchbook.sources.tables import Tables
from vouchbook.storage.snapshots import Snapshots
from vouchbook.storage.versions import read_published

AS_OF = date(2024, 3, 15)


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("example"), **build_example_tables())


@pytest.fixture
def tables(spark, source):
    return Tables.from_parquet(spark, source)


def read_in_file_order(folder):
    files = sorted(Path(folder).rglob("part-*.parquet"))
    return pa.concat_tables(pq.ParquetFile(file).read() for file in files)


def test_daily_job_publishes_sorted_reports_without_duplicates_and_skips_empty_input(
    spark, tmp_path, source, tables
):
    output = str(tmp_path)
    run_daily_report(tables.replacing(rewards=tables.rewards.limit(1)), output, AS_OF)
    with configured(spark, NO_COALESCE_CONF):
        run = run_daily_report(tables, output, AS_OF)
    empty_run = run_daily_report(
        tables.replacing(rewards=tables.rewards.limit(0)), output, AS_OF
    )

    assert (run.detail_rows, list(run.report_rows.values())) == (20, [3, 3, 2])
    assert (empty_run.detail_rows, empty_run.published) == (0, False)
    assert_matches_reference(read_reports(spark, output), "daily_report_run", source)
    for name in REPORT_SCHEMAS:
        stored = read_in_file_order(f"{run.location}/{name}").drop_columns("as_of")
        assert collect_tuples(stored) == collect_tuples(
            run_sql(build_definition_sql(name), source)
        )


def test_csv_export_preserves_special_characters_and_row_order(spark, tmp_path):
    names = [
        "",
        " a ",
        "007",
        'x,"y"',
        '""',
        "two\nlines",
        "cr\r\nlf\r",
        "\\",
        "#",
        "NULL",
        "\0🛵",
    ]
    records = [(name, *[i] * 8) for i, name in enumerate(names)]
    report_df = spark.createDataFrame(records, REPORT_SCHEMAS["city_summary"])
    folder = Path(
        export_reports(spark, {"city_summary": report_df}, str(tmp_path), AS_OF)
    )

    expected = [list(map(str, record)) for record in records]
    exported_rows = []
    for file in sorted(folder.rglob("*.csv")):
        with file.open(encoding="utf-8", newline="") as csv_file:
            header, *rows = csv.reader(csv_file)
        assert header == list(HEADERS["city_summary"].values())
        exported_rows += rows
    assert exported_rows == expected
    assert folder.parent.name.endswith("20240315")
    cells_df = read_cells(spark, str(tmp_path), AS_OF).orderBy("row_no", "column_no")
    assert [row.cell for row in cells_df.collect()] == [
        cell for record in expected for cell in record
    ]


def test_display_rounds_numbers_truncates_timestamps_and_preserves_identifiers(spark):
    df = spark.createDataFrame(
        [(Decimal("2.50"), 1.5, datetime(2024, 3, 10, 23, 59))],
        "amount decimal(22,2), code double, time timestamp_ntz",
    )
    formatted_df = format_for_display(df, {"amount": "金额"}, identifiers=["code"])
    assert formatted_df.columns == ["金额", "code", "time"]
    assert collect_tuples(formatted_df) == [("3", "1.5", "2024-03-10")]


def test_archive_is_sorted_by_timestamp_and_rerun_drops_stale_partitions(
    spark, tmp_path, tables
):
    with configured(spark, NO_COALESCE_CONF):
        stored = read_in_file_order(archive_detail(tables, str(tmp_path)))
    assert stored["line_no"].to_pylist() == list(range(1, 21))
    assert stored["ordered_at"].to_pylist() == sorted(stored["ordered_at"].to_pylist())
    assert set(DETAIL_COLUMNS) < set(stored.column_names)

    march_df = tables.rewards.where("month(create_time) = 3")
    archive_detail(tables.replacing(rewards=march_df), str(tmp_path))
    months_df = (
        read_published(spark, str(tmp_path)).groupBy("archive_month").max("line_no")
    )
    assert collect_tuples(months_df) == [("2024-03", 17)]


def test_backfill_hides_uncommitted_snapshot_and_resumes_from_failed_date(
    spark, tmp_path, source, tables
):
    snapshots = Snapshots(spark, str(tmp_path))
    dates = [date(2024, 3, day) for day in (13, 14, 15)]
    with stopping_at_commit("2024-03-14"), pytest.raises(Stopped):
        backfill_city_summary(tables, snapshots, dates[0], dates[-1])
    published_dates_df = (
        read_report(spark, str(tmp_path), "city_summary").select("as_of").distinct()
    )
    assert collect_tuples(published_dates_df) == [(dates[0],)]

    assert backfill_city_summary(tables, snapshots, dates[0], dates[-1]) == dates[1:]
    assert backfill_city_summary(tables, snapshots, dates[0], dates[-1]) == []
    reference_sql = f"FROM ({build_definition_sql('cities_by_run_date')}) WHERE day(as_of) BETWEEN 13 AND 15"
    assert_same_rows(
        read_report(spark, str(tmp_path), "city_summary"),
        run_sql(reference_sql, source),
    )


def test_restores_point_in_time_ledger_from_version_history(spark):
    changes = [
        make_change_record(
            1, "update", "2024-03-16 23:59:59", make_ledger_entry(1, reward=7)
        ),
        make_change_record(2, "delete", "2024-03-17 00:00:00", {"reward_id": 1}),
        make_change_record(
            3, "insert", "2024-03-18 12:00:00", make_ledger_entry(1, reward=9)
        ),
    ]
    history_df = build_version_history(
        create_df(spark, "rewards", [make_ledger_entry(1)]),
        create_df(spark, "reward_changes", changes * 2),
    ).checkpoint()
    restored = [
        collect_tuples(get_ledger_as_of(history_df, date(2024, 3, day))[["reward"]])
        for day in range(16, 20)
    ]
    assert restored == [[(500,)], [(7,)], [], [(9,)]]
