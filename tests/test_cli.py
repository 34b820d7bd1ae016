"""Tests for the CLI and its settings file."""

import uuid
from datetime import date

import pytest

from tests.ledgers import build_example_tables
from tests.support import assert_matches_reference, collect_tuples, write_tables
from vouchbook.cli import main
from vouchbook.jobs.daily_report import read_report, read_reports, run_daily_report
from vouchbook.settings import Settings
from vouchbook.sources.tables import Tables, read_table
from vouchbook.storage.versions import read_published


@pytest.fixture
def source(tmp_path):
    return write_tables(tmp_path / "tables", **build_example_tables())


def test_daily_report_loads_rules_and_lists_from_settings(spark, tmp_path, source):
    settings_path = tmp_path / "settings.toml"
    output = str(tmp_path / "reports")
    settings_path.write_text("""
        [rules]
        active_threshold = 2
        [lists]
        manager_roster = ["m2"]
        excluded_cities = []
        """)
    options = ["--source", source, "--settings", str(settings_path), "--output", output]
    main(
        [
            "daily-report",
            *options,
            "--as-of",
            "2024-03-15",
            "--export-to",
            str(tmp_path),
        ]
    )
    scorecard_df = read_report(spark, output, "manager_scorecard")
    assert collect_tuples(
        scorecard_df["manager_name", "mtd_referrers", "mtd_active"]
    ) == [("m2", 2, 1)]
    assert (
        len({file.parent for file in (tmp_path / "reports_20240315").rglob("*.csv")})
        == 3
    )


def test_runs_query_by_name(spark, tmp_path, source, capsys):
    main(["list-queries"])
    assert "orphan_references" in capsys.readouterr().out
    main(
        [
            "query",
            "orphan_references",
            "--source",
            source,
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert read_published(spark, str(tmp_path / "out")).count() == 6


@pytest.mark.parametrize(
    ("command", "committed"),
    [
        ("backfill --first 2024-03-01 --last 2024-03-02", {"2024-03-01", "2024-03-02"}),
        ("archive", {"out"}),
        (
            "refresh-detail --as-of 2024-03-15",
            {"ledger", "orders", "detail", "tallies", "summary"},
        ),
        ("repair", {"ledger", "orders", "detail", "stale", "missing"}),
        ("import-text --strict", {"out"}),
        ("stream quick-cancellations --landing {source}/rewards*", {"table", "memory"}),
    ],
)
def test_each_job_commits_its_output(
    spark, tmp_path, source, capsys, command, committed
):
    output = tmp_path / "out"
    main(
        [
            *command.format(source=source).split(),
            "--source",
            source,
            "--output",
            str(output),
        ]
    )
    assert {
        commit_dir.parent.name for commit_dir in output.rglob("_commits")
    } == committed
    capsys.readouterr()
    main(["list-unused", str(output)])
    assert capsys.readouterr().out == ""


def test_daily_report_reads_jdbc_tables_and_configured_lists(spark, tmp_path, source):
    url = f"jdbc:derby:memory:{uuid.uuid4().hex}"
    settings_path = tmp_path / "settings.toml"
    output = str(tmp_path / "reports")
    for name in ("rewards", "users", "referrers", "cities"):
        read_table(spark, source, name).write.jdbc(f"{url};create=true", f"shop_{name}")
    settings_path.write_text(f"""
        database.url = "{url}"
        [tables]
        rewards.table = "shop_rewards"
        users.table = "shop_users"
        referrers.table = "shop_referrers"
        cities.table = "shop_cities"
        [lists]
        override_orders = ["X"]
        excluded_cities = ["Cedar"]
        manager_roster = ["m1", "m2", "m4"]
        """)
    main(
        [
            "daily-report",
            "--settings",
            str(settings_path),
            "--output",
            output,
            "--as-of",
            "2024-03-15",
        ]
    )
    assert_matches_reference(read_reports(spark, output), "daily_report_run", source)


def test_query_rejects_unsupported_as_of(spark, source):
    with pytest.raises(SystemExit, match="takes no --as-of"):
        main(
            ["query", "orphan_references", "--source", source, "--as-of", "2024-03-15"]
        )


def test_date_dependent_query_requires_as_of(spark, source):
    with pytest.raises(SystemExit, match="needs --as-of"):
        main(["query", "city_summary", "--source", source])


def test_dispositions_match_daily_report_with_custom_keywords(spark, tmp_path, source):
    settings_path = tmp_path / "settings.toml"
    output = str(tmp_path / "out")
    settings_path.write_text('rules.reversal_keywords = ["refund"]')
    options = ["--source", source, "--settings", str(settings_path), "--output", output]
    main(["query", "ledger_row_disposition", *options])
    dispositions = {
        row.reward_id: row for row in read_published(spark, output).collect()
    }
    tables = Tables.from_parquet(spark, source)
    rules = Settings.load(str(settings_path)).rules
    run = run_daily_report(tables, str(tmp_path / "reports"), date(2024, 3, 15), rules)
    assert dispositions[11].disposition == "reported"
    assert (
        sum(row.detail_rows for row in dispositions.values()) == run.detail_rows == 21
    )


def test_case_insensitive_report_ignores_code_casing(spark, tmp_path, source):
    example_tables = build_example_tables()
    output = str(tmp_path / "reports")
    for row in example_tables["rewards"][::2]:
        for field in ("order_num", "order_type", "record_type", "status"):
            row[field] = row[field] and row[field].swapcase()
    options = [
        "--source",
        write_tables(tmp_path / "miscased", **example_tables),
        "--output",
        output,
    ]
    main(["daily-report", *options, "--as-of", "2024-03-15", "--case-blind"])
    assert_matches_reference(read_reports(spark, output), "daily_report_run", source)
