"""Tests for reading from Parquet, lists, text and a relational database."""

import uuid
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import make_ledger_entry, create_df, collect_tuples
from vouchbook.sources.lists import tables_from_lists
from vouchbook.sources.schemas import SCHEMAS, SchemaMismatchError
from vouchbook.sources.tables import read_table
from vouchbook.sources.text_import import (
    TimestampParseError,
    import_lines,
    read_accepted,
    read_quarantine,
)

LEDGER = [
    make_ledger_entry(
        -(2**40), "2024-03-10 02:30:00.000001", order_num="007", reward=2**63 - 1
    ),
    make_ledger_entry(1, None, order_num="", status="deleted ", reward_city_id=None),
    make_ledger_entry(2, adjust_reasons=' 长"\n🛵' * 20_000, reward_city_id=40),
    {"reward_id": 2**40},
]


@pytest.mark.parametrize(
    ("columns", "complaint"),
    [
        ({"id": [1]}, "city_name is missing"),
        ({"id": ["1"], "city_name": ["Alder"]}, "id is string, not bigint"),
    ],
)
def test_read_table_rejects_missing_column_or_wrong_type(
    spark, tmp_path, columns, complaint
):
    pq.write_table(pa.table(columns), tmp_path / "cities.parquet")
    with pytest.raises(SchemaMismatchError, match=complaint):
        read_table(spark, str(tmp_path), "cities")


def test_read_table_resolves_columns_by_name_and_ignores_extras(spark, tmp_path):
    arrow_table = pa.table({"note": ["x"], "CITY_NAME": ["Alder"], "id": [1]})
    pq.write_table(arrow_table, tmp_path / "cities.parquet")
    cities_df = read_table(spark, str(tmp_path), "cities")
    assert (cities_df.columns, collect_tuples(cities_df)) == (
        ["id", "city_name"],
        [(1, "Alder")],
    )


def test_builds_rule_tables_from_lists(spark):
    tables = tables_from_lists(
        spark,
        override_orders=[],
        excluded_cities=["A", "B"],
        charge_to={"B": "X", "C": "Y"},
    )
    assert {name: collect_tuples(df) for name, df in tables.items()} == {
        "override_orders": [],
        "city_rules": [("A", None, True), ("B", "X", True), ("C", "Y", False)],
    }


def test_import_quarantines_malformed_lines_and_strict_failure_publishes_nothing(
    spark, tmp_path
):
    # The second and third lines are intentionally malformed.
    lines = [
        {
            "line_id": 1,
            "reward": " +5 ",
            "create_time": "2024-03-01",
            "status": " paid",
        },
        {"line_id": 2, "reward": "5.0", "order_amount": "9", "is_deleted": "no"},
        {"line_id": 3, "create_time": "01/03/2024"},
    ]
    dump_df = create_df(spark, "reward_dump", lines)
    output_path = str(tmp_path)
    counts = import_lines(dump_df.where("line_id < 3"), output_path, strict=True)
    assert counts == {"accepted": 1, "quarantined": 1}
    with pytest.raises(TimestampParseError):
        import_lines(dump_df, output_path, strict=True)

    accepted_df = read_accepted(spark, output_path)
    assert accepted_df.schema.fields[1:] == SCHEMAS["rewards"].fields[1:]
    values_df = accepted_df["reward", "create_time", "status"]
    assert collect_tuples(values_df) == [(5, datetime(2024, 3, 1), " paid")]
    quarantine_df = read_quarantine(spark, output_path)[
        "original.reward", "order_amount", "bad_fields"
    ]
    assert collect_tuples(quarantine_df) == [("5.0", 9, "is_deleted,reward")]
