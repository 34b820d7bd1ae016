"""Input table schemas and schema validation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


class SchemaMismatchError(ValueError):
    """Raised when an expected column is missing from a source or has the wrong type."""


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns with the given names and types."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Ledger entry columns, excluding the id.
ENTRY_FIELDS: dict[str, DataType] = {
    "order_num": StringType(),
    "openid": StringType(),
    "invitee_openid": StringType(),
    "biz_manager": StringType(),
    "reward_city_id": LongType(),
    "order_amount": LongType(),
    "reward": LongType(),
    "create_time": TimestampNTZType(),
    "order_type": StringType(),
    "channel_level": StringType(),
    "record_type": StringType(),
    "status": StringType(),
    "adjust_reasons": StringType(),
    "is_deleted": IntegerType(),
}

# CDC metadata columns that precede the row's own columns in a change feed.
_CHANGE_FIELDS: dict[str, DataType] = {
    "change_id": LongType(),
    "change_type": StringType(),
    "changed_at": TimestampNTZType(),
}

# Maps each lookup table to its change feed.
LOOKUP_FEEDS = {
    "users": "user_changes",
    "referrers": "referrer_changes",
    "cities": "city_changes",
    "override_orders": "override_changes",
}

SCHEMAS: dict[str, StructType] = {
    "rewards": build_schema(reward_id=LongType(), **ENTRY_FIELDS),
    "reward_changes": build_schema(
        **_CHANGE_FIELDS, reward_id=LongType(), **ENTRY_FIELDS
    ),
    "reward_dump": build_schema(
        line_id=LongType(), **dict.fromkeys(ENTRY_FIELDS, StringType())
    ),
    "users": build_schema(
        openid=StringType(), nick_name=StringType(), phone_num=StringType()
    ),
    "referrers": build_schema(
        openid=StringType(), city_id=LongType(), create_time=TimestampNTZType()
    ),
    "cities": build_schema(id=LongType(), city_name=StringType()),
    "city_rules": build_schema(
        city_name=StringType(), charge_to=StringType(), is_excluded=BooleanType()
    ),
    "override_orders": build_schema(order_num=StringType()),
    "manager_roster": build_schema(manager_name=StringType()),
}
SCHEMAS |= {
    feed: StructType([*build_schema(**_CHANGE_FIELDS), *SCHEMAS[table]])
    for table, feed in LOOKUP_FEEDS.items()
}


def validate_schema(
    actual_schema: StructType, expected_schema: StructType, source: str
) -> None:
    """Raise if an expected column is missing or has the wrong type. Extra columns are allowed.

    Column names are matched case-insensitively, since databases differ in how they fold case.
    """
    actual_types = {field.name.lower(): field.dataType for field in actual_schema}
    errors = []
    for field in expected_schema:
        actual_type = actual_types.get(field.name.lower())
        if actual_type is None:
            errors.append(f"{field.name} is missing")
        elif actual_type != field.dataType:
            expected_type = field.dataType.simpleString()
            errors.append(
                f"{field.name} is {actual_type.simpleString()}, not {expected_type}"
            )
    if errors:
        raise SchemaMismatchError(f"{source}: {'; '.join(errors)}")


def conform_to_schema(
    df: DataFrame, expected_schema: StructType, source: str
) -> DataFrame:
    """Validate ``df`` against a schema and select that schema's columns, using its casing."""
    validate_schema(df.schema, expected_schema, source)
    return df.select(*expected_schema.names).toDF(*expected_schema.names)
