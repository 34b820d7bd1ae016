"""Column and DataFrame helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    max_by,
    struct,
    to_json,
    transform,
)

from vouchbook.session import SHUFFLE_CLEANUP_SETTINGS, default_settings
from vouchbook.storage.files import ManagedFolder
from vouchbook.storage.scratch import ScratchFolder, get_checkpoint_folder


def named(name: str) -> Column:
    """Return the column with this exact name, even if the name contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def columns_except(df: DataFrame, *names: str) -> list[str]:
    """Return all column names except ``names``, matched case-insensitively as in Spark."""
    excluded = {name.lower() for name in names}
    return [name for name in df.columns if name.lower() not in excluded]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def text_bytes() -> Column:
    """Return ``text`` as UTF-8 bytes, treating null as empty."""
    return coalesce("text", lit("")).cast("binary")


def sanitized_text() -> Column:
    """Return ``text`` with invalid UTF-8 replaced by U+FFFD, treating null as empty."""
    return make_valid_utf8(coalesce("text", lit("")))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    Spark would otherwise evaluate it at every reference, and once per element inside a lambda.
    """
    return transform(array(value), func)[0]


def deduplicate_by_id(
    df: DataFrame, id_col: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Keep the row with the greatest ``content_col`` value per id, and all rows with a null id.

    Ids are counted first to avoid shuffling the full rows when there are no duplicates.
    """
    with_id_df = df.where(col(id_col).isNotNull())
    if with_id_df.groupBy(id_col).count().where("count > 1").isEmpty():
        return df
    row = struct(*map(named, df.columns))
    max_row = max_by(row, struct(content_col, to_json(row))).alias("row")
    deduplicated_df = with_id_df.groupBy(id_col).agg(max_row).select("row.*")
    return deduplicated_df.union(df.where(col(id_col).isNull()))


def aggregate_by_document(df: DataFrame, agg_expr: Column) -> DataFrame:
    """Aggregate to one row per document.

    Repartitions first, because map-side partial aggregation saves nothing when collecting lists.
    """
    return df.repartition("doc_id").groupBy("doc_id").agg(agg_expr)


def join_annotations(
    docs: DataFrame, annotations_df: DataFrame, how: str = "left", on: str = "doc_id"
) -> DataFrame:
    """Join documents to a much narrower DataFrame with at most one row per document.

    A shuffle hash join with the annotations as the build side streams the texts without sorting.
    """
    return docs.join(annotations_df.hint("shuffle_hash"), on, how)


@contextmanager
def workspace(spark: SparkSession, purpose: str) -> Iterator[ScratchFolder]:
    """Yield a scratch folder for an operator, with shuffle file cleanup enabled for each step."""
    with default_settings(spark, SHUFFLE_CLEANUP_SETTINGS), ScratchFolder(
        spark, purpose
    ) as scratch:
        yield scratch


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    The files are kept until the application exits, so a returned result can depend on them.
    """
    spark = df.sparkSession
    folder = ManagedFolder(spark, get_checkpoint_folder(spark), purpose)
    df.write.parquet(folder.root)
    folder.remove_at_exit()
    return spark.read.schema(df.schema).parquet(folder.root)
