"""Preprocessing pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the source directory. All stages
except the last preserve the input columns and keep ``n_chars`` in sync with ``text``. Documents
that a stage reduces to whitespace are dropped. Edge cases are handled as described in
``vouchbook.llm``; the first stage filters out empty and null texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, size, struct

from vouchbook.llm.corpus import named, workspace
from vouchbook.llm.line_dedup import dedup_lines
from vouchbook.llm.near_dedup import drop_near_duplicates
from vouchbook.llm.quality import apply_rules
from vouchbook.llm.queries import packing_layout
from vouchbook.llm.suffix_dedup import dedup_byte_strings


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that fail any quality rule."""
    return _unnest_columns(apply_rules(_nest_columns(docs)).where("kept"))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line in the corpus."""
    return _apply_text_removals(dedup_lines(_nest_columns(docs)), "removed_lines")


def minhash_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster."""
    return drop_near_duplicates(docs).select(*map(named, docs.columns))


def suffix_array_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove long substrings that also occur earlier in the corpus."""
    return _apply_text_removals(
        dedup_byte_strings(_nest_columns(docs)), "removed_spans"
    )


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and assign each chunk a position in a training sequence."""
    return packing_layout(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("minhash_dedup", minhash_dedup),
    ("suffix_array_dedup", suffix_array_dedup),
    ("best_fit_packing", best_fit_packing),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, staging intermediate data as Parquet in shared storage."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    staged = None
    *cleaning_stages, (_, last_stage) = STAGES
    with workspace(spark, "corpus") as scratch:
        for _, stage in cleaning_stages:
            staged = scratch.stage(stage(spark, docs, sf_dir), replaces=staged)
            docs = staged.rows
        # Packing persists the data its result depends on, so the workspace is safe to clean up.
        return last_stage(spark, docs, sf_dir)


def _nest_columns(docs: DataFrame) -> DataFrame:
    """Nest the input columns in a struct so operator output columns cannot overwrite them."""
    row_struct = struct(*map(named, docs.columns)).withField("text", lit(""))
    return docs.select("doc_id", "text", row_struct.alias("row"))


def _unnest_columns(df: DataFrame) -> DataFrame:
    return df.select(col("row").withField("text", col("text")).alias("row")).select(
        "row.*"
    )


def _apply_text_removals(df: DataFrame, removals_col: str) -> DataFrame:
    """Return documents with their updated text, dropping any that the removals left blank."""
    docs = _unnest_columns(
        df.where((size(removals_col) == 0) | col("text").rlike(r"\S"))
    )
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", length("text").cast("long"))
