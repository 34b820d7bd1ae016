"""Predefined queries over a directory of ``documents``, ``labels`` and ``embeddings`` in Parquet.

Each query applies one operator with its default parameters to a whole table. Tokenizer files are
read from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import operator
import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, regexp_replace, sha2, trim

from vouchbook.llm import neighbours, sentence_pieces
from vouchbook.llm.corpus import sanitized_text
from vouchbook.llm.language import identify_language, train_language_filters
from vouchbook.llm.line_dedup import dedup_lines
from vouchbook.llm.near_dedup import near_duplicate_groups
from vouchbook.llm.packing import pack, tokenize_and_chunk
from vouchbook.llm.quality import BASE_RULES, apply_rules
from vouchbook.llm.substring_dedup import dedup_passages
from vouchbook.llm.suffix_dedup import dedup_byte_strings
from vouchbook.llm.toxicity import score_toxicity, train_toxicity

_BASE_MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_REMOVED_LENGTH_SQL = (
    "aggregate(removed_spans, 0L, (total, span) -> total + span.end - span.start)"
)
_TOXICITY_THRESHOLD = 0.3
_END_OF_DOCUMENT = 1


def quality_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's base quality measures with ``base_failed`` and ``kept`` flags."""
    evaluated_df = apply_rules(_read_texts(spark, source_dir), report=_BASE_MEASURES)
    measures = {name: col(name) for name in _BASE_MEASURES}
    base_failed = reduce(operator.or_, (rule.rejects(measures) for rule in BASE_RULES))
    return evaluated_df.select(
        "doc_id", *_BASE_MEASURES, base_failed.alias("base_failed"), "kept"
    )


def nearest_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """Search all vectors for the five nearest neighbours of each one with an id divisible by 50."""
    vectors = spark.read.parquet(f"{source_dir}/embeddings.parquet")
    queries = vectors.where("vec_id % 50 = 0")
    index = neighbours.build_index(vectors)
    return neighbours.search(
        index, queries, neighbours.choose_probes(index, queries).probes
    )


def sentence_piece_round_trip(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document with SentencePiece and check whether decoding restores its text."""
    model_path = _get_tokenizer_path(tokenizer_dir, "piece_bpe_32k.model")
    return sentence_pieces.encode(
        _read_texts(spark, source_dir), model_path, verify=True
    ).selectExpr(
        "doc_id",
        "bigint(coalesce(array_size(ids), 0)) AS n_tokens",
        "ids",
        "round_trips",
    )


def substring_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove 13-word passages seen in earlier documents; return counts and the kept text's hash."""
    normalised_text = trim(regexp_replace(sanitized_text(), r"\s{2,}|[\t-\r]", " "))
    return dedup_passages(_read_texts(spark, source_dir)).select(
        "doc_id",
        "n_words",
        expr(_REMOVED_LENGTH_SQL).alias("n_removed"),
        sha2(normalised_text, 256).alias("kept_sha256"),
    )


def line_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line in the corpus."""
    return dedup_lines(_read_texts(spark, source_dir)).selectExpr(
        "doc_id", "bigint(size(removed_lines)) AS n_removed", "removed_lines", "text"
    )


def minhash_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group near-duplicate documents and flag the one to keep in each group."""
    return near_duplicate_groups(_read_texts(spark, source_dir))


def toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the 25% holdout set's labels."""
    docs = _read_texts(spark, source_dir)
    model = train_toxicity(
        docs, spark.read.parquet(f"{source_dir}/labels.parquet").where(~_is_held_out())
    )
    predicted = (col("score") >= _TOXICITY_THRESHOLD).cast("int")
    return score_toxicity(docs, model).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def language_id(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% holdout set."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    filters = train_language_filters(docs.where(~_is_held_out()))
    return identify_language(docs.select("doc_id", "text"), filters).select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score"
    )


def suffix_array_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove 100-byte substrings that also start earlier; return counts and the kept bytes' hash."""
    return dedup_byte_strings(_read_texts(spark, source_dir)).selectExpr(
        "doc_id",
        f"length(kept_bytes) + {_REMOVED_LENGTH_SQL} AS n_bytes",
        f"{_REMOVED_LENGTH_SQL} AS n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def best_fit_packing(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document chunks into 4,096-token training sequences and return each chunk's position."""
    return packing_layout(_read_texts(spark, source_dir), tokenizer_dir)


def packing_layout(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return the packing layout of ``docs``. Checksums replace token ids to avoid shuffling ids."""
    tokenizer_path = _get_tokenizer_path(tokenizer_dir, "word_bpe_49k.json")
    chunks_df = tokenize_and_chunk(docs, tokenizer_path, _END_OF_DOCUMENT, by_word=True)
    return pack(chunks_df.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def _read_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/documents.parquet").select(
        "doc_id", "text"
    )


def _is_held_out() -> Column:
    return expr("crc32(string(doc_id)) % 4 <=> 2")


def _get_tokenizer_path(tokenizer_dir: str | None, filename: str) -> str:
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"give the folder that holds {filename}, or set TOKENIZER_DIR")
    return os.path.join(tokenizer_dir, filename)
