"""Blocking keys such that any two distinct, similar lines share a bucket. DataFrame functions only.

The longer line of a pair determines the blocking strategy:

- If it allows one edit, the two lines are equal after deleting at most one word from each.
- Otherwise prefix filtering applies. A line's *tokens* are its word bigrams, sorted in a global
  order. An edit destroys at most two bigrams, so a line's length bounds how many of its tokens can
  be missing from a similar line. The first common token is at most that many positions after the
  first token of each line, so every token in this prefix is a bucket key.
- If over half of the words may be edited, no bigram is sure to survive, so unigrams are used.

This holds for any token order, and hash collisions only add candidates. Rare words sort first so
that unrelated lines seldom share a bucket. False positives still grow quadratically with the
corpus, so each line carries a short *sketch* that is used to prune them before anything is written.

Lines that quote the same passage easily pass that filter. The lines that remain in a bucket
therefore get a *fine sketch*, which is wider and also counts repeated words.

A frequently quoted passage has rare words too, so all lines that quote it share buckets. Before
pairwise comparison, lines are therefore rebucketed with their tokens ordered by exact frequency.
The passage's tokens then sort last, and are bucket keys only for lines that consist mostly of it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    explode_outer,
    expr,
    get,
    lit,
    pmod,
    row_number,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    split,
    transform,
    when,
    zip_with,
)

from vouchbook.llm.buckets import deduplicate_buckets, filter_multi_component_buckets
from vouchbook.llm.corpus import join_annotations
from vouchbook.operators.joins import union_by_name
from vouchbook.storage.scratch import ScratchFolder

# Number of hash slots for counting word frequencies, independent of the vocabulary size.
_HASH_SLOTS = 1 << 18
# Bit offset of the frequency grade in a word's rank. Leaves headroom to sum two ranks.
_GRADE_SHIFT = 54
# Buckets are shuffled in this many passes, so only one pass's shuffle data is on disk at a time.
_PARTS = 6
# Maximum size of a regrouped bucket searched by one task. Larger ones go whole to pivots and tiles.
_SEARCHED_MEMBERS = 4096
# At or above this similarity threshold, similar lines are guaranteed to share a bigram.
_PAIRS_FROM_PERCENT = 50

# Sketch columns: a line's word count, and parity bits of which each distinct word flips one.
SKETCH = ("length", *(f"parity_{i}" for i in range(3)))
FINE_SKETCH = ("length", *(f"fine_parity_{i}" for i in range(16)))


def parity_aggregates(
    hash_col: str, sketch_cols: Sequence[str] = SKETCH, flip_mask: str = "1L"
) -> list[Column]:
    """Build the aggregates that compute a sketch's parity bits from 64-bit hashes of distinct words.

    Each word flips the bits set in ``flip_mask``, rotated to a position derived from its hash.
    """
    parity_cols = sketch_cols[1:]
    col_index = f"pmod(shiftright({hash_col}, 38), {len(parity_cols)})"
    bit = f"int(shiftright({hash_col}, 32) & 63)"
    rotated = (
        f"shiftleft({flip_mask}, {bit}) | shiftrightunsigned({flip_mask}, 64 - {bit})"
    )
    return [
        expr(f"bit_xor(if({col_index} = {i}, {rotated}, 0L)) AS {name}")
        for i, name in enumerate(parity_cols)
    ]


def compute_fine_sketches(lines: DataFrame) -> DataFrame:
    """Compute the fine sketch of each line. Requires an ``id`` and a ``words`` array.

    Each of a word's first 64 occurrences flips a different bit.
    """
    hashes = expr("sort_array(transform(words, word -> xxhash64(word))) AS hashes")
    run_ends = (
        "filter(sequence(1, size(hashes)), n -> NOT hashes[n - 1] <=> get(hashes, n))"
    )
    occurrences = "stop - coalesce(get(ends, place - 1), 0)"
    return (
        lines.select("id", hashes)
        .selectExpr("*", "size(hashes) AS length", f"{run_ends} AS ends")
        .selectExpr("*", "posexplode_outer(ends) AS (place, stop)")
        .withColumn("word", expr("hashes[stop - 1]"))
        .withColumn(
            "flips", expr(f"shiftrightunsigned(-1L, 64 - least({occurrences}, 64))")
        )
        .groupBy("id", "length")
        .agg(*parity_aggregates("word", FINE_SKETCH, "flips"))
    )


def may_be_similar(
    left: str, right: str, min_percent: int, sketch_cols: Sequence[str] = SKETCH
) -> Column:
    """Build a predicate for whether lines of two aliased tables may be similar, given their sketches.

    Inserting or deleting a word flips at most one sketch bit, and substituting one at most two.
    """
    max_edits = _max_edits_sql(f"greatest({left}.length, {right}.length)", min_percent)
    length_diff = f"abs({left}.length - {right}.length)"
    hamming = " + ".join(
        f"bit_count({left}.{name} ^ {right}.{name})" for name in sketch_cols[1:]
    )
    return expr(
        f"{length_diff} <= {max_edits} AND {hamming} + {length_diff} <= 2 * {max_edits}"
    )


def word_commonness(lines: DataFrame) -> bytes:
    """Return each hash slot's frequency grade: the quantised log count of its word ``hashes``."""
    words = lines.select(explode("hashes").alias("word"))
    counts = words.groupBy(_hash_slot(col("word")).alias("slot")).count()
    slots_by_grade = counts.groupBy(expr("int(2 * log2(count)) + 1")).agg(
        collect_list("slot")
    )
    slot_grades = bytearray(_HASH_SLOTS)
    for grade, slots in slots_by_grade.collect():
        for slot in slots:
            slot_grades[slot] = grade
    return bytes(slot_grades)


def with_pigeonhole_keys(lines: DataFrame, min_percent: int) -> DataFrame:
    """Add an array of bucket ``keys`` to materialised lines with ``length`` and word ``hashes``."""
    if min_percent == 100:
        return lines.withColumn("keys", array().cast("array<long>"))
    slot_grades = word_commonness(lines)
    one_edit_length, two_edit_length = (
        _min_length_for_edits(edits, min_percent) for edits in (1, 2)
    )
    is_short = col("length").between(one_edit_length - 1, two_edit_length - 1)
    may_match_long = expr(f"length * 100L div {min_percent} >= {two_edit_length}")
    keys = concat(
        when(is_short, _one_edit_keys(one_edit_length)).otherwise(array()),
        when(may_match_long, _prefix_filter_tokens(slot_grades, min_percent)).otherwise(
            array()
        ),
    )
    ranked = lines.withColumn("ranks", _frequency_ranks(slot_grades))
    return ranked.withColumn("keys", array_distinct(keys)).drop("ranks")


def candidate_buckets(
    lines: DataFrame, min_percent: int, scratch: ScratchFolder
) -> DataFrame:
    """Stage and return the buckets with candidate pairs. Requires ``id``, a sketch and ``keys``."""
    keyed = scratch.stage(lines.select("id", *SKETCH, "keys"))
    # Keep this column order, or Spark will shuffle each side of the self-join separately.
    members = keyed.rows.select("id", *SKETCH, explode_outer("keys").alias("bucket"))
    shards = (members.where(pmod("bucket", _PARTS) == shard) for shard in range(_PARTS))
    candidates = [
        scratch.stage(_filter_with_candidate_match(shard, min_percent)).rows
        for shard in shards
    ]
    return scratch.stage(
        deduplicate_buckets(union_by_name(*candidates)), replaces=keyed
    ).rows


def regrouped_buckets(
    words: DataFrame,
    sketches: DataFrame,
    min_percent: int,
    scratch: ScratchFolder,
    lines: DataFrame,
) -> DataFrame:
    """Compute ``rarest_token_buckets`` and drop members with no candidate in another component.

    Oversized buckets are passed through unfiltered.
    """
    members = scratch.stage(rarest_token_buckets(words, min_percent, lines)).rows
    is_oversized = col("size") > _SEARCHED_MEMBERS
    sketched = join_annotations(members.where(~is_oversized), sketches, "inner", "id")
    candidates = _filter_with_candidate_match(
        sketched, min_percent, "component", FINE_SKETCH
    )
    return union_by_name(
        candidates, members.where(is_oversized).select(*candidates.columns)
    )


def rarest_token_buckets(
    words: DataFrame, min_percent: int, lines: DataFrame
) -> DataFrame:
    """Bucket ``lines`` (``id``, ``component``, ``weight``) by the rarest tokens in their ``words``.

    Any two similar lines in different components share a bucket. Tokens found in only one component
    sort first and need no bucket, so token positions are counted from the most frequent end.
    ``size`` is an upper bound on a bucket's member count.
    """
    tokens_sql = "words"
    if min_percent >= _PAIRS_FROM_PERCENT:
        tokens_sql = "zip_with(array_prepend(words, NULL), words, (one, two) -> xxhash64(one, two))"
    tokens = (
        join_annotations(words, lines, "inner", "id")
        .selectExpr(*lines.columns, "size(words) AS length", f"{tokens_sql} AS tokens")
        .withColumn(
            "surviving",
            expr(f"size(tokens) - ({_max_missing_tokens_sql(min_percent)})"),
        )
        .select(*lines.columns, "surviving", explode_outer("tokens").alias("bucket"))
    )
    frequency_window = Window.partitionBy("id").orderBy(desc("size"), "bucket")
    return (
        filter_multi_component_buckets(tokens)
        .withColumn("place", row_number().over(frequency_window))
        .where("place >= surviving")
        .select("bucket", "size", *lines.columns)
        .distinct()
    )


def _filter_with_candidate_match(
    members: DataFrame,
    min_percent: int,
    distinct_col: str = "id",
    sketch_cols: Sequence[str] = SKETCH,
) -> DataFrame:
    """Keep members that have a candidate match in their bucket with a different ``distinct_col``.

    Both sides reuse one shuffle and the semi join stops at the first match, so a large cluster of
    near duplicates takes linear time. The merge hint prevents a broadcast, whose size Spark would
    estimate from the lines rather than from their many exploded bucket rows.
    """
    is_bucket_pair = expr(
        f"one.bucket = other.bucket AND one.{distinct_col} != other.{distinct_col}"
    )
    condition = is_bucket_pair & may_be_similar(
        "one", "other", min_percent, sketch_cols
    )
    matched = members.alias("one").join(
        members.hint("merge").alias("other"), condition, "left_semi"
    )
    return matched.selectExpr("bucket", "id", "1L AS weight")


def _hash_slot(word_hash: Column) -> Column:
    return word_hash.bitwiseAND(_HASH_SLOTS - 1)


def _max_edits_sql(length_sql: str, min_percent: int) -> str:
    return f"(bigint({length_sql}) * {100 - min_percent} div 100)"


def _max_missing_tokens_sql(min_percent: int) -> str:
    """Build SQL for how many of a line's tokens a similar line can lack, given its ``length``."""
    max_edits = _max_edits_sql("length", min_percent)
    if min_percent < _PAIRS_FROM_PERCENT:
        return max_edits
    # A line one word longer may allow another edit, but an insertion destroys only one bigram.
    return f"{max_edits} + {_max_edits_sql('length + 1', min_percent)}"


def _min_length_for_edits(edits: int, min_percent: int) -> int:
    return -(-100 * edits // (100 - min_percent))


def _frequency_ranks(slot_grades: bytes) -> Column:
    """Map each of a line's word ``hashes`` to a rank that sorts rare words first."""
    # Spark constant-folds this into one array. A list would be sent to the JVM item by item.
    grades = split(lit(",".join(map(str, slot_grades))), ",").cast("array<long>")

    def rank_word(word_hash: Column) -> Column:
        grade = shiftleft(get(grades, _hash_slot(word_hash).cast("int")), _GRADE_SHIFT)
        return grade.bitwiseOR(shiftrightunsigned(word_hash, 65 - _GRADE_SHIFT))

    return transform("hashes", rank_word)


def _prefix_filter_tokens(slot_grades: bytes, min_percent: int) -> Column:
    """Select a line's rarest tokens, one more than can be missing from a similar line."""
    tokens = col("ranks")
    max_missing = _max_missing_tokens_sql(min_percent)
    if min_percent >= _PAIRS_FROM_PERCENT:
        # Pad both ends of the line with a sentinel that ranks as a very frequent word.
        sentinel = lit(max(slot_grades) << _GRADE_SHIFT).cast("long")

        def rank_bigram(first: Column, second: Column) -> Column:
            # XOR one side so that (a, b) and (b, a) get different ranks.
            flipped = coalesce(second, sentinel).bitwiseXOR((1 << _GRADE_SHIFT) // 3)
            return coalesce(first, sentinel) + flipped

        # The bigram ranks are non-nullable, so Spark sorts them unboxed.
        tokens = zip_with(concat(array(sentinel), tokens), tokens, rank_bigram)
    return F.slice(sort_array(tokens), 1, expr(f"int({max_missing} + 1)"))


def _one_edit_keys(min_length: int) -> Column:
    """Hash the full line and, if it has at least ``min_length`` words, each one-word deletion."""
    positions = f"sequence(if(length < {min_length}, length, 0), length)"
    remaining = "concat(slice(hashes, 1, place), slice(hashes, place + 2, length))"
    return expr(f"transform({positions}, place -> xxhash64({remaining}))")
