"""Remove exact and near-duplicate lines across the corpus, using only DataFrame functions.

Each line is normalised to lowercase words, with punctuation removed and every number replaced by
the same placeholder. Boilerplate therefore matches regardless of dates and counters, although a
number still counts as a word that another line may lack. Identical normalised lines form one
*variant*. Each variant gets a SimHash of its distinct words, split into blocks. By the pigeonhole
principle, hashes whose Hamming distance is less than the number of blocks match in a whole block;
many more distant hashes do too. Variants with a matching block are linked if their word-level edit
similarity meets the threshold.

If every word contributed to every bit, changing one word would flip a few bits in each block. The
SimHash therefore uses a sparse projection (Li, Hastie and Church, "Very Sparse Random Projections",
2006) with block-aligned zeros: a word contributes to all bits of a block or to none, so an edit
only affects the blocks that the edited words contribute to.

Similar lines, especially short ones, can still differ in every block. Variants are therefore also
compared within the buckets from ``line_keys``, which have no false negatives. The result matches
an all-pairs comparison of the lines.

Texts are tokenized once. All later steps operate on 64-bit word hashes.
"""

from __future__ import annotations

import operator
from collections.abc import Callable
from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    array_position,
    array_remove,
    array_union,
    call_function,
    ceil,
    char,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    decode,
    equal_null,
    explode_outer,
    expr,
    floor,
    get,
    greatest,
    levenshtein,
    lit,
    lower,
    lpad,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    reverse,
    sequence,
    size,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from vouchbook.llm.buckets import linked_components
from vouchbook.llm.corpus import (
    join_annotations,
    bind,
    deduplicate_by_id,
    aggregate_by_document,
    unique_column_name,
    materialize,
    workspace,
)
from vouchbook.llm.line_keys import (
    FINE_SKETCH,
    candidate_buckets,
    compute_fine_sketches,
    may_be_similar,
    parity_aggregates,
    regrouped_buckets,
    with_pigeonhole_keys,
)
from vouchbook.operators.joins import among, lookup
from vouchbook.session import default_settings

_SPARK_CONF = {
    # Prefer a shuffle hash join to a sort-merge join when every build-side partition fits this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # A stored word takes under three bytes as long as the file's vocabulary fits its dictionary page.
    "parquet.dictionary.page.size": str(8 << 20),
}
_TILE_SIDE = 32
# Lines quoting the same passage share dozens of buckets. The buckets already cover every similar
# pair, so merging them adds no edges.
_POOL_BUCKETS = True
# Chunk sizes, in words, for the initial chunk-wise comparison of long lines.
_PIECE_WORDS = (32, 512)

# A single sum accumulates the votes for eight SimHash bits, packed into signed lanes of a long.
_LANE_COUNT, _LANE_BITS = 8, 6
_LANE_MASK = sum(1 << lane * _LANE_BITS for lane in range(_LANE_COUNT))
_MAX_BLOCK_BITS = _LANE_COUNT * _LANE_BITS
# Words are hashed onto a ring of this size, and each block uses the words on one arc of it.
_HASH_RING_SIZE = 1 << 32
# Variants are keyed by two hashes, so collisions are negligible even in very large corpora.
_VARIANT_KEY = ["digest", "checksum"]

# The Unicode supplementary planes, used to encode words as single characters for ``levenshtein``.
_FIRST_CHARACTER, _CHARACTERS = 0x10000, 0x100000


def dedup_lines(
    docs: DataFrame, min_percent: int = 80, blocks: int = 6, block_bits: int = 32
) -> DataFrame:
    """Keep the first line, by ``doc_id`` and position, in each connected component of similar lines.

    Returns the documents with the duplicates removed from ``text`` and their zero-based line numbers
    in ``removed_lines``. Lines are delimited by ``\\n``. Lines without letters are always kept, null
    text stays null, and a text with all its lines removed becomes empty.

    Args:
        min_percent: Similarity threshold. Lines are linked if their word-level edit distance is at
            most ``100 - min_percent`` percent of the longer line's length.
        blocks: The number of SimHash blocks. Affects performance, not which lines are removed.
        block_bits: Bits per block. Unrelated lines should rarely share a block, so keep
            ``2 ** block_bits`` well above the number of distinct lines.
    """
    if not (0 < min_percent <= 100 and 0 < blocks <= 128):
        raise ValueError("need min_percent from 1 to 100, and 1 to 128 blocks")
    if block_bits not in range(_LANE_COUNT, _MAX_BLOCK_BITS + 1, _LANE_COUNT):
        raise ValueError(
            f"block_bits must be a multiple of {_LANE_COUNT}, up to {_MAX_BLOCK_BITS}"
        )
    spark = docs.sparkSession
    docs = deduplicate_by_id(docs)
    texts = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    block_cols = [f"block_{index}" for index in range(blocks)]
    with default_settings(spark, _SPARK_CONF), workspace(spark, "lines") as scratch:
        hashed = _compute_line_simhashes(texts, block_cols, block_bits)
        variants = scratch.stage(
            hashed.withColumn("id", monotonically_increasing_id())
        ).rows
        keyed = with_pigeonhole_keys(variants, min_percent)
        keyed = keyed.withColumn("keys", concat(_block_keys(block_cols), "keys"))
        members = candidate_buckets(keyed, min_percent, scratch)
        candidates = among(variants, members.select("id").distinct())
        words = scratch.stage(candidates.selectExpr("id", "hashes AS words")).rows
        sketches = scratch.stage(compute_fine_sketches(words)).rows

        verify_pairs = partial(_find_similar_pairs, words, sketches, min_percent)
        rebucket = partial(regrouped_buckets, words, sketches, min_percent, scratch)
        components = linked_components(
            members, verify_pairs, scratch, _TILE_SIDE, _POOL_BUCKETS, rebucket
        )
        line_numbers = collect_list("line_no").alias("first_lines")
        first_occurrences = materialize(
            aggregate_by_document(
                _find_first_occurrences(variants, components), line_numbers
            ),
            "first-lines",
        )
    return _remove_duplicate_lines(docs, first_occurrences)


def normalised_words(line: Column) -> Column:
    """Tokenize a line into lowercase words, keeping accents; each number becomes an empty word."""
    # The redundant ``[a-z]*`` is a fast path for the most common letters.
    return regexp_extract_all(lower(line), lit(r"(\p{L}[a-z]*[\p{L}\p{M}]*)|\p{N}+"), 1)


def are_similar(one: Column, other: Column, min_percent: int) -> Column:
    """Check whether two non-empty word arrays have an edit similarity of at least ``min_percent``.

    Edit distance takes quadratic time, so it is computed only when the linear-time bounds are
    inconclusive.
    """
    max_length = greatest(size(one), size(other))
    max_distance = floor(max_length * lit(100.0 - min_percent) / 100)
    hamming_distance = size(array_remove(zip_with(one, other, equal_null), True))
    common_affix_length = _common_prefix_length(one, other) + _common_prefix_length(
        reverse(one), reverse(other)
    )
    # Each edit removes at most two bigrams.
    missing_bigrams = size(array_except(_hash_bigrams(one), _hash_bigrams(other)))

    is_similar = (
        when(F.abs(size(one) - size(other)) > max_distance, False)
        .when(hamming_distance <= max_distance, True)
        .when(size(array_except(one, other)) > max_distance, False)
        .when(max_length - common_affix_length <= max_distance, True)
        .when(missing_bigrams > 2 * max_distance, False)
    )
    for chunk_size in _PIECE_WORDS:
        num_chunks = ceil(max_length / chunk_size)
        distance_func = _short_edit_distance if chunk_size < 128 else _edit_distance
        chunk_distances = zip_with(
            _split_into_chunks(one, num_chunks),
            _split_into_chunks(other, num_chunks),
            distance_func,
        )
        upper_bound = aggregate(chunk_distances, lit(0), operator.add)
        is_similar = is_similar.when(
            (num_chunks > 1) & (upper_bound <= max_distance), True
        )
    return is_similar.otherwise(_within_edit_distance(one, other, max_distance))


def _common_prefix_length(one: Column, other: Column) -> Column:
    """Return the common prefix length, in words, of two lines. The lines must differ."""
    return array_position(zip_with(one, other, equal_null), False) - 1


def _hash_bigrams(words: Column) -> Column:
    return transform(words, lambda word, index: xxhash64(word, get(words, index + 1)))


def _split_into_chunks(words: Column, num_chunks: Column) -> Column:
    def get_chunk(chunk_no: Column) -> Column:
        start, end = (
            (n * size(words) / num_chunks).cast("int") for n in (chunk_no - 1, chunk_no)
        )
        return F.slice(words, start + 1, end - start)

    return transform(sequence(lit(1), num_chunks), get_chunk)


def _short_edit_distance(one: Column, other: Column) -> Column:
    """Compute the edit distance of arrays with fewer than 128 words.

    Each word is encoded as one ASCII character, the fastest input for ``levenshtein``.
    """

    def encode_ascii(words: Column) -> Column:
        return concat_ws(
            "", transform(words, lambda word: char(array_position(one, word)))
        )

    return levenshtein(encode_ascii(one), encode_ascii(other))


def _edit_distance(one: Column, other: Column) -> Column:
    return _levenshtein(one, other)


def _within_edit_distance(one: Column, other: Column, max_distance: Column) -> Column:
    """Check whether the edit distance is at most ``max_distance``.

    With a threshold, ``levenshtein`` computes only a band of its matrix and returns -1 if the
    threshold is exceeded.
    """
    return _levenshtein(one, other, max_distance.cast("int")) >= 0


def _levenshtein(one: Column, other: Column, *threshold: Column) -> Column:
    """Compute the word-level edit distance of two lines by encoding each word as one character.

    The character is derived from the word's hash. If any two words collide, each word's position in
    ``one`` is used instead, which requires a search. Words absent from ``one`` can share a character.
    """

    def encode_by_hash(word: Column) -> Column:
        return xxhash64(word).bitwiseAND(_CHARACTERS - 1)

    def encode_by_position(word: Column) -> Column:
        return array_position(one, word) % _CHARACTERS

    def compute_distance(encode_word: Callable[[Column], Column]) -> Column:
        encoded_lines = (
            _encode_words_as_chars(words, encode_word) for words in (one, other)
        )
        return call_function("levenshtein", *encoded_lines, *threshold)

    words = array_union(one, other)
    is_collision_free = size(array_distinct(transform(words, encode_by_hash))) == size(
        words
    )
    return when(is_collision_free, compute_distance(encode_by_hash)).otherwise(
        compute_distance(encode_by_position)
    )


def _encode_words_as_chars(
    words: Column, encode_word: Callable[[Column], Column]
) -> Column:
    hex_codes = transform(
        words, lambda word: lpad(F.hex(encode_word(word) + _FIRST_CHARACTER), 8, "0")
    )
    return decode(unhex(array_join(hex_codes, "")), "UTF-32")


def _get_distinct_lines(texts: DataFrame) -> DataFrame:
    """Return the word ``hashes`` and first occurrence of each distinct line that has a letter."""
    lines = texts.select(
        "doc_id", posexplode(split("text", "\n")).alias("line_no", "line")
    )
    hashes = transform(normalised_words(col("line")), lambda word: xxhash64(word))
    return (
        lines.where(col("line").rlike(r"\p{L}"))
        .withColumn("hashes", hashes)
        .withColumns({"digest": xxhash64("hashes"), "checksum": F.hash("hashes")})
        .groupBy(*_VARIANT_KEY)
        .agg(F.min(struct("doc_id", "line_no", "hashes")).alias("first"))
        .select(*_VARIANT_KEY, "first.*")
    )


def _compute_line_simhashes(
    texts: DataFrame, blocks: list[str], block_bits: int
) -> DataFrame:
    """Return the variants with a sketch and one column per SimHash block.

    Longer lines use shorter arcs of the hash ring, so that the probability of no word contributing
    to a block is ``2 ** -(block_bits / 2)``. Two unrelated lines are then as unlikely to collide on
    an empty block as on a non-empty one.
    """
    variants = _get_distinct_lines(texts)
    arc_sql = f"bigint({_HASH_RING_SIZE} * (1 - pow(0.5, {block_bits // 2}D / greatest(size(words), 1))))"
    # With a plain explode, Spark would recompute the words just to filter out empty lines.
    words = (
        variants.selectExpr(
            *_VARIANT_KEY, "size(hashes) AS length", "array_distinct(hashes) AS words"
        )
        .withColumn("arc", expr(arc_sql))
        .select(*_VARIANT_KEY, "length", "arc", explode_outer("words").alias("word"))
        .where("word IS NOT NULL")
    )
    for index, (source, block) in enumerate(pairwise(["word", *blocks])):
        ring_position_sql = f"((word & {_HASH_RING_SIZE - 1}) + {index * _HASH_RING_SIZE // len(blocks)}) & {_HASH_RING_SIZE - 1}"
        in_block = expr(ring_position_sql) < col("arc")
        words = words.withColumns({block: xxhash64(source), f"in_{block}": in_block})
    block_aggs = (
        _majority_bits(block, f"in_{block}", block_bits).alias(block)
        for block in blocks
    )
    signatures = words.groupBy(*_VARIANT_KEY, "length").agg(
        *block_aggs, *parity_aggregates("word")
    )
    # Both sides reuse the exact-deduplication shuffle, so the join needs no extra shuffle.
    return variants.join(signatures.hint("shuffle_hash"), _VARIANT_KEY).drop(
        *_VARIANT_KEY
    )


def _majority_bits(hash_col: str, filter_col: str, num_bits: int) -> Column:
    """Aggregate ``num_bits`` bits of ``hash_col`` by majority vote over rows matching ``filter_col``.

    A vote total that overflows its lane carries into the next one, identically for identical inputs.
    So few words contribute to a block that this practically never happens.
    """
    top_bit = _LANE_BITS - 1
    # Adding this bias sets a lane's top bit if and only if its sum is positive.
    bias = ((1 << top_bit) - 1) * _LANE_MASK

    def majority_sql(shift: int) -> str:
        signs = f"shiftleft(shiftright({hash_col}, {shift}) & {_LANE_MASK}, 1) - {_LANE_MASK}"
        total = f"coalesce(sum({signs}) FILTER (WHERE {filter_col}), 0)"
        return f"shiftleft(shiftright({total} + {bias}, {top_bit}) & {_LANE_MASK}, {shift})"

    return expr(" | ".join(map(majority_sql, range(num_bits // _LANE_COUNT))))


def _block_keys(blocks: list[str]) -> Column:
    keys = (
        f"{block} | {index << _MAX_BLOCK_BITS}" for index, block in enumerate(blocks)
    )
    return array(*map(expr, keys))


def _find_similar_pairs(
    words: DataFrame, sketches: DataFrame, min_percent: int, tiles: DataFrame
) -> DataFrame:
    """Find similar pairs within each tile, joining words only to pairs that pass the sketch filter."""
    tiles = lookup(tiles, sketches, "id", "inner")
    left = tiles.where("is_left").alias("one")
    right = tiles.where("NOT is_left").alias("other")
    join_condition = expr("one.tile = other.tile AND one.rank < other.rank")
    pairs = left.join(
        right, join_condition & may_be_similar("one", "other", min_percent, FINE_SKETCH)
    )
    pairs = pairs.selectExpr("one.id AS a", "other.id AS b").distinct()
    for id_col in ("a", "b"):
        pairs = lookup(pairs, words.toDF(id_col, f"{id_col}_words"), id_col, "inner")
    is_similar = are_similar(col("a_words"), col("b_words"), min_percent)
    # Avoid a plain filter, which Spark would push down into the join condition.
    return pairs.select(
        "a", explode_outer(when(is_similar, array("b"))).alias("b")
    ).dropna()


def _find_first_occurrences(variants: DataFrame, components: DataFrame) -> DataFrame:
    """Locate the first line of each component, treating unlinked variants as singleton components."""
    groups = variants.join(components, "id", "left").groupBy(
        coalesce("component", "id")
    )
    return groups.agg(F.min(struct("doc_id", "line_no")).alias("first")).select(
        "first.*"
    )


def _remove_duplicate_lines(docs: DataFrame, first_occurrences: DataFrame) -> DataFrame:
    """Remove lines that contain a letter and are not in the document's ``first_lines``."""
    first_lines_col = unique_column_name(docs, "first_lines")

    def line_numbers_except(lines: Column, excluded: Column | str) -> Column:
        return array_except(sequence(lit(0), size(lines) - 1), excluded)

    def find_duplicates(lines: Column) -> Column:
        candidates = line_numbers_except(lines, coalesce(first_lines_col, array()))
        return F.filter(candidates, lambda line_no: lines[line_no].rlike(r"\p{L}"))

    def rebuild_text(lines: Column) -> Column:
        retained_lines = line_numbers_except(lines, "removed_lines")
        return array_join(
            transform(retained_lines, lambda line_no: lines[line_no]), "\n"
        )

    removed_lines = when(
        col("doc_id").isNotNull(), bind(split("text", "\n"), find_duplicates)
    )
    unchanged_text = when(size("removed_lines") == 0, col("text"))
    return (
        join_annotations(
            docs.drop("removed_lines"),
            first_occurrences.toDF("doc_id", first_lines_col),
        )
        .withColumn("removed_lines", coalesce(removed_lines, array()))
        .withColumn(
            "text", unchanged_text.otherwise(bind(split("text", "\n"), rebuild_text))
        )
        .drop(first_lines_col)
    )
