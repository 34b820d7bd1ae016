"""Tests for fuzzy line deduplication, checked against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import regex
from pyspark.sql.functions import col, expr
from xxhash import xxh64_intdigest

from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    replace_words,
    generate_text,
)
from tests.support import get_write_shuffles
from vouchbook.llm.buckets import linked_components
from vouchbook.llm.corpus import materialize
from vouchbook.llm.line_dedup import (
    _compute_line_simhashes,
    are_similar,
    dedup_lines,
    normalised_words,
)
from vouchbook.llm.line_keys import (
    FINE_SKETCH,
    compute_fine_sketches,
    may_be_similar,
    rarest_token_buckets,
    with_pigeonhole_keys,
    word_commonness,
)
from vouchbook.operators.joins import lookup


def is_similar(left, right, percent=80):
    scaled_max_edits = (100 - percent) * max(len(left), len(right))
    if 100 * abs(len(left) - len(right)) > scaled_max_edits:
        return False
    return (
        left == right
        or 100 * brute_force.edit_distance(left, right) <= scaled_max_edits
    )


def evaluate_similarity(spark, pairs, percent):
    pairs_df = spark.createDataFrame(
        pa.table(list(map(list, zip(*pairs))), names=["a", "b"])
    )
    return (
        pairs_df.select(are_similar(col("a"), col("b"), percent))
        .toArrow()[0]
        .to_pylist()
    )


def simhash_blocks(words, block_bits):
    # Spark seeds its hash with 42.
    hashes = [xxh64_intdigest(word.encode(), 42) for word in set(words)]
    ring_positions = np.array([value % 2**32 for value in hashes])
    num_blocks = 128 // block_bits
    sample_threshold = int(2**32 * (1 - 0.5 ** (block_bits / 2 / len(hashes))))
    bit_indices = [
        6 * lane + shift for lane in range(8) for shift in range(block_bits // 8)
    ]
    blocks = set()
    for block_idx in range(num_blocks):
        hashes = [xxh64_intdigest(value.to_bytes(8, "little"), 42) for value in hashes]
        sampled = np.array(hashes, "<u8")[
            (ring_positions + block_idx * 2**32 // num_blocks) % 2**32
            < sample_threshold
        ]
        bits = np.unpackbits(sampled.view(np.uint8), bitorder="little").reshape(-1, 64)[
            :, bit_indices
        ]
        blocks.add((block_idx, tuple(2 * bits.sum(axis=0) > len(sampled))))
    return blocks


def expected_duplicate_lines(texts, percent=80):
    lines = {
        (doc_id, line_idx): regex.findall(
            r"\p{L}[\p{L}\p{M}]*|0", regex.sub(r"\p{N}+", "0", line)
        )
        for doc_id, text in texts.items()
        for line_idx, line in enumerate((text or "").lower().split("\n"))
        if regex.search(r"\p{L}", line)
    }
    edges = (
        (a, b)
        for a, b in combinations(lines, 2)
        if is_similar(lines[a], lines[b], percent)
    )
    roots = brute_force.connected_components(lines, edges)
    return {position for position in lines if roots[position] != position}


def get_removed_positions(spark, texts, percent=80):
    result = collect_by_id(dedup_lines(create_documents_df(spark, texts), percent))
    return {
        (doc_id, line_idx)
        for doc_id, (_, removed) in result.items()
        for line_idx in removed
    }


def generate_overlapping_lines():
    """Generate 40 overlapping lines just below the similarity threshold, plus one near-duplicate."""
    rng = random.Random(6)
    passage = generate_text(0, 60).split()
    texts = {}
    for doc_id in range(40):
        quoted = [passage[i] for i in sorted(rng.sample(range(60), 57))]
        texts[doc_id] = " ".join(quoted + [passage[doc_id]] * 18)
    return {**texts, 40: replace_words(texts[39], [3])}


@pytest.mark.parametrize(("block_bits", "length"), [(32, 120), (16, 15)])
def test_removed_lines_match_brute_force(spark, block_bits, length):
    rng = random.Random(0)
    base_lines = [generate_text(seed, length) for seed in range(3)]

    def generate_line():
        base = rng.choice(base_lines)
        variants = [
            replace_words(base, [rng.randrange(length)]),
            base.split(" ", rng.randrange(1, 3))[-1],
            " ".join(reversed(base.split())),
            generate_text(rng.getrandbits(32), 12),
        ]
        return rng.choice(variants)

    texts = [
        *EDGE_CASE_TEXTS,
        *["\n".join(generate_line() for _ in range(3)) for _ in range(40)],
    ]
    texts += [generate_text(9, 40_000)] * 2
    texts = dict(zip(rng.sample(range(-500, 500), len(texts)), texts))
    result = collect_by_id(
        dedup_lines(
            create_documents_df(spark, texts), 80, 128 // block_bits, block_bits
        )
    )
    expected = expected_duplicate_lines(texts)
    assert {
        (doc_id, line_idx)
        for doc_id, (_, removed) in result.items()
        for line_idx in removed
    } == expected

    lines = [line for text in texts.values() for line in (text or "").split("\n")]
    assert len(expected) > len(lines) - len(set(lines)) + 10


@pytest.mark.parametrize("block_bits", [32, 16])
def test_block_collisions_match_reference_simhash(spark, block_bits):
    texts = {
        doc_id: replace_words(generate_text(doc_id % 3, 15), [doc_id // 3])
        for doc_id in range(45)
    }
    block_cols = [f"block_{i}" for i in range(128 // block_bits)]
    hashed_df = _compute_line_simhashes(
        create_documents_df(spark, texts), block_cols, block_bits
    ).select("doc_id", *block_cols)
    actual = {
        doc_id: set(enumerate(blocks))
        for doc_id, blocks in collect_by_id(hashed_df).items()
    }
    expected = {
        doc_id: simhash_blocks(text.split(), block_bits)
        for doc_id, text in texts.items()
    }
    for a, b in combinations(texts, 2):
        assert (
            dict(actual[a] & actual[b]).keys() == dict(expected[a] & expected[b]).keys()
        )


def test_removes_most_lines_with_five_percent_edits_and_keeps_originals(spark):
    rng, texts = random.Random(2), {}
    for doc_id in range(300):
        length = rng.choice([20, 40, 100])
        texts[doc_id] = generate_text(doc_id, length)
        texts[1000 + doc_id] = replace_words(
            texts[doc_id], rng.sample(range(length), length // 20)
        )
    result = collect_by_id(dedup_lines(create_documents_df(spark, texts)))
    duplicate_ids = {doc_id for doc_id, (_, removed) in result.items() if removed}
    assert min(duplicate_ids) >= 1000
    assert len(duplicate_ids) >= 0.9 * 300


@pytest.mark.parametrize(
    ("percent", "counted_lines"), [(80, 10_000), (80, 0), (95, 50), (30, 50)]
)
def test_removes_all_lines_at_max_edit_distance(
    spark, monkeypatch, percent, counted_lines
):
    monkeypatch.setattr(
        "vouchbook.llm.line_dedup._COUNTED_LINES", counted_lines, raising=False
    )
    rng, texts = random.Random(3), {}
    for doc_id, length in enumerate([*range(1, 45), 79, 80, 81, 160, 330] * 6):
        words = generate_text(doc_id, length).split()
        edited = list(words)
        deletion_rate = rng.choice([0, 0.5, 1])
        for i in rng.sample(range(length), length * (100 - percent) // 100):
            edited[i] = "" if rng.random() < deletion_rate else "changed" + words[i]
        texts[doc_id] = "\n".join(rng.sample([" ".join(words), " ".join(edited)], 2))
    assert get_removed_positions(spark, texts, percent) == {
        (doc_id, 1) for doc_id in texts
    }


@pytest.mark.parametrize("percent", [60, 80, 100])
def test_small_vocabulary_lines_match_brute_force(spark, percent):
    rng, texts = random.Random(4), {}
    for doc_id in range(40):
        words, length = generate_text(doc_id, 3).split(), rng.randint(1, 22)
        lines = (
            rng.choices(words, [6, 2, 1], k=length + rng.randrange(3)) for _ in range(4)
        )
        texts[doc_id] = "\n".join(map(" ".join, lines))
    assert get_removed_positions(spark, texts, percent) == expected_duplicate_lines(
        texts, percent
    )


@pytest.mark.parametrize(
    "setting", [{"min_percent": 0}, {"blocks": 0}, {"block_bits": 20}]
)
def test_rejects_invalid_settings(spark, setting):
    with pytest.raises(ValueError):
        dedup_lines(create_documents_df(spark, {}), **setting)


def test_keeps_first_occurrence_ignoring_case_punctuation_and_numeric_values(spark):
    texts = {
        5: "COPYRIGHT 2019, Acme!\n\n---\n42\nown words",
        3: "intro\nCopyright 2024 acme\n\n---\n42\nIntro.",
        7: "intro",
        8: None,
    }
    assert collect_by_id(dedup_lines(create_documents_df(spark, texts))) == {
        3: ("intro\nCopyright 2024 acme\n\n---\n42", [5]),
        5: ("\n---\n42\nown words", [0]),
        7: ("", [0]),
        8: (None, []),
    }


def test_numbers_count_as_words_regardless_of_value(spark):
    # The IP addresses are synthetic test data.
    texts = {
        1: "Served by.",
        2: "Served by. 192.0.2.1",
        3: "Served by 198.51.100.27",
        4: "the match ended in a draw",
        5: "the match ended in a draw 2",
        6: "the game ended in a draw 1 1 2 2 3 3",
        7: "page\npage ٤٢\npage7\n1 2 3\n1 2 3",
    }
    assert get_removed_positions(spark, texts) == {(3, 0), (5, 0), (7, 2)}


def test_keeps_first_occurrence_with_int64_boundary_ids(spark):
    texts = {
        2**63 - 1: "same\nlast",
        2**63 - 2: "\n\nlast",
        -(2**63): "own\nsame\nsame",
    }
    removed = {
        doc_id: lines
        for doc_id, (_, lines) in collect_by_id(
            dedup_lines(create_documents_df(spark, texts))
        ).items()
    }
    assert removed == {-(2**63): [2], 2**63 - 2: [], 2**63 - 1: [0, 1]}


def test_compares_long_lines_with_sparse_edits_in_linear_time(spark):
    words = generate_text(0, 100_000).split()
    with_deletions = [word for i, word in enumerate(words) if i % 5000]
    variants = [with_deletions, words[:9000] + words[19_000:], words[::-1]]
    assert evaluate_similarity(
        spark, [(words, variant) for variant in variants], 80
    ) == [True, True, False]


def test_edit_similarity_is_exact_for_every_short_circuit_bound(spark, monkeypatch):
    monkeypatch.setattr("vouchbook.llm.line_dedup._PIECE_WORDS", (2, 4))
    rng = random.Random(1)
    lines = [
        rng.choices(["a", "b", "ab", "é", "e"], k=rng.randint(1, 9)) for _ in range(40)
    ]
    pairs = list(combinations(lines, 2))
    assert evaluate_similarity(spark, pairs, 50) == [
        is_similar(left, right, 50) for left, right in pairs
    ]


def test_lines_sharing_rare_words_by_chance_are_not_candidates(spark, monkeypatch):
    rng = random.Random(5)
    vocabulary = generate_text(0, 80).split()
    candidate_ids = set()
    texts = {doc_id: " ".join(rng.sample(vocabulary, 30)) for doc_id in range(200)}
    texts[200] = replace_words(texts[0], range(0, 30, 5))

    def spy_linked_components(members, *args):
        candidate_ids.update(members.toArrow()["id"].to_pylist())
        return linked_components(members, *args)

    monkeypatch.setattr(
        "vouchbook.llm.line_dedup.linked_components", spy_linked_components
    )
    assert get_removed_positions(spark, texts) == {(200, 0)}
    assert 2 <= len(candidate_ids) < 10


def test_skips_word_lookup_for_unrelated_lines_sharing_a_block(spark, monkeypatch):
    texts = {doc_id: generate_text(doc_id, 20) for doc_id in range(40)}
    lookup_row_counts = []
    texts[40] = replace_words(texts[0], [3])

    def spy_lookup(df, lookup_df, on, *args):
        if on == "a":
            lookup_row_counts.append(df.count())
        return lookup(df, lookup_df, on, *args)

    monkeypatch.setattr("vouchbook.llm.line_dedup.lookup", spy_lookup)
    result = collect_by_id(dedup_lines(create_documents_df(spark, texts), block_bits=8))
    assert {doc_id for doc_id, (_, removed) in result.items() if removed} == {40}
    assert max(lookup_row_counts) == 1


def test_does_not_reshuffle_words_of_non_candidate_lines(spark):
    texts = {doc_id: generate_text(doc_id, 20) for doc_id in range(500)}
    docs = create_documents_df(spark, {**texts, 500: replace_words(texts[0], [3])})
    shuffles = get_write_shuffles(lambda: dedup_lines(docs))
    assert shuffles
    assert sum(row_count for row_count, columns in shuffles if "hashes" in columns) < 10


def test_overlapping_lines_are_not_recompared_in_every_bucket(spark, monkeypatch):
    texts = generate_overlapping_lines()
    pair_counts = []

    def spy_linked_components(members, verify, *args):
        def spy_verify(tiles_df):
            left_df = tiles_df.where("is_left").selectExpr("tile", "rank AS lower")
            pair_counts.append(
                left_df.join(tiles_df.where("NOT is_left"), "tile")
                .where("lower < rank")
                .count()
            )
            return verify(tiles_df)

        return linked_components(members, spy_verify, *args)

    monkeypatch.setattr(
        "vouchbook.llm.line_dedup.linked_components", spy_linked_components
    )
    assert (
        get_removed_positions(spark, texts)
        == expected_duplicate_lines(texts)
        == {(40, 0)}
    )
    assert sum(pair_counts) < 8 * len(list(combinations(texts, 2)))


def test_overlapping_lines_need_few_word_lookups(spark, monkeypatch):
    texts = generate_overlapping_lines()
    lookup_row_counts = []

    def spy_lookup(df, lookup_df, on, *args):
        if on == "a":
            lookup_row_counts.append(df.count())
        return lookup(df, lookup_df, on, *args)

    monkeypatch.setattr("vouchbook.llm.line_dedup.lookup", spy_lookup)
    assert get_removed_positions(spark, texts) == {(40, 0)}
    assert sum(lookup_row_counts) < 2 * len(texts)


def test_comparisons_scale_linearly_with_lines_sharing_a_passage(spark, monkeypatch):
    def count_tile_rows(num_lines):
        # Rare words precede the passage and common ones follow it. Each line has one near-duplicate.
        rng = random.Random(10)
        common_words = generate_text(1, 20).split()
        texts = {}
        row_counts = []
        for doc_id in range(num_lines):
            context = rng.choices(common_words, k=72)
            context[:36] = generate_text(doc_id + 2, 36).split()
            texts[doc_id] = " ".join(
                [*context[:36], generate_text(0, 28), *context[36:]]
            )
            texts[1000 + doc_id] = replace_words(texts[doc_id], [3])

        def spy_linked_components(members, verify, *args):
            def spy_verify(tiles_df):
                row_counts.append(tiles_df.count())
                return verify(tiles_df)

            return linked_components(members, spy_verify, *args)

        monkeypatch.setattr(
            "vouchbook.llm.line_dedup.linked_components", spy_linked_components
        )
        assert get_removed_positions(spark, texts) == {
            (1000 + doc_id, 0) for doc_id in range(num_lines)
        }
        return sum(row_counts)

    assert count_tile_rows(500) < 6 * count_tile_rows(100)


@pytest.mark.parametrize("percent", [30, 50, 80])
def test_similar_lines_in_different_components_share_a_rare_token_bucket(
    spark, percent
):
    rng, lines = random.Random(11), []
    for length in [*range(2, 60)] * 10:
        words = rng.choices(range(rng.choice([3, 50, 2**62])), k=length)
        edited, deletion_rate = list(words), rng.choice([0, 0.1, 0.5, 1])
        for i in rng.sample(range(length), length * (100 - percent) // 100):
            edited[i] = None if rng.random() < deletion_rate else rng.getrandbits(63)
        lines += [words, [word for word in edited if word is not None]]
    words = spark.createDataFrame(pa.table({"id": range(len(lines)), "words": lines}))
    components_df = spark.range(len(lines)).selectExpr(
        "id", "id AS component", "1L AS weight"
    )
    buckets = [set() for _ in lines]
    for row in rarest_token_buckets(words, percent, components_df).collect():
        buckets[row.id].add(row.bucket)
    assert all(left & right for left, right in zip(buckets[::2], buckets[1::2]))


def test_finds_all_duplicates_in_oversized_buckets(spark, monkeypatch):
    monkeypatch.setattr("vouchbook.llm.line_keys._SEARCHED_MEMBERS", 20)
    rng = random.Random(12)
    words = generate_text(0, 3).split()
    texts = {
        doc_id: " ".join(rng.choices(words, [4, 2, 1], k=11)) for doc_id in range(60)
    }
    assert get_removed_positions(spark, texts) == expected_duplicate_lines(texts)


def test_fine_sketches_have_no_false_negatives_with_repeated_words(spark):
    rng, lines = random.Random(7), []
    for length in range(1, 400):
        words = rng.choices(generate_text(length, 3).split(), [6, 2, 1], k=length)
        lines += [words, words[length // 5 :] + ["new"] * rng.choice([0, length // 5])]
    sketches_df = compute_fine_sketches(
        spark.createDataFrame(enumerate(lines), ["id", "words"])
    )
    is_pair = expr("one.id % 2 = 0 AND other.id = one.id + 1")
    is_candidate = may_be_similar("one", "other", 80, FINE_SKETCH)
    assert (
        sketches_df.alias("one")
        .join(sketches_df.alias("other"), is_pair & is_candidate)
        .count()
        == 399
    )


def test_word_frequencies_cover_every_distinct_line(spark, monkeypatch):
    docs = create_documents_df(
        spark, {doc_id: generate_text(doc_id % 30, 12) for doc_id in range(50)}
    )
    line_lengths = []

    def spy_word_commonness(lines_df):
        line_lengths.extend(map(len, lines_df.toArrow()["hashes"].to_pylist()))
        return word_commonness(lines_df)

    monkeypatch.setattr("vouchbook.llm.line_keys.word_commonness", spy_word_commonness)
    assert dedup_lines(docs).where("text = ''").count() == 20
    assert line_lengths == [12] * 30


def test_tokenizes_texts_once(spark, monkeypatch):
    calls = []

    def spy_normalised_words(line):
        calls.append(line)
        return normalised_words(line)

    monkeypatch.setattr(
        "vouchbook.llm.line_dedup.normalised_words", spy_normalised_words
    )
    assert get_removed_positions(
        spark, {1: generate_text(0, 20), 2: replace_words(generate_text(0, 20), [3])}
    ) == {(2, 0)}
    assert len(calls) == 1


@pytest.mark.parametrize("percent", [49, 50, 65, 80, 90])
def test_similar_lines_share_a_pigeonhole_key_with_bounded_key_count(spark, percent):
    rng, lines = random.Random(8), []
    for length in [*range(10, 70)] * 20:
        words = [rng.getrandbits(63) for _ in range(length)]
        edited, deletion_rate = list(words), rng.choice([0, 0.1, 0.5, 1])
        # Worst case: non-adjacent edits break the most word pairs, and a new word is the rarest token.
        for i in rng.sample(range(0, length, 2), length * (100 - percent) // 100):
            edited[i] = None if rng.random() < deletion_rate else rng.getrandbits(63)
        lines += [words, [word for word in edited if word is not None]]
    lines_df = spark.createDataFrame(
        pa.table({"hashes": lines, "length": list(map(len, lines))})
    )
    lines_df = materialize(lines_df.coalesce(1), "test")
    keys = with_pigeonhole_keys(lines_df, percent).toArrow()["keys"].to_pylist()
    assert all(set(left) & set(right) for left, right in zip(keys[::2], keys[1::2]))
    for words, line_keys in zip(lines, keys):
        if (max_edits := len(words) * (100 - percent) // 100) > 1:
            assert len(line_keys) <= 2 * max_edits + 2


def test_distinguishes_words_that_hash_to_the_same_character(spark, monkeypatch):
    monkeypatch.setattr("vouchbook.llm.line_dedup._CHARACTERS", 8)
    rng = random.Random(9)
    vocabulary = generate_text(0, 9).split()
    pairs = list(combinations([rng.sample(vocabulary, 7) for _ in range(60)], 2))
    assert evaluate_similarity(spark, pairs, 40) == [
        is_similar(left, right, 40) for left, right in pairs
    ]
