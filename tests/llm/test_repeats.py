"""Tests for passage and byte string deduplication, checked against brute force."""

import hashlib
import os

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.corpora import (
    collect_by_id,
    run_reference_query,
    create_documents_df,
    generate_corpus,
    generate_text,
    table,
    write_source,
)
from tests.support import assert_same_rows
from vouchbook.llm.hashing import word_symbols
from vouchbook.llm.queries import substring_dedup, suffix_array_dedup
from vouchbook.llm.recurrence import (
    WindowConfig,
    _iter_anchor_spans,
    find_duplicate_spans,
)
from vouchbook.llm.substring_dedup import _iter_passages, dedup_passages
from vouchbook.llm.suffix_dedup import (
    dedup_byte_strings,
    longest_previous_factors,
    build_suffix_array,
)


@pytest.fixture(scope="module")
def texts():
    long_text = generate_text(7, 45_000)
    periodic_texts = [
        "la " * 40_000,
        "so la " * 9000 + "la " * 20,
        "z" * 100,
        "y" * 101,
        "w" * 900_000,
    ]
    overlapping_text = f"{long_text[200_000:]} {long_text[:90_000]} {generate_text(8)}"
    return generate_corpus(2, 120) | dict(
        enumerate([long_text, overlapping_text, *periodic_texts])
    )


@pytest.fixture(scope="module")
def source(tmp_path_factory, texts):
    return write_source(tmp_path_factory.mktemp("repeats"), documents=table(texts))


def test_passage_dedup_matches_brute_force(spark, source, texts):
    assert collect_by_id(
        substring_dedup(spark, source)
    ) == brute_force.dedup_word_ngrams(texts)


def test_byte_string_dedup_matches_brute_force(spark, source, texts):
    assert collect_by_id(
        suffix_array_dedup(spark, source)
    ) == brute_force.dedup_byte_ngrams(texts)


def test_passage_dedup_matches_reference_query_on_sample_data(spark, sample_tables):
    source = sample_tables("sf0.01")
    assert_same_rows(
        substring_dedup(spark, source),
        run_reference_query("words_not_seen_earlier", source),
    )


def test_salting_hot_anchors_does_not_change_results(spark):
    texts = generate_corpus(3, 150)
    docs = create_documents_df(spark, texts)
    passage_results = collect_by_id(
        dedup_passages(docs, length=4, anchor=2, group_fragments=24)
    )
    assert {
        doc_id: hashlib.sha256(b" ".join(brute_force.words(text))).hexdigest()
        for doc_id, (text, *_) in passage_results.items()
    } == {
        doc_id: row[-1]
        for doc_id, row in brute_force.dedup_word_ngrams(texts, 4).items()
    }

    byte_results_df = dedup_byte_strings(docs, length=30, anchor=7, group_fragments=24)
    assert collect_by_id(
        byte_results_df.selectExpr("doc_id", "sha2(kept_bytes, 256)")
    ) == {
        doc_id: row[-1:]
        for doc_id, row in brute_force.dedup_byte_ngrams(texts, 30).items()
    }


def test_hot_passage_is_split_across_tasks(spark):
    def mark_all_but_first(fragments):
        assert len(fragments) < 1000
        return np.arange(len(fragments)) > 0

    docs = create_documents_df(spark, dict.fromkeys(range(6000), "the same three"))
    duplicates_df = find_duplicate_spans(
        docs, WindowConfig(3, 2, of_words=True), mark_all_but_first, False, 200
    )
    assert collect_by_id(duplicates_df).keys() == set(range(1, 6000))


def test_output_preserves_whitespace_and_character_boundaries(spark):
    docs = create_documents_df(
        spark, {1: "a b c", 2: "x\n a\tb  c\ny a b\n", 3: "d e f d e f"}
    )
    assert collect_by_id(dedup_passages(docs, length=3)) == {
        1: ("a b c", 3, []),
        2: ("x\n y a b\n", 7, [{"start": 1, "end": 4}]),
        3: ("d e f d e f", 6, []),
    }
    # The two accented letters share the same leading UTF-8 byte.
    docs = create_documents_df(spark, {1: "abcé", 2: "-abcè-", 3: None})
    assert collect_by_id(dedup_byte_strings(docs, length=4)) == {
        1: ("abcé", "abcé".encode(), []),
        2: ("--", b"-\xa8-", [{"start": 1, "end": 5}]),
        3: (None, b"", []),
    }


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 1, 200]), min_size=6, max_size=60), st.integers(1, 6)
)
def test_longest_previous_factors(values, min_length):
    data = bytes(values)
    starts = np.arange(len(values) - 5)
    suffix_array, lcp = build_suffix_array(
        np.frombuffer(data, np.uint8), starts, depth=6
    )
    prefixes = [data[start : start + 6] for start in starts]
    assert [prefixes[i] for i in suffix_array] == sorted(prefixes)
    expected = [
        max(
            (len(os.path.commonprefix([prefix, earlier])) for earlier in prefixes[:i]),
            default=0,
        )
        for i, prefix in enumerate(prefixes)
    ]
    factors = longest_previous_factors(suffix_array, lcp, min_length)
    assert factors.tolist() == [
        length if length >= min_length else 0 for length in expected
    ]


@settings(deadline=None)
@given(st.lists(st.text("ab", max_size=40), min_size=1, max_size=4), st.integers(1, 8))
def test_spans_cover_each_window_once_and_equal_windows_share_an_anchor(
    texts, anchor_length
):
    batches = _iter_anchor_spans(
        WindowConfig(8, anchor_length, False),
        pa.array(range(len(texts))),
        pa.array(texts),
    )
    anchors, positions = {}, []
    for anchor, row, start, count, may_repeat in (
        span for batch in batches for span in batch.tolist()
    ):
        windows = [texts[row][i : i + 8] for i in range(start, start + count)]
        assert all(anchors.setdefault(window, anchor) == anchor for window in windows)
        assert may_repeat or len(set(windows)) == count
        positions += [(row, i) for i in range(start, start + count)]
    assert positions == [
        (row, i) for row, text in enumerate(texts) for i in range(len(text) - 7)
    ]


@settings(deadline=None)
@given(st.lists(st.text("a\0é \n", max_size=40), min_size=1, max_size=5))
def test_word_hashes_match_iff_words_match(texts):
    hashes, offsets = word_symbols(pa.array(["skipped", *texts])[1:])
    words = [word for text in texts for word in brute_force.words(text)]
    assert np.diff(offsets).tolist() == [len(brute_force.words(text)) for text in texts]
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


def test_passages_cover_long_repeats_with_low_overlap_and_isolate_merged_windows():
    long_run = [
        {"start": start, "windows": 4, "merged": False} for start in range(996, -1, -4)
    ]
    short_spans = [
        {"start": start, "windows": 1, "merged": start == 1}
        for start in (0, 1, 2, 3, 9)
    ]
    span_type = pa.struct(
        {"start": pa.int32(), "windows": pa.int32(), "merged": pa.bool_()}
    )
    passages = list(
        _iter_passages(pa.array([long_run, None, short_spans], pa.list_(span_type)), 13)
    )
    word_positions = [
        i for row, start, end in passages if row == 0 for i in range(start, end)
    ]
    assert set(word_positions) == set(range(1012))
    assert len(word_positions) < 1.25 * 1012
    assert [span for row, *span in passages if row] == [
        [0, 13],
        [1, 14],
        [2, 16],
        [9, 22],
    ]
