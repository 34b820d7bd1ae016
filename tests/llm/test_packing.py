"""Tests for chunking and packing, checked against the tokenizer and naive best-fit decreasing."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.brute_force import best_fit_fills
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    table,
    get_tokenizer_path,
    write_source,
)
from tests.support import NO_COALESCE_CONF, configured, collect_tuples
from vouchbook.llm.packing import (
    assemble_sequences,
    pack,
    plan_slots,
    tokenize_and_chunk,
)
from vouchbook.llm.queries import best_fit_packing
from vouchbook.llm.word_cache import WordEncodingCache


def get_contiguous_sequence_lengths(placements):
    """Return sorted sequence lengths, asserting (sequence, offset, length) placements are contiguous."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    return sorted(sequence_lengths.values())


@settings(deadline=None)
@given(st.lists(st.integers(1, 24), max_size=120))
def test_plan_matches_best_fit_decreasing(lengths):
    placements = [
        (
            s.first_sequence + slot // s.each,
            s.first_offset + slot % s.each * s.length,
            s.length,
        )
        for s in plan_slots(Counter(lengths), 24)
        for slot in range(s.pieces)
    ]
    assert sorted(length for *_, length in placements) == sorted(lengths)
    assert get_contiguous_sequence_lengths(placements) == best_fit_fills(lengths, 24)


def test_plan_size_is_bounded_for_a_trillion_chunks():
    assert (
        len(plan_slots({length: 10**11 // length for length in range(1, 4097)}, 4096))
        < 50_000
    )


def test_chunks_match_tokenizer_and_skewed_lengths_pack_across_tasks(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "the " * 4095,
        "the " * 4096,
        generate_text(0, 9000),
        *["same length"] * 300,
    ]
    texts = dict(
        enumerate(texts + [generate_text(seed, 7 * seed) for seed in range(90)])
    )
    tokenizer = Tokenizer.from_file(get_tokenizer_path("word_bpe_49k.json"))
    expected = []
    for doc_id, text in texts.items():
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for chunk_idx, start in enumerate(range(0, len(token_ids), 4096)):
            chunk = token_ids[start : start + 4096]
            expected.append((doc_id, chunk_idx, start, len(chunk), zlib.crc32(chunk)))

    with configured(spark, NO_COALESCE_CONF):
        rows = collect_tuples(
            best_fit_packing(spark, write_source(tmp_path, documents=table(texts)))
        )
    assert sorted(row[:5] for row in rows) == expected
    sequence_lengths = get_contiguous_sequence_lengths(
        (*row[5:], row[3]) for row in rows
    )
    assert sequence_lengths == best_fit_fills((row[3] for row in rows), 4096)


def test_assembled_sequences_contain_each_chunk_at_its_offset(spark):
    path = get_tokenizer_path("byte_bpe_50k.json")
    text = "Two  spaces,\na new line and a 🛵."
    docs = create_documents_df(
        spark, [(1, text), (2, "short"), (2, "short"), (3, None)]
    )
    packed_df = pack(
        tokenize_and_chunk(docs, path, end_id=50256, capacity=8), capacity=8
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    chunks = packed_df.orderBy("doc_id", "piece").collect()
    assert sum(map(len, sequences.values())) == sum(len(row.ids) for row in chunks)
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in chunks
    )
    token_ids = np.frombuffer(
        b"".join(row.ids for row in chunks if row.doc_id == 1), "<u4"
    )
    assert Tokenizer.from_file(path).decode(token_ids.tolist()) == text


@settings(deadline=None)
@given(st.lists(st.lists(st.lists(st.text("ab", max_size=3)), min_size=1), max_size=6))
def test_word_cache_encodes_all_words_when_over_capacity(batches):
    cache = WordEncodingCache(
        lambda words: [f"<{word}>".encode() for word in words], capacity=4
    )
    for texts in batches:
        encoded = cache.encode(pa.array(texts, pa.list_(pa.string()))).to_pylist()
        assert encoded == [
            "".join(f"<{word}>" for word in words).encode() for words in texts
        ]


def test_rejects_chunk_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="no length from 1 to 8"):
        pack(
            spark.range(1).selectExpr("id AS doc_id", "0 AS piece", "9L AS length"),
            capacity=8,
        )
