"""Tests for encoding and decoding, checked against the SentencePiece library."""

import random
import struct
from itertools import product
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    generate_text,
    table,
    get_tokenizer_path,
    write_source,
)
from vouchbook.llm.queries import sentence_piece_round_trip
from vouchbook.llm.sentence_pieces import Decoder, Encoder


def field(field_number, payload):
    return bytes([field_number << 3 | 2, len(payload)]) + payload


def build_synthetic_model(model_type, seed):
    """Serialize a model with random pieces and scores, a user-defined symbol and no byte fallback."""
    rng = random.Random(seed)
    multi_char_pieces = [
        "".join(p) for n in (1, 2, 3) for p in product("▁abc", *["abc"] * n)
    ]
    normal_pieces = [*"▁abc", *rng.sample(multi_char_pieces, 70)]
    scores = rng.sample(range(-60_000, -1), len(normal_pieces))
    pieces = [("<unk>", 0, 2), ("<s>", 0, 3), ("[x]", 0, 4)]
    pieces += [(piece, score / 1024, 1) for piece, score in zip(normal_pieces, scores)]
    serialized_pieces = b"".join(
        field(
            1,
            field(1, piece.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )
        for piece, score, piece_type in pieces
    )
    return (
        serialized_pieces
        + field(2, bytes([0x18, model_type]))
        + field(3, field(1, b"identity"))
    )


def encode_to_ids(encoder, text):
    return [
        token_id
        for (token_id,) in struct.iter_unpack("<i", encoder.encode([text])[0].as_py())
    ]


@pytest.fixture(scope="module")
def coders():
    model = Path(get_tokenizer_path("piece_bpe_32k.model")).read_bytes()
    return Encoder(model), Decoder(model), SentencePieceProcessor(model_proto=model)


def test_documents_match_reference_ids_and_round_trip(spark, tmp_path, coders):
    texts = dict(
        enumerate(
            [*EDGE_CASE_TEXTS, " " * 50 + "<s> <0x41>", generate_text(0, 50_000), "a▁b"]
        )
    )
    source = write_source(tmp_path, documents=table(texts))
    for doc_id, (num_tokens, token_ids, round_trips) in collect_by_id(
        sentence_piece_round_trip(spark, source)
    ).items():
        text = texts[doc_id]
        assert token_ids == (None if text is None else coders[2].encode(text))
        assert (num_tokens, round_trips) == (len(token_ids or ()), text != "a▁b")


@settings(max_examples=300, deadline=None)
@given(
    text=st.text(st.characters(exclude_characters="▁", codec="utf-8"))
    | st.text("ein .-=t")
)
def test_arbitrary_text_matches_reference_ids_and_round_trips(coders, text):
    encoder, decoder, reference = coders
    assert encode_to_ids(encoder, text) == reference.encode(text)
    assert decoder.decode(
        pa.array([encode_to_ids(encoder, text)], pa.list_(pa.int32()))
    ) == [text]


@pytest.mark.parametrize("model_type", [1, 2])
@pytest.mark.parametrize("seed", range(3))
def test_unigram_and_bpe_models_with_unknown_characters(model_type, seed):
    model = build_synthetic_model(model_type, seed)
    rng = random.Random(seed)
    encoder = Encoder(model)
    reference = SentencePieceProcessor(model_proto=model)
    for _ in range(300):
        text = "".join(rng.choices([*"aabbcc  ?é", "[x]"], k=rng.randrange(25)))
        assert encode_to_ids(encoder, text) == reference.encode(text), text


def test_decodes_control_ids_invalid_ids_and_truncated_utf8(coders):
    letter_id, lead_byte_id = coders[2].piece_to_id(["▁a", "<0xE2>"])
    id_lists = [
        [1, letter_id, 2],
        [letter_id, -1, None, 32_000],
        [lead_byte_id],
        [],
        None,
    ]
    assert coders[1].decode(pa.array(id_lists)) == ["a", "a ⁇  ⁇  ⁇ ", "�", "", None]


def test_rejects_unsupported_model_type():
    with pytest.raises(ValueError, match="unigram"):
        Encoder(build_synthetic_model(model_type=4, seed=0))
