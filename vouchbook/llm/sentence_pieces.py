"""SentencePiece encoding and decoding for unigram and BPE models.

Each word is segmented with a single-pass Viterbi search. An Aho-Corasick automaton over the
vocabulary finds all pieces ending at each position, and each match can improve its best score.

In a unigram model, a piece's score is its log probability. BPE scores are merge ranks and cannot be
summed, so a transition scores 0 if applying the merges to the text of two adjacent pieces
reproduces those pieces, and is disallowed otherwise. The only valid path is the one BPE merging
produces, so both model types yield the token ids they were trained with.
"""

from __future__ import annotations

import math
import operator
import re
import struct
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, groupby, pairwise
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from sentencepiece import SentencePieceProcessor

from vouchbook.llm.batches import WorkerCache, lengths_to_offsets, with_computed_columns
from vouchbook.llm.hashing import byte_symbols
from vouchbook.llm.word_cache import MAX_SLICE_BYTES, WordEncodingCache

# Piece type and model type enum values used in the model file, and its whitespace marker.
_NORMAL, _UNKNOWN, _CONTROL, _USER_DEFINED, _UNUSED, _BYTE = range(1, 7)
_UNIGRAM, _BPE = 1, 2
_SPACE = "▁"
# Unknown-character penalty relative to the lowest piece score, and the unknown id's decoded text.
_UNKNOWN_PENALTY = 10.0
_UNKNOWN_SURFACE = " ⁇ "


def encode(docs: DataFrame, model_path: str, verify: bool = False) -> DataFrame:
    """Replace ``text`` with its token ``ids``, without BOS or EOS tokens. Null text yields null.

    Out-of-vocabulary characters use byte fallback if the model supports it, or else the unknown id.
    The model file is read on the machine that submits the job. With ``verify``, the same task also
    decodes the ids, and ``round_trips`` records whether the result matches the text.
    """
    spark = docs.sparkSession
    model_proto = Path(model_path).read_bytes()
    encoder = WorkerCache(spark, Encoder, model_proto)
    decoder = WorkerCache(spark, Decoder, model_proto)

    def encode_batch(column: pa.Array) -> list:
        texts = column.to_pylist()
        data, offsets = byte_symbols(
            encoder.get().encode([text or "" for text in texts])
        )
        ids = pa.ListArray.from_arrays(
            offsets // 4, data.view("<i4"), mask=column.is_null()
        )
        return (
            [ids, list(map(operator.eq, decoder.get().decode(ids), texts))]
            if verify
            else [ids]
        )

    schema = "ids array<int>, round_trips boolean" if verify else "ids array<int>"
    input_cols = [make_valid_utf8("text")]
    return with_computed_columns(
        docs,
        input_cols,
        encode_batch,
        schema,
        drop=["text"],
        slice_size=MAX_SLICE_BYTES,
    )


def decode(df: DataFrame, model_path: str) -> DataFrame:
    """Add a ``text`` column decoded from ``ids``. A null array yields null.

    Control ids are skipped, null or out-of-range ids are treated as unknown, and malformed bytes
    become U+FFFD. Decoding reverses encoding except for the model's normalisation, which always
    treats U+2581 as a space.
    """
    decoder = WorkerCache(df.sparkSession, Decoder, Path(model_path).read_bytes())
    return with_computed_columns(
        df, [col("ids")], lambda ids: [decoder.get().decode(ids)], "text string"
    )


class Encoder:
    """Encodes text with one model, using the SentencePiece library only for normalisation."""

    def __init__(self, model_proto: bytes) -> None:
        pieces, model_type = _read_model(model_proto)
        self._normalise = SentencePieceProcessor(model_proto=model_proto).normalize
        ids_by_type = {piece_type: {} for piece_type in range(_NORMAL, _BYTE + 1)}
        for piece_id, (piece, _, piece_type) in enumerate(pieces):
            ids_by_type[piece_type][piece] = struct.pack("<i", piece_id)
        if (
            model_type not in (_UNIGRAM, _BPE)
            or model_type == _BPE
            and ids_by_type[_UNUSED]
        ):
            raise ValueError(
                "need a unigram model, or a BPE model without unused pieces"
            )
        self._symbols = ids_by_type[_USER_DEFINED]
        self._bytes = ids_by_type[_BYTE]
        (self._unknown,) = ids_by_type[_UNKNOWN].values()
        self._scores = {
            piece: score for piece, score, piece_type in pieces if piece_type == _NORMAL
        }
        self._characters = {piece for piece in self._scores if len(piece) == 1}

        is_bpe = model_type == _BPE
        self._unknown_score = (
            0.0 if is_bpe else min(self._scores.values()) - _UNKNOWN_PENALTY
        )
        self._may_follow = lru_cache(1 << 18)(self._survive_merging) if is_bpe else None
        self._automaton = ahocorasick.Automaton()
        for piece, score in self._scores.items():
            edge = (
                len(piece),
                0.0 if is_bpe else score,
                piece,
                ids_by_type[_NORMAL][piece],
            )
            self._automaton.add_word(piece, edge)
        self._automaton.make_automaton()

        # Text can only be split into words at boundaries that no piece crosses.
        self._spans_words = any(
            " " in p.lstrip(" ") for p in (*self._scores, *self._symbols)
        )
        symbol_patterns = map(re.escape, sorted(self._symbols, key=len, reverse=True))
        self._around_symbols = re.compile(f"({'|'.join(symbol_patterns)})").split
        self._cache = WordEncodingCache(lambda words: map(self._segment, words))

    def encode(self, texts: list[str]) -> pa.Array:
        """Return each text's token ids, packed as little-endian int32 bytes."""
        normalised = [self._normalise(text).replace(_SPACE, " ") for text in texts]
        return self._cache.encode(self._words(normalised))

    def _words(self, texts: list[str]) -> pa.ListArray:
        """Split texts around user-defined symbols and, if no piece spans words, before space runs."""
        parts = [
            self._around_symbols(text) if self._symbols else [text] for text in texts
        ]
        data, offsets = byte_symbols(
            pa.array(chain.from_iterable(parts), pa.large_string())
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        if not self._spans_words:
            is_boundary[1:-1] = (data[1:] == ord(" ")) & (data[:-1] != ord(" "))
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        buffers = pa.py_buffer(word_offsets), pa.py_buffer(data)
        words = pa.LargeStringArray.from_buffers(len(word_offsets) - 1, *buffers)
        text_starts = offsets[lengths_to_offsets(list(map(len, parts)))]
        return pa.ListArray.from_arrays(
            np.searchsorted(word_offsets, text_starts), words
        )

    def _segment(self, word: str) -> bytes:
        """Return the packed token ids of the word's highest-scoring segmentation."""
        if word in self._symbols:
            return self._symbols[word]
        matches = self._automaton.iter(word)
        is_valid_pair = self._may_follow
        if not self._characters.issuperset(word):
            matches = sorted(
                [*matches, *self._unknown_steps(word)], key=lambda match: match[0]
            )

        # Both lists are indexed by a piece's last character; index -1 is the start of the word.
        best_scores = [-math.inf] * len(word) + [0.0]
        best_edges = [(0, 0.0, "", b"")] * len(best_scores)
        for end, edge in matches:
            prev_end = end - edge[0]
            score = best_scores[prev_end] + edge[1]
            if score > best_scores[end] and (
                not is_valid_pair or is_valid_pair(best_edges[prev_end][2], edge[2])
            ):
                best_scores[end], best_edges[end] = score, edge

        path, end = [], len(word) - 1
        while end >= 0:
            length, _, _, ids = best_edges[end]
            path.append(ids)
            end -= length
        if not self._bytes:
            path = [
                ids if ids == self._unknown else b"".join(run)
                for ids, run in groupby(path)
            ]
        return b"".join(reversed(path))

    def _unknown_steps(self, word: str) -> Iterator[tuple[int, tuple]]:
        for index, character in enumerate(word):
            if character not in self._characters:
                byte_ids = (
                    self._bytes[f"<0x{byte:02X}>"] for byte in character.encode()
                )
                ids = b"".join(byte_ids) if self._bytes else self._unknown
                yield index, (1, self._unknown_score, character, ids)

    def _survive_merging(self, left: str, right: str) -> bool:
        """Check whether applying BPE merges to ``left + right`` reproduces the same two pieces."""
        parts = list(left + right)
        while len(parts) > 1:
            scores = [
                self._scores.get(first + second, -math.inf)
                for first, second in pairwise(parts)
            ]
            index = scores.index(max(scores))
            if scores[index] == -math.inf:
                break
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        return parts == ([left, right] if left else [right])


class Decoder:
    """Decodes one model's token ids into text."""

    def __init__(self, model_proto: bytes) -> None:
        pieces, _ = _read_model(model_proto)
        processor = SentencePieceProcessor(model_proto=model_proto)
        self._unknown = processor.unk_id()
        self._added_prefix = (
            b" " if processor.normalize("a").startswith(_SPACE) else b""
        )
        special_surfaces = {_UNKNOWN: _UNKNOWN_SURFACE, _CONTROL: ""}
        surfaces = [
            (
                bytes.fromhex(piece[3:5])
                if piece_type == _BYTE
                else special_surfaces.get(piece_type, piece).encode()
            )
            for piece, _, piece_type in pieces
        ]
        self._surfaces = pa.array(surfaces, pa.binary())

    def decode(self, id_lists: pa.Array) -> list[str | None]:
        """Decode each list of token ids into text."""
        ids = id_lists.flatten().fill_null(self._unknown).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown)
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        pieces = pa.ListArray.from_arrays(
            offsets, self._surfaces.take(ids), mask=id_lists.is_null()
        )
        return [
            (
                None
                if text is None
                else text.removeprefix(self._added_prefix).decode(errors="replace")
            )
            for text in pc.binary_join(pieces, b"").to_pylist()
        ]


def _read_model(model_proto: bytes) -> tuple[list[tuple[str, float, int]], int]:
    """Return (piece, score, type) tuples in id order, and the model type. Pieces use plain spaces."""
    pieces, model_type = [], _UNIGRAM
    for field_number, message in _fields(model_proto):
        if field_number == 1:
            piece = dict(_fields(message))
            (score,) = struct.unpack("<f", piece.get(2, bytes(4)))
            pieces.append(
                (piece[1].decode().replace(_SPACE, " "), score, piece.get(3, _NORMAL))
            )
        elif field_number == 2:
            model_type = dict(_fields(message)).get(3, model_type)
    return pieces, model_type


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs from a protobuf message."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        value, shift, byte = 0, 0, 0x80
        while byte & 0x80:
            byte = message[offset]
            value, shift, offset = value | (byte & 0x7F) << shift, shift + 7, offset + 1
        return value

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            offset += size
            yield field_number, message[offset - size : offset]
