"""Dense feature extraction for the toxicity model, vectorised over batches of texts."""

from __future__ import annotations

import re
import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from vouchbook.llm.batches import run_starts
from vouchbook.llm.hashing import byte_symbols

# Common English insults, matched independently of the learnt lexicon.
INSULTS = (
    "asshole bastard bitch clown cretin disgusting dumb fool idiot idiots imbecile jerk loser "
    "losers moron morons pathetic scum stupid trash ugly worthless"
).split()
# Second-person pronouns in English, French, German and Spanish.
SECOND_PERSON = (
    "you your you're yours yourself u ur tu toi ton vous votre du dich dir dein deine tú usted"
).split()
# Maps leetspeak characters to the letters they replace.
_LEETSPEAK_MAP = str.maketrans("013457@$!", "oieastasi")
_PUNCTUATION = string.punctuation + "¡¿«»‘’“”„…"

# Words are looked up in full and by prefix, so a term also matches its inflected forms.
_STEM_LENGTHS = (4, 6)
# Minimum lexicon weight for each severity tier.
_SEVERITY_TIERS = {"mild": 0.25, "strong": 0.5, "severe": 0.75}
# An insult counts as targeted if a second-person pronoun is within this many words.
_PROXIMITY_WINDOW = 5

FEATURE_NAMES = (
    *(
        f"{category}_{metric}"
        for category in (*_SEVERITY_TIERS, "insult")
        for metric in ("count", "density")
    ),
    "highest_weight",
    "addressed_count",
    "second_person_closeness",
    "second_person_rate",
    "capital_rate",
    "exclamation_rate",
    "punctuation_rate",
    "obfuscation_rate",
    "words",
)


class TokenizedTexts:
    """A batch of tokenised texts, dictionary-encoded so each distinct token is processed once.

    Attributes:
        rows: The index of the source text for each token.
        spelling: Each token's index into the vocabulary arrays below.
        written: The vocabulary of distinct raw tokens.
        plain: The vocabulary lowercased, stripped of punctuation and deobfuscated.
        is_disguised: Whether each entry is obfuscated (``id1ot``, ``i.d.i.o.t``, ``idiooot``).
    """

    def __init__(self, texts: pa.Array) -> None:
        token_lists = pc.utf8_split_whitespace(texts)
        tokens = token_lists.flatten()
        is_word = pc.not_equal(tokens, "")
        encoded = tokens.filter(is_word).dictionary_encode()
        self.rows = pc.list_parent_indices(token_lists).filter(is_word).to_numpy()
        self.spelling = encoded.indices.to_numpy()
        self.written = encoded.dictionary

        lowered = pc.utf8_lower(self.written)
        stripped = pc.utf8_trim(lowered, _PUNCTUATION)
        self.punctuation = pc.subtract(
            pc.utf8_length(lowered), pc.utf8_length(stripped)
        ).to_numpy()
        maybe_obfuscated = ~pc.utf8_is_alpha(stripped).to_numpy(
            False
        ) | _has_triple_repeat(stripped)
        deobfuscated = pa.array(
            map(_deobfuscate, stripped.filter(maybe_obfuscated).to_pylist()),
            stripped.type,
        )
        self.plain = pc.replace_with_mask(
            stripped, pa.array(maybe_obfuscated), deobfuscated
        )
        self.is_disguised = pc.not_equal(self.plain, stripped).to_numpy(False)

    def among(self, word_list: Sequence[str]) -> np.ndarray:
        """Return a mask of the tokens whose normalised form is in ``word_list``."""
        return pc.is_in(self.plain, pa.array(word_list)).to_numpy(False)[self.spelling]


def extract_features(
    texts: pa.Array, terms: pa.Array, weights: np.ndarray, lexicon_indices: np.ndarray
) -> pa.Array:
    """Return a feature vector for each text, in ``FEATURE_NAMES`` order.

    ``weights`` has one row per lexicon and one column per entry in ``terms``.
    """
    tokens = TokenizedTexts(texts)
    n_texts = len(texts)
    rows, token_ids = tokens.rows, tokens.spelling
    token_weights = np.zeros(len(rows))
    for variant in _extract_terms(tokens.plain):
        columns = pc.index_in(variant, terms).fill_null(-1).to_numpy()[token_ids]
        matched = np.flatnonzero(columns >= 0)
        token_weights[matched] = np.maximum(
            token_weights[matched],
            weights[lexicon_indices[rows[matched]], columns[matched]],
        )

    def count_per_text(selection: np.ndarray) -> np.ndarray:
        return np.bincount(rows[selection], minlength=n_texts)

    def max_per_text(positions: np.ndarray, values: np.ndarray) -> np.ndarray:
        result = np.zeros(n_texts)
        np.maximum.at(result, rows[positions], values)
        return result

    def mean_per_text(vocab_values: np.ndarray) -> np.ndarray:
        return np.bincount(rows, vocab_values[token_ids], n_texts) / divisor

    word_counts = np.bincount(rows, minlength=n_texts)
    divisor = np.maximum(word_counts, 1)
    is_insult = tokens.among(INSULTS)
    is_pronoun = tokens.among(SECOND_PERSON)
    match_counts = [
        *(
            count_per_text(token_weights >= threshold)
            for threshold in _SEVERITY_TIERS.values()
        ),
        count_per_text(is_insult),
    ]
    offensive_positions = np.flatnonzero(
        is_insult | (token_weights >= _SEVERITY_TIERS["strong"])
    )
    pronoun_distance = _distance_to_nearest(
        offensive_positions, np.flatnonzero(is_pronoun), rows
    )
    weighted_positions = np.flatnonzero(token_weights)
    columns = [
        *(metric for counts in match_counts for metric in (counts, counts / divisor)),
        max_per_text(weighted_positions, token_weights[weighted_positions]),
        count_per_text(offensive_positions[pronoun_distance <= _PROXIMITY_WINDOW]),
        max_per_text(offensive_positions, 1 / np.maximum(pronoun_distance, 1)),
        count_per_text(is_pronoun) / divisor,
        mean_per_text(pc.utf8_is_upper(tokens.written).to_numpy(False)),
        mean_per_text(pc.count_substring(tokens.written, "!").to_numpy()),
        mean_per_text(tokens.punctuation),
        mean_per_text(tokens.is_disguised),
        word_counts,
    ]
    return pa.FixedSizeListArray.from_arrays(
        np.column_stack(columns).ravel(), len(FEATURE_NAMES)
    )


def count_terms_by_class(
    texts: pa.Array, classes: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Count term occurrences per class, returning parallel arrays of terms, classes and counts.

    Words are deduplicated within each text, so a stem counts once per distinct word that shares it.
    """
    tokens = TokenizedTexts(texts)
    normalised = tokens.plain.dictionary_encode()
    word_row_keys = np.sort(
        normalised.indices.to_numpy().astype(np.int64)[tokens.spelling] << 32
        | tokens.rows
    )
    word_row_keys = word_row_keys[run_starts(word_row_keys)]
    variants = _extract_terms(normalised.dictionary)
    terms = pa.concat_arrays(variants).dictionary_encode()
    term_ids = (
        terms.indices.to_numpy()
        .astype(np.int64)
        .reshape(len(variants), -1)[:, word_row_keys >> 32]
    )
    keys, counts = np.unique(
        term_ids << 32 | classes[word_row_keys & 0xFFFFFFFF], return_counts=True
    )
    return terms.dictionary.take(keys >> 32), keys & 0xFFFFFFFF, counts


def _extract_terms(words: pa.Array) -> list[pa.Array]:
    """Return the lexicon lookup keys: the full words and their stems, which end in ``*``."""
    stems = (
        pc.utf8_rpad(pc.utf8_slice_codeunits(words, 0, n), n + 1, "*")
        for n in _STEM_LENGTHS
    )
    return [words, *stems]


def _deobfuscate(word: str) -> str:
    if not any(map(str.isalpha, word)):
        return word
    letters = re.sub(r"[.*_]", "", word.translate(_LEETSPEAK_MAP))
    return re.sub(r"(.)\1\1+", r"\1", letters)


def _has_triple_repeat(words: pa.Array) -> np.ndarray:
    """Return a mask of the words that contain three consecutive identical bytes."""
    data, offsets = byte_symbols(words)
    positions = np.flatnonzero((data[:-2] == data[1:-1]) & (data[:-2] == data[2:]))
    word_indices = np.searchsorted(offsets, positions, "right") - 1
    return (
        np.bincount(
            word_indices[positions + 2 < offsets[word_indices + 1]],
            minlength=len(words),
        )
        > 0
    )


def _distance_to_nearest(
    positions: np.ndarray, targets: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """Return the distance in words from each position to the nearest target in the same text."""
    if not len(targets):
        return np.full(len(positions), np.inf)
    neighbours = targets.take(
        np.searchsorted(targets, positions) - [[1], [0]], mode="clip"
    )
    return np.where(
        rows[neighbours] == rows[positions], abs(neighbours - positions), np.inf
    ).min(axis=0)
