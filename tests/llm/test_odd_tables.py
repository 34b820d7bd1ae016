"""Tests for all text operators on nulls, duplicate rows, column name conflicts and empty input."""

import pyarrow as pa
import pytest

from tests.llm.corpora import create_documents_df, generate_text, get_tokenizer_path
from tests.support import prefetch_results
from vouchbook.llm import sentence_pieces
from vouchbook.llm.language import identify_language, train_language_filters
from vouchbook.llm.line_dedup import dedup_lines
from vouchbook.llm.near_dedup import drop_near_duplicates
from vouchbook.llm.packing import pack, tokenize_and_chunk
from vouchbook.llm.quality import apply_rules
from vouchbook.llm.substring_dedup import dedup_passages
from vouchbook.llm.suffix_dedup import dedup_byte_strings
from vouchbook.llm.toxicity import score_toxicity, train_toxicity

TEXT, OTHER = generate_text(1), generate_text(2)
ROWS = [
    (1, TEXT),
    (1, TEXT),
    (2, TEXT),
    (None, TEXT),
    (None, TEXT),
    (3, None),
    (4, ""),
    (4, OTHER),
]
CONFLICTING_COLUMNS = "id ids row c0 count kept KEPT_BYTES score features removed_lines removed_spans passages"
SPECIAL_CHAR_COLUMN = "odd.`name`"


def round_trip(docs):
    model_path = get_tokenizer_path("piece_bpe_32k.model")
    return sentence_pieces.decode(sentence_pieces.encode(docs, model_path), model_path)


ROW_WISE_OPERATORS = {
    "quality": apply_rules,
    "sentence_pieces": round_trip,
    "toxicity": lambda docs: score_toxicity(docs, train_toxicity(docs, docs, trees=2)),
    "language": lambda docs: identify_language(docs, train_language_filters(docs)),
    "packing": lambda docs: pack(
        tokenize_and_chunk(docs, get_tokenizer_path("word_bpe_49k.json"), 1)
    ),
}
CROSS_ROW_OPERATORS = {
    "passages": dedup_passages,
    "lines": dedup_lines,
    "near_duplicates": drop_near_duplicates,
    "byte_strings": dedup_byte_strings,
}
OPERATORS = ROW_WISE_OPERATORS | CROSS_ROW_OPERATORS


@pytest.fixture(scope="module")
def odd(spark):
    extra_columns = {
        name: ["extra"] * len(ROWS)
        for name in [*CONFLICTING_COLUMNS.split(), SPECIAL_CHAR_COLUMN]
    }
    toxic_labels = [1, 0, None, 1, 1, 0, 0, 0]
    return create_documents_df(
        spark, ROWS, lang=["en", None] * 4, toxic=toxic_labels, **extra_columns
    )


@pytest.fixture(scope="module")
def on_odd(request, odd):
    return prefetch_results(request, lambda name: OPERATORS[name](odd).toArrow())


@pytest.fixture(scope="module")
def on_empty(request, odd):
    return prefetch_results(
        request, lambda name: OPERATORS[name](odd.limit(0)).toArrow()
    )


@pytest.mark.parametrize("name", ROW_WISE_OPERATORS)
def test_preserves_all_rows(name, on_odd):
    ids = on_odd[name].result()["doc_id"].combine_chunks()
    assert ids.sort() == pa.array(doc_id for doc_id, _ in ROWS).sort()


@pytest.mark.parametrize("name", CROSS_ROW_OPERATORS)
def test_deduplicates_by_id_and_passes_through_null_ids(name, on_odd):
    rows = on_odd[name].result().sort_by("doc_id").to_pylist()
    duplicate_rows = [] if name == "near_duplicates" else [(2, "")]
    expected = [
        (1, TEXT),
        *duplicate_rows,
        (3, None),
        (4, OTHER),
        (None, TEXT),
        (None, TEXT),
    ]
    assert [(row["doc_id"], row["text"]) for row in rows] == expected


@pytest.mark.parametrize("name", [name for name in OPERATORS if name != "packing"])
def test_preserves_extra_columns_without_duplicate_names(name, on_odd):
    result = on_odd[name].result()
    assert len({column.lower() for column in result.column_names}) == result.num_columns
    for column in (SPECIAL_CHAR_COLUMN, "row", "id", "passages", "features"):
        assert set(result[column].to_pylist()) == {"extra"}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_no_rows_with_same_columns(name, on_empty, on_odd):
    result = on_empty[name].result()
    assert (result.num_rows, result.column_names) == (
        0,
        on_odd[name].result().column_names,
    )
