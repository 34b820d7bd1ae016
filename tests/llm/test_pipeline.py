"""Tests for the corpus pipeline, from raw documents to packed sequences."""

import pyarrow as pa

import corpus_pipeline
from tests.llm.corpora import (
    create_documents_df,
    replace_words,
    generate_text,
    table,
    write_source,
)
from tests.support import collect_tuples


def test_each_stage_removes_expected_content_and_preserves_schema(spark, tmp_path):
    clean_text = generate_text(1, 400)
    passage = generate_text(2, 30)
    words = clean_text.split()
    rewrapped = "\n".join(" ".join(words[i : i + 20]) for i in range(0, 400, 20))
    rows = [
        (1, f"{clean_text}\nAll rights reserved."),
        (1, f"{clean_text}\nAll rights reserved."),
        (2, "too short"),
        (3, None),
        (4, f"{generate_text(4)} {passage}\nall rights reserved"),
        (5, clean_text),
        (6, replace_words(rewrapped, [7])),
        (7, f"{passage}/{generate_text(7)}"),
        (None, clean_text),
    ]
    nulls = pa.nulls(len(rows), pa.int64())
    docs = create_documents_df(
        spark, rows, n_chars=nulls, kept=["own"] * len(rows), row=nulls
    )
    input_dtypes, ids_by_stage = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, "").write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        ids_by_stage[name] = sorted(doc_id or 0 for doc_id, *_ in collect_tuples(docs))
        assert docs.dtypes == input_dtypes
    assert ids_by_stage == {
        "quality_rules": [0, 1, 1, 4, 5, 6, 7],
        "line_dedup": [0, 1, 4, 6, 7],
        "minhash_dedup": [0, 1, 4, 7],
        "suffix_array_dedup": [0, 1, 4, 7],
    }
    expected_texts = {
        1: rows[0][1],
        4: f"{generate_text(4)} {passage}",
        7: f"/{generate_text(7)}",
        None: clean_text,
    }
    assert set(collect_tuples(docs)) == {
        (doc_id, text, len(text), "own", None)
        for doc_id, text in expected_texts.items()
    }


def test_end_to_end_run_packs_remaining_documents(spark, tmp_path):
    texts = {1: generate_text(1), 2: generate_text(1), 3: generate_text(3, 3000), 4: ""}
    packed_df = corpus_pipeline.run_pipeline(
        spark, write_source(tmp_path, documents=table(texts))
    )
    assert sorted(collect_tuples(packed_df["doc_id", "piece"])) == [
        (1, 0),
        (3, 0),
        (3, 1),
        (3, 2),
    ]


def test_empty_input_returns_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run_pipeline(
        spark, write_source(tmp_path, documents=table({}))
    ).isEmpty()
