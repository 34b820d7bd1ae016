"""Tests for the language and toxicity classifiers: holdout accuracy and model internals."""

import zlib
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import (
    collect_by_id,
    create_documents_df,
    generate_text,
    write_source,
)
from vouchbook.llm.language import identify_language, train_language_filters
from vouchbook.llm.queries import language_id, toxicity
from vouchbook.llm.toxicity import score_toxicity, train_toxicity
from vouchbook.llm.toxicity_features import FEATURE_NAMES, extract_features

# More synthetic languages than fit in a one-byte bitmask; adjacent alphabets overlap by half.
ALPHABETS = {
    f"l{n}": "abcdefghijklmnopqrstéж中文"[2 * n : 2 * n + 4] for n in range(11)
}


def mask_holdout_labels(source_dir, table_name, label_col, placeholder):
    """Return the true holdout labels and the table with those labels set to ``placeholder``."""
    rows = pq.read_table(f"{source_dir}/{table_name}.parquet").to_pylist()
    true_labels = {}
    for row in rows:
        if zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2:
            true_labels[row["doc_id"]], row[label_col] = row[label_col], placeholder
    return true_labels, pa.Table.from_pylist(rows)


@pytest.fixture(scope="module")
def filters(spark):
    texts = enumerate(
        generate_text(0, 3000, alphabet) for alphabet in [*ALPHABETS.values(), "xyz"]
    )
    return train_language_filters(
        create_documents_df(spark, texts, lang=[*ALPHABETS, None])
    )


def test_predicts_holdout_languages_without_label_leakage(
    spark, tmp_path, sample_tables
):
    true_labels, docs = mask_holdout_labels(
        sample_tables("sf0.01"), "documents", "lang", "decoy"
    )
    predictions = collect_by_id(
        language_id(spark, write_source(tmp_path, documents=docs))
    )
    assert {
        doc_id for doc_id, row in predictions.items() if row[0]
    } == true_labels.keys()
    assert (
        np.mean(
            [predictions[doc_id][1] == lang for doc_id, lang in true_labels.items()]
        )
        > 0.98
    )
    assert all(
        lang != "decoy" and 0 <= score <= 1 for _, lang, score in predictions.values()
    )


def test_language_id_handles_many_languages_long_texts_and_texts_without_letters(
    spark, filters
):
    texts = [generate_text(1, 20, alphabet).upper() for alphabet in ALPHABETS.values()]
    texts += [
        generate_text(2, 20_000, "abcd") + " " + generate_text(3, 30_000, "stéж"),
        None,
        "",
        "12 ?! ́",
    ]
    predictions = collect_by_id(
        identify_language(create_documents_df(spark, enumerate(texts)), filters)
    )
    assert [predictions[n][0] for n in range(len(texts))] == [
        *ALPHABETS,
        "l9",
        "und",
        "und",
        "und",
    ]
    assert predictions[0][1] > 0.95 and predictions[len(texts) - 1][1] == 0


def test_language_score_corrects_for_saturated_filter_false_positives(spark, filters):
    cells = filters.cells.copy()
    fp_rates = filters.false_positives.copy()
    cells[0] |= np.random.default_rng(0).random(cells.shape[1]) < 0.9
    fp_rates[0] = 0.9**2
    other_lang = next(lang for lang in ("l0", "l5") if lang != filters.languages[0])
    docs = create_documents_df(
        spark,
        {
            1: generate_text(4, 2000, ALPHABETS[other_lang])
            + " "
            + generate_text(5, 2000, "uvwxyz")
        },
    )
    uncorrected = collect_by_id(identify_language(docs, replace(filters, cells=cells)))[
        1
    ]
    corrected = collect_by_id(
        identify_language(docs, replace(filters, cells=cells, false_positives=fp_rates))
    )
    assert uncorrected[0] == filters.languages[0]
    assert corrected[1][1] < uncorrected[1]


def test_language_is_undetermined_without_training_labels(spark):
    docs = create_documents_df(
        spark, {1: "some text"}, lang=pa.array([None], pa.string())
    )
    assert collect_by_id(identify_language(docs, train_language_filters(docs))) == {
        1: (None, "und", 0)
    }


def test_predicts_holdout_toxicity_without_label_leakage(
    spark, tmp_path, sample_tables
):
    source_dir = sample_tables("sf0.1")
    true_labels, masked_labels = mask_holdout_labels(source_dir, "labels", "toxic", 1)
    docs = pq.read_table(f"{source_dir}/documents.parquet")
    predictions = collect_by_id(
        toxicity(spark, write_source(tmp_path, documents=docs, labels=masked_labels))
    )
    assert len(predictions) == len(docs)
    assert all(
        0 <= score <= 1 and flag == (score >= 0.3)
        for _, score, flag in predictions.values()
    )
    is_toxic = np.array(list(true_labels.values()), bool)
    _, scores, flagged = map(
        np.array, zip(*(predictions[doc_id] for doc_id in true_labels))
    )
    assert flagged[is_toxic].mean() > 0.9 and flagged[~is_toxic].mean() < 0.01
    assert abs(scores.mean() - is_toxic.mean()) < 0.02


@pytest.mark.parametrize(
    ("toxic", "score"), [([None, 7], 0), ([0, 0], 0), ([1, None], 1)]
)
def test_single_class_labels_give_constant_score(spark, toxic, score):
    docs = create_documents_df(spark, {1: "one", 2: None}, toxic=toxic)
    scored_df = score_toxicity(docs.drop("toxic"), train_toxicity(docs, docs))
    assert collect_by_id(scored_df) == {1: (score,), 2: (score,)}


def test_features_handle_obfuscation_and_respect_document_boundaries():
    # The insults are synthetic test data.
    texts = [
        "YOU id1ot, such a m.o.r.o.n!!",
        "stuuupid grobnaks here",
        "",
        "you have 100 cats",
    ]
    lexicon = pa.array(["grob*"]), np.array([[0.0], [0.6]])
    features = extract_features(
        pa.array(texts), *lexicon, np.ones(len(texts), int)
    ).to_pylist()
    toxic, lexicon_match, empty, benign = (
        dict(zip(FEATURE_NAMES, row, strict=True)) for row in features
    )
    assert {name: value for name, value in toxic.items() if value} == {
        "insult_count": 2,
        "insult_density": 0.4,
        "addressed_count": 2,
        "second_person_closeness": 1,
        "second_person_rate": 0.2,
        "capital_rate": 0.2,
        "exclamation_rate": 0.4,
        "punctuation_rate": 0.6,
        "obfuscation_rate": 0.4,
        "words": 5,
    }
    assert (
        lexicon_match["insult_count"],
        lexicon_match["strong_count"],
        lexicon_match["severe_count"],
    ) == (1, 1, 0)
    assert lexicon_match["second_person_closeness"] == benign["obfuscation_rate"] == 0
    assert set(empty.values()) == {0}
