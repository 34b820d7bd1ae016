"""Tests for MinHash near-duplicate groups, checked against an exact pairwise comparison."""

import random

import pytest

from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    replace_words,
    generate_text,
    read_texts,
)
from vouchbook.llm.near_dedup import MinHash, near_duplicate_groups
from vouchbook.llm.queries import minhash_dedup


def test_handles_threshold_boundary_transitive_matches_short_texts_and_large_cluster(
    spark, monkeypatch
):
    monkeypatch.setattr("vouchbook.llm.near_dedup._TILE_SIDE", 100)
    rng = random.Random(0)
    base_text = generate_text(1, 104)
    chain_text = generate_text(2, 200)
    cluster_text = generate_text(3, 100)
    texts = [
        base_text,
        " ".join(base_text.split()[:79]),
        " ".join(base_text.split()[-78:]),
        *(replace_words(chain_text, range(0, 30 * step, 10)) for step in range(6)),
        *EDGE_CASE_TEXTS * 2,
        "Two  WORDS",
        "two\nwords",
        "ÉTÉ",
        "Été",
        "a b " * 30,
        "b a " * 9,
        generate_text(4, 40_000),
        replace_words(generate_text(4, 40_000), range(0, 5000, 5)),
        *[cluster_text] * 100,
        *(
            replace_words(
                cluster_text, rng.sample(range(100), rng.randrange(1, 6)), str(i)
            )
            for i in range(600)
        ),
    ]
    texts = dict(enumerate(texts))
    groups = collect_by_id(near_duplicate_groups(create_documents_df(spark, texts)))
    assert groups == brute_force.near_duplicate_groups(texts)
    assert [groups[doc_id][1] for doc_id in range(9)] == [0, 0, 2, 3, 3, 3, 3, 3, 3]


def test_groups_match_brute_force_on_sample_data(spark, sample_tables):
    source = sample_tables("sf0.01")
    expected = brute_force.near_duplicate_groups(read_texts(source))
    assert collect_by_id(minhash_dedup(spark, source)) == expected


@pytest.mark.parametrize(
    "settings", [{"bands": 0}, {"band_rows": 0}, {"min_percent": 0}]
)
def test_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        MinHash(**settings)
