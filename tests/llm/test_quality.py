"""Tests for text quality metrics, filter rules and rule ordering."""

from pyspark.sql.functions import assert_true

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
from tests.support import assert_same_rows, get_executed_plan
from vouchbook.llm.quality import (
    Rule,
    RuleProfile,
    apply_rules,
    order_rules,
    profile_rules,
    run_cascade,
)
from vouchbook.llm.queries import quality_rules


def test_metrics_for_edge_case_and_long_texts(spark, tmp_path):
    texts = generate_corpus(1, 40) | {1: generate_text(1, 60_000, "ab")}
    source = write_source(tmp_path, documents=table(texts))
    result_df = quality_rules(spark, source)
    expected = {
        doc_id: brute_force.quality_measures(text) for doc_id, text in texts.items()
    }
    assert {
        doc_id: row[:5] for doc_id, row in collect_by_id(result_df).items()
    } == expected
    assert_same_rows(result_df, run_reference_query("quality_verdicts", source))
    assert "Exchange" not in get_executed_plan(
        result_df
    ) and "Python" not in get_executed_plan(result_df)


def test_results_match_reference_query_and_labels_on_sample_data(spark, sample_tables):
    source = sample_tables("sf0.01")
    result_df = quality_rules(spark, source)
    assert_same_rows(result_df, run_reference_query("quality_verdicts", source))
    labelled_df = result_df.join(
        spark.read.parquet(f"{source}/labels.parquet"), "doc_id"
    )
    assert labelled_df.where("NOT base_failed AND kept != (quality = 1)").isEmpty()


def test_each_rule_rejects_matching_low_quality_text(spark):
    words = generate_text(0, 120).split()
    texts_by_rule = {
        None: " ".join(words[:50]),
        "too_short": " ".join(words[:49]),
        "repeated_words": " ".join(words + words[:41]),
        "symbols": "# ".join(words),
        "short_words": " ".join(chr(0x4E00 + i) for i in range(60)),
        "long_words": " ".join(word * 6 for word in words),
        "repeated_lines": " ".join(words) + "\nmenu" * 4,
        "few_letters": " 123 ".join(words),
        "shouting": " ".join(words).upper(),
    }
    actual = collect_by_id(
        apply_rules(create_documents_df(spark, enumerate(texts_by_rule.values()))).drop(
            "text"
        )
    )
    assert actual == {
        doc_id: (name, name is None) for doc_id, name in enumerate(texts_by_rule)
    }


def test_orders_rules_by_rejection_rate_per_cost():
    rule_stats = {
        "idle": (0, 5),
        "dear": (0.9, 100),
        "cheap idle": (0, 1),
        "sharp": (0.2, 10),
    }
    profiles = [
        RuleProfile(Rule(name, None), *values) for name, values in rule_stats.items()
    ]
    assert [rule.name for rule in order_rules(profiles)] == [
        "sharp",
        "dear",
        "cheap idle",
        "idle",
    ]


def test_profiles_measure_selectivity_and_cost(spark):
    docs = create_documents_df(
        spark,
        {i: generate_text(i, 3000) + " end" * (i % 4 == 0) * 9 for i in range(20)},
    )
    rules = [
        Rule("dear", lambda metrics: metrics["n_repeat_words"] > 0),
        Rule("cheap", lambda metrics: metrics["n_words"] > 3000),
    ]
    expensive, cheap = profile_rules(docs, rules)
    assert expensive.rejection == cheap.rejection == 0.25
    assert order_rules([expensive, cheap]) == rules[::-1]


def test_cascade_short_circuits_on_rejected_documents(spark):
    cascade = [
        Rule("short", lambda metrics: metrics["n_words"] < 2),
        Rule("guard", lambda metrics: assert_true(metrics["n_words"] >= 2).isNotNull()),
    ]
    result_df = run_cascade(
        create_documents_df(spark, {1: "one", 2: "one two", 3: None}), cascade
    )
    assert collect_by_id(result_df["doc_id", "kept"]) == {
        1: (False,),
        2: (True,),
        3: (False,),
    }
