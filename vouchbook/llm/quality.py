"""Filter low-quality documents with a short-circuit rule cascade, using only DataFrame functions.

A document is rejected by the first rule it fails, so rule order affects the cost but never whether
the document is kept. The cheapest order runs the rules with the highest rejection rate per unit of
cost first. Rejection rate and cost are both measured on a sample.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    expr,
    flatten,
    get,
    inline,
    length,
    lit,
    posexplode,
    reflect,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from vouchbook.llm.corpus import bind, named, columns_except


@dataclass(frozen=True)
class Text:
    """The document columns passed to rules. ``text["n_words"]`` returns one of the ``MEASURES``."""

    raw: Column
    words: Column
    known: Mapping[str, Column]

    def __getitem__(self, measure: str) -> Column:
        if measure in self.known:
            return self.known[measure]
        return MEASURES[measure](self).cast("long")


@dataclass(frozen=True)
class Rule:
    """A named predicate that is true for documents to reject."""

    name: str
    rejects: Callable[[Text], Column]


@dataclass(frozen=True)
class RuleProfile:
    """A rule's rejection rate on a sample and its median cost per document in nanoseconds."""

    rule: Rule
    rejection: float
    cost: float


def _non_blank_lines(text: Text) -> Column:
    return F.filter(split(text.raw, "\n"), lambda line: line.rlike(r"\S"))


def _count_words(text: Text, pattern: str) -> Column:
    return size(F.filter(text.words, lambda word: word.rlike(pattern)))


def _count_duplicate_lines(text: Text) -> Column:
    return bind(
        _non_blank_lines(text), lambda lines: size(lines) - size(array_distinct(lines))
    )


def _count_repeated_words(text: Text) -> Column:
    """Count words in repeated trigrams, finding candidates by hash and verifying them by text."""

    def trigram_at(start: Column) -> list[Column]:
        return [text.words[start + offset] for offset in range(3)]

    def to_trigram_struct(candidate: Column) -> Column:
        start = candidate.bitwiseAND(2**32 - 1).cast("int")
        return struct(
            concat_ws(" ", *trigram_at(start)).alias("words"), start.alias("start")
        )

    def pack_hash_and_start(start: Column) -> Column:
        return shiftleft(xxhash64(*trigram_at(start)), 32).bitwiseOR(start)

    starts = sequence(lit(0), size(text.words) - 3)
    candidates = _filter_duplicates_by_key(
        transform(starts, pack_hash_and_start), lambda item: shiftright(item, 32)
    )
    duplicates = _filter_duplicates_by_key(
        transform(candidates, to_trigram_struct), lambda item: item.words
    )
    positions = flatten(
        transform(duplicates, lambda item: sequence(item.start, item.start + 2))
    )
    return when(size(text.words) > 3, size(array_distinct(positions))).otherwise(0)


def _filter_duplicates_by_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return all items whose key occurs more than once. Items must sort by their key first."""

    def keep_duplicates(sorted_items: Column) -> Column:
        def has_adjacent_duplicate(item: Column, index: Column) -> Column:
            prev_item = get(sorted_items, index - 1)
            next_item = get(sorted_items, index + 1)
            return (key(item) == key(prev_item)) | (key(item) == key(next_item))

        return F.filter(sorted_items, has_adjacent_duplicate)

    return bind(sort_array(items), keep_duplicates)


# Words are split on ASCII whitespace. Lines are split on \n, and blank lines are ignored.
MEASURES: Mapping[str, Callable[[Text], Column]] = {
    "n_words": lambda text: size(text.words),
    # Total length of all words, in code points.
    "word_chars": lambda text: length(array_join(text.words, "")),
    "n_symbols": lambda text: regexp_count(text.raw, lit("[#*$%&|<>]")),
    "n_lines": lambda text: size(_non_blank_lines(text)),
    # Lines that duplicate an earlier line.
    "n_dup_lines": _count_duplicate_lines,
    # Words in trigrams that occur more than once, including the first occurrence.
    "n_repeat_words": _count_repeated_words,
    "n_letter_words": lambda text: _count_words(text, r"\p{L}"),
    # Words that start with two uppercase letters.
    "n_capital_words": lambda text: _count_words(text, r"^\p{Lu}{2}"),
}

# Baseline rules for any corpus: reject documents that are too short or too repetitive.
BASE_RULES = (
    Rule("too_short", lambda text: text["n_words"] < 50),
    Rule(
        "repeated_words",
        lambda text: 100 * text["n_repeat_words"] > 50 * text["n_words"],
    ),
)
DEFAULT_RULES = (
    *BASE_RULES,
    Rule("symbols", lambda text: 100 * text["n_symbols"] > 20 * text["n_words"]),
    Rule("short_words", lambda text: text["word_chars"] < 2 * text["n_words"]),
    Rule("long_words", lambda text: text["word_chars"] > 15 * text["n_words"]),
    Rule(
        "repeated_lines", lambda text: 100 * text["n_dup_lines"] > 50 * text["n_lines"]
    ),
    Rule(
        "few_letters", lambda text: 100 * text["n_letter_words"] < 70 * text["n_words"]
    ),
    Rule("shouting", lambda text: 100 * text["n_capital_words"] > 40 * text["n_words"]),
)


def apply_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    report: Sequence[str] = (),
    sample_size: int = 2000,
) -> DataFrame:
    """Add the ``report`` measures and the ``rejected_by`` and ``kept`` columns to every row.

    Null text is treated as empty. If a document fails several rules, ``rejected_by`` names the
    first in the profiled order, so unlike ``kept`` it may vary between runs.
    """
    ordered_rules = order_rules(profile_rules(docs, rules, report, sample_size))
    return run_cascade(docs, ordered_rules, report)


def profile_rules(
    docs: DataFrame,
    rules: Sequence[Rule],
    report: Sequence[str] = (),
    sample_size: int = 2000,
) -> list[RuleProfile]:
    """Profile each rule on about ``sample_size`` random documents, timing it on the executors.

    The ``report`` measures are precomputed, as in the cascade, so they do not add to a rule's cost.
    """
    if not rules:
        return []

    def nano_time() -> Column:
        return reflect(lit("java.lang.System"), lit("nanoTime")).cast("long")

    def time_rules(text: Text) -> Column:
        rejection_flags = (
            rule.rejects(text).eqNullSafe(True).cast("long") for rule in rules
        )
        return array(
            *(array(nano_time(), flag, nano_time()) for flag in rejection_flags)
        )

    sample_df = docs.select("text").sample(
        min(1.0, sample_size / max(docs.count(), 1)), seed=0
    )
    stats_df = (
        sample_df.select(
            posexplode(_evaluate_on_text(time_rules, report)).alias("rule", "trial")
        )
        .groupBy("rule")
        .agg(expr("avg(trial[1])"), expr("percentile_approx(trial[2] - trial[0], 0.5)"))
    )
    rule_stats = {
        index: (rate, max(cost, 1)) for index, rate, cost in stats_df.collect()
    }
    return [
        RuleProfile(rule, *rule_stats.get(index, (0, 1)))
        for index, rule in enumerate(rules)
    ]


def order_rules(profiles: Sequence[RuleProfile]) -> list[Rule]:
    """Sort rules by descending rejection rate per unit of cost, breaking ties by lowest cost."""
    ranked = sorted(
        profiles, key=lambda profile: (-profile.rejection / profile.cost, profile.cost)
    )
    return [profile.rule for profile in ranked]


def run_cascade(
    docs: DataFrame, ordered_rules: Sequence[Rule], report: Sequence[str] = ()
) -> DataFrame:
    """Like ``apply_rules``, but run the rules in the given order. A null result counts as a pass."""

    def evaluate_rules(text: Text) -> Column:
        failures = (when(rule.rejects(text), rule.name) for rule in ordered_rules)
        first_failure = coalesce(*failures, lit(None).cast("string")).alias(
            "rejected_by"
        )
        return array(
            struct(*(text[name].alias(name) for name in report), first_failure)
        )

    passthrough_cols = columns_except(docs, *report, "rejected_by", "kept")
    # The generator blocks predicate pushdown, which would evaluate the measures and rules again.
    evaluated_df = docs.select(
        *map(named, passthrough_cols), inline(_evaluate_on_text(evaluate_rules, report))
    )
    return evaluated_df.withColumn("kept", col("rejected_by").isNull())


def _evaluate_on_text(func: Callable[[Text], Column], report: Sequence[str]) -> Column:
    """Evaluate ``func``, computing the words and the ``report`` measures only once."""
    raw = coalesce("text", lit(""))

    def with_words(words: Column) -> Column:
        def with_measures(values: Column) -> Column:
            return func(
                Text(raw, words, {name: values[i] for i, name in enumerate(report)})
            )

        return bind(
            array(*(Text(raw, words, {})[name] for name in report)), with_measures
        )

    return bind(regexp_extract_all(raw, lit(r"\S+"), 0), with_words)
