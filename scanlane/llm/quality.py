"""Rule-based quality filtering as a short-circuit cascade, using only Spark SQL functions.

A document is dropped if any rule rejects it, so rule order affects only performance. Each rule's cost
and rejection rate are profiled on a sample. The rules are then ordered by rejection rate per unit cost
in a single CASE expression, which short-circuits on the first match.

The default thresholds loosely follow Rae et al., "Scaling Language Models" (2021), appendix A.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    reflect,
    struct,
    try_divide,
    when,
)

from scanlane.llm.columns import bind_once, apply_preserving_columns
from scanlane.llm.insults import PRIOR_WEIGHTS, abuse_score
from scanlane.llm.text_measures import MEASURES
from scanlane.sources.scratch import stage, staging_scope

SAMPLE_ROWS = 1000


class Measures(dict[str, Column]):
    """Column expressions for "text" and each of `MEASURES`. Measures are built lazily on first access.

    Measures named in `precomputed` are read from existing columns.
    """

    def __init__(self, precomputed: Sequence[str] = ()):
        super().__init__(
            {name: col(name) for name in precomputed}, text=coalesce("text", lit(""))
        )

    def __missing__(self, name: str) -> Column:
        return self.setdefault(name, MEASURES[name](self["text"]).cast("bigint"))


@dataclass(frozen=True)
class Rule:
    """A named predicate that rejects a document when true. A null result does not reject."""

    name: str
    rejects: Callable[[Measures], Column]


@dataclass(frozen=True)
class RuleProfile:
    """A rule's rejection rate and mean evaluation time per document, measured on a sample."""

    rule: Rule
    rejected_share: float
    nanoseconds: float


def _per_word_condition(
    measure: str, predicate: Callable[[Column], Column]
) -> Callable[[Measures], Column]:
    return lambda measures: bind_once(
        try_divide(measures[measure], measures["n_words"]), predicate
    )


def abuse_rule(
    weights: Mapping[str, int] = PRIOR_WEIGHTS, min_score: int = 900
) -> Rule:
    """Build a rule that rejects texts with an abuse score of at least `min_score` in total and 0.5 per word."""

    def is_abusive(measures: Measures) -> Column:
        score = abuse_score(measures["text"], weights)
        return bind_once(
            score,
            lambda total: (total >= min_score) & (2 * total >= measures["n_words"]),
        )

    return Rule("abusive", is_abusive)


TOO_SHORT = Rule("too_short", lambda measures: measures["n_words"] < 50)
REPETITIVE = Rule(
    "repetitive", lambda measures: 2 * measures["n_repeat_words"] > measures["n_words"]
)
FORM_RULES = (
    TOO_SHORT,
    REPETITIVE,
    Rule(
        "odd_word_length",
        _per_word_condition("word_chars", lambda mean: ~mean.between(2, 12)),
    ),
    Rule("many_symbols", _per_word_condition("n_symbols", lambda ratio: ratio > 0.1)),
    Rule(
        "repeated_lines",
        lambda measures: 2 * measures["n_dup_lines"] > measures["n_lines"],
    ),
    Rule(
        "few_letters",
        lambda measures: 2 * measures["n_non_letters"] > measures["word_chars"],
    ),
    Rule(
        "shouting", lambda measures: 2 * measures["n_capitals"] > measures["word_chars"]
    ),
)
DEFAULT_RULES = (*FORM_RULES, abuse_rule())


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    *,
    report: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Add the measures named in `report` and a `kept` flag that is true if no rule rejects the `text`.

    Null text is treated as empty. Rules reuse the reported measures instead of recomputing them.
    `sample_rows` limits the sample used to order the rules and never affects the result.
    """
    profiles = profile_rules(docs, rules, report=report, sample_rows=sample_rows)
    return _with_measures(docs, report).withColumn(
        "kept", passes_all_rules([profile.rule for profile in profiles], report)
    )


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    *,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, unchanged. The two counts most rules need are computed once."""
    options = {"report": ("n_words", "word_chars"), "sample_rows": sample_rows}
    return apply_preserving_columns(
        docs, lambda df: evaluate_quality(df, rules, **options).filter("kept")
    )


def passes_all_rules(rules: Sequence[Rule], report: Sequence[str] = ()) -> Column:
    """Return whether a row passes all rules, evaluating them in order and stopping at the first rejection."""
    measures = Measures(report)
    rejection_reason = when(lit(False), None)
    for rule in rules:
        rejection_reason = rejection_reason.when(rule.rejects(measures), rule.name)
    return rejection_reason.isNull()


@staging_scope()
def profile_rules(
    docs: DataFrame,
    rules: Sequence[Rule],
    *,
    report: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> list[RuleProfile]:
    """Profile each rule separately on about `sample_rows` documents and sort by rejections per unit cost, descending."""
    row_count = docs.count()
    if not rules:
        return []
    sample_df = docs.select("text").sample(
        min(sample_rows / max(row_count, 1), 1.0), seed=0
    )
    sample_df, measures = stage(
        _with_measures(sample_df.hint("rebalance"), report)
    ), Measures(report)

    def time_rule(index: int, rule: Rule) -> DataFrame:
        # Time the rule inside the query to exclude planning and scheduling overhead, which would dominate.
        nano_time = reflect(lit("java.lang.System"), lit("nanoTime")).cast("bigint")
        rejected = when(rule.rejects(measures), 1).otherwise(0)
        timed_df = sample_df.select(array(nano_time, rejected, nano_time).alias("at"))
        return timed_df.selectExpr(
            f"{index} as rule", "at[1] as rejected", "at[2] - at[0] as took"
        )

    timings_df = reduce(
        DataFrame.unionByName,
        (time_rule(index, rule) for index, rule in enumerate(rules)),
    )
    means = {
        row[0]: row[1:]
        for row in timings_df.groupBy("rule").avg("rejected", "took").collect()
    }
    profiles = [
        RuleProfile(rule, *means.get(index, (0.0, 0.0)))
        for index, rule in enumerate(rules)
    ]
    return sorted(
        profiles,
        key=lambda p: (-p.rejected_share / max(p.nanoseconds, 1), p.nanoseconds),
    )


def _with_measures(docs: DataFrame, names: Sequence[str]) -> DataFrame:
    """Add measure columns via a generator, which blocks the predicate pushdown that would recompute them."""
    measures = Measures()
    measures_struct = struct(*(measures[name].alias(name) for name in names))
    return (
        docs.drop(*names).select("*", inline(array(measures_struct))) if names else docs
    )
