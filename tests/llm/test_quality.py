"""Text measures against plain Python, and the cascade of rules. Junk and insults are made up for the test."""

import random
import re
from collections import Counter

from pyspark.sql.functions import array, array_compact, expr, raise_error, when

from scanlane.llm.quality import (
    DEFAULT_RULES,
    Rule,
    passes_all_rules,
    drop_low_quality,
    evaluate_quality,
    profile_rules,
)
from scanlane.llm.queries import read
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    sort_rows,
    generate_words,
    add_conflicting_columns,
    build_rows_with_edge_cases,
    split_words,
)
from tests.support import collect_sorted_rows

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def compute_expected_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_python_reference(spark):
    rng = random.Random(8)
    texts = [
        " ".join(generate_words(rng, 60_000, vocabulary=60)),
        "a b\r\na b\n \na b\n \na b c",
        "a b c a b c",
        "x x x x",
    ]
    texts += [
        "".join(rng.choices(["a", "b", "É", "#", " ", " ", "\n"], k=120))
        for _ in range(50)
    ]
    rows = build_rows_with_edge_cases(texts)
    result = evaluate_quality(
        add_conflicting_columns(documents(spark, rows)), report=METRIC_COLUMNS
    ).toArrow()
    assert collect_sorted_rows(result, "doc_id", *METRIC_COLUMNS) == sort_rows(
        (doc_id, *compute_expected_metrics(text)) for doc_id, text in rows
    )
    assert_conflicting_columns_preserved(result)


def test_each_default_rule_rejects_only_its_target_text(spark):
    clean_words = generate_words(random.Random(9), 50)
    low_quality_texts = {
        "too_short": " ".join(clean_words[:49]),
        "repetitive": " ".join(clean_words + clean_words[:20]),
        "odd_word_length": " ".join(word * 3 for word in clean_words),
        "many_symbols": " ".join(f"{word}#" for word in clean_words),
        "repeated_lines": "\n".join(
            [*("ab"[n % 2] for n in range(7)), " ".join(clean_words)]
        ),
        "few_letters": " ".join(
            f"{word[:2]}{n:04}" for n, word in enumerate(clean_words)
        ),
        "shouting": " ".join(clean_words).upper(),
        "abusive": " ".join(["Stupid", *clean_words, "idiot!"]),
    }
    texts = {
        **low_quality_texts,
        "clean": " ".join(clean_words),
        "mild": " ".join([*clean_words, "trash", "idiotic", "éclown"]),
    }
    docs_df = spark.createDataFrame(texts.items(), "kind string, text string")
    failed_rules = array_compact(
        array(*(when(~passes_all_rules([rule]), rule.name) for rule in DEFAULT_RULES))
    )
    assert dict(collect_sorted_rows(docs_df.select("kind", failed_rules))) == {
        kind: (kind,) * (kind in low_quality_texts) for kind in texts
    }
    assert collect_sorted_rows(drop_low_quality(docs_df), "kind") == [
        ("clean",),
        ("mild",),
    ]


def test_rules_are_ordered_by_rejections_per_cost(spark):
    rng = random.Random(10)
    docs_df = documents(
        spark,
        [(n, "abcd"[n % 4] + " ".join(generate_words(rng, 3_000))) for n in range(80)],
    )
    rules = [
        Rule("idle", lambda metrics: metrics["text"] == ""),
        Rule(
            "costly",
            lambda metrics: (metrics["n_repeat_words"] >= 0) & (metrics["text"] < "d"),
        ),
        Rule("cheap", lambda metrics: metrics["text"] < "c"),
    ]
    profiles = profile_rules(docs_df, rules)
    assert [(p.rule.name, p.rejected_share) for p in profiles] == [
        ("cheap", 0.5),
        ("costly", 0.75),
        ("idle", 0),
    ]


def test_rules_short_circuit_after_first_rejection(spark):
    docs_df = documents(spark, [(1, "junk"), (2, "fine")])
    first_rule = Rule("first", lambda metrics: metrics["text"] == "junk")
    later_rule = Rule(
        "later",
        lambda metrics: when(
            metrics["text"] == "junk", raise_error("reached").cast("boolean")
        ),
    )
    assert collect_sorted_rows(
        docs_df.filter(passes_all_rules([first_rule, later_rule]))
    ) == [(2, "fine")]


def test_keeps_clean_documents_and_drops_junk_and_toxic_english(spark, sample_dir):
    evaluated_df = evaluate_quality(
        read(spark, sample_dir, "documents"), report=["n_words"]
    ).filter("n_words >= 50")
    labelled_df = evaluated_df.join(read(spark, sample_dir, "labels"), "doc_id")
    category = expr(
        "case when quality = 0 then 'junk' when toxic = 0 then 'clean' else lang end"
    )
    pass_rates = dict(
        collect_sorted_rows(labelled_df.groupBy(category).agg(expr("avg(int(kept))")))
    )
    assert (pass_rates["clean"], pass_rates["junk"], pass_rates["en"]) == (1, 0, 0)


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(documents(spark, []), report=METRIC_COLUMNS).isEmpty()
