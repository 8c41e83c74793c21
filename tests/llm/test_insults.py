"""Applying and learning the word weights of the rule against abuse. Texts and insults are made up for the test."""

import random

from pyspark.sql.functions import col

from scanlane.llm.insults import abuse_score, learn_word_weights
from scanlane.llm.quality import abuse_rule, drop_low_quality
from scanlane.llm.queries import build_quality_rules
from tests.llm.corpus import (
    documents,
    make_near_duplicate,
    generate_words,
    add_conflicting_columns,
)
from tests.support import collect_sorted_rows


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, toxic int").coalesce(1)


def get_weighted_words(docs, labels):
    return list(learn_word_weights(docs, labels))


def test_abuse_score_matches_whole_words_case_insensitively(spark):
    texts = ["Zöf ZÖFT, zöft-zöf", "zö zöfte ézöf zöfé", "maß MAß a.b axb", ""]
    weight_maps = {"zöf": 1, "Zöft": 10, "maß": 100, "a.b": 1_000, "": 5}, {}
    score_cols = [
        abuse_score(col("text"), weights).alias(f"n{i}")
        for i, weights in enumerate(weight_maps)
    ]
    result = documents(spark, enumerate(texts)).select("doc_id", *score_cols)
    assert collect_sorted_rows(result) == [
        (0, 22, 0),
        (1, 0, 0),
        (2, 1_200, 0),
        (3, 0, 0),
    ]


def test_weights_grow_with_evidence_and_low_weight_words_reject_only_in_combination(
    spark,
):
    rng = random.Random(27)
    doc_ids_by_word = {
        "grömp": range(48),
        "snarv": range(3),
        "plick": range(40, 49),
        "zöft": range(45, 60),
    }
    texts = [
        generate_words(rng, 60)
        + [word for word, doc_ids in doc_ids_by_word.items() if n in doc_ids]
        for n in range(60)
    ]
    labels = create_labels_df(spark, [(n, int(n < 48)) for n in range(60)])
    weights = learn_word_weights(
        documents(spark, enumerate(map(" ".join, texts))), labels, min_votes=3
    )
    assert [weights.get(word) for word in doc_ids_by_word] == [921, 360, 206, None]
    held_out_texts = [
        ["grömp"],
        ["snarv", "plick"],
        ["snarv", "plick", "snarv"],
        ["grömp", *generate_words(rng, 2_000)],
    ]
    docs = documents(
        spark,
        [
            (n, " ".join(words + ["fine"] * 60))
            for n, words in enumerate(held_out_texts)
        ],
    )
    rule = abuse_rule(
        {word: weights[word] for word in doc_ids_by_word.keys() & weights.keys()}
    )
    assert collect_sorted_rows(drop_low_quality(docs, [rule]), "doc_id") == [(1,), (3,)]


def test_near_duplicates_of_toxic_text_do_not_weight_its_benign_words(spark):
    rng = random.Random(16)
    insults = ["grömp", "snarv", "plick", "zöft"]
    base_words = generate_words(rng, 200)
    toxic_texts = [
        generate_words(rng, 60) + ["the", *rng.sample(insults, 2)] for _ in range(30)
    ]
    toxic_texts += [
        make_near_duplicate(rng, base_words, 2) + insults for _ in range(40)
    ] + [["once", "only"]] * 9
    texts = [
        *map(
            " ".join,
            toxic_texts + [generate_words(rng, 60) + ["the"] for _ in range(30)],
        ),
        None,
        "",
    ]
    labels = [(n, int(n < len(toxic_texts))) for n in range(len(texts))] + [
        (None, 1),
        (0, 0),
        (1, 1),
        (100, None),
    ]
    docs = add_conflicting_columns(
        documents(spark, [*enumerate(texts), (0, texts[0]), (None, "stray")])
    )
    assert get_weighted_words(docs, create_labels_df(spark, labels)) == sorted(insults)


def test_learns_rare_insult_alongside_common_ones(spark):
    rng = random.Random(19)
    common_insults = ["grömp", "snarv", "plick", "zöft", "brulk", "quorf"]
    texts = [
        generate_words(rng, 60) + common_insults + ["vrax"] * (n < 5) for n in range(12)
    ]
    docs = documents(spark, enumerate(map(" ".join, texts)))
    assert get_weighted_words(
        docs, create_labels_df(spark, [(n, 1) for n in range(12)])
    ) == sorted([*common_insults, "vrax"])


def test_transitive_near_duplicates_count_once_for_either_label(spark):
    rng = random.Random(20)
    chain = [generate_words(rng, 200)]
    benign_words = generate_words(rng, 200)
    for _ in range(60):
        chain.append(make_near_duplicate(rng, chain[-1], 4))
    toxic_texts = [
        *chain[:-1],
        chain[-1] + ["vrax"],
        *(generate_words(rng, 60) + ["vrax"] for _ in range(8)),
    ]
    texts = toxic_texts + [
        make_near_duplicate(rng, benign_words, 2) + ["vrax"] for _ in range(10)
    ]
    labels = create_labels_df(
        spark, [(n, int(n < len(toxic_texts))) for n in range(len(texts))]
    )
    assert get_weighted_words(
        documents(spark, enumerate(map(" ".join, texts))), labels
    ) == ["vrax"]


def test_learned_rule_also_rejects_unlabelled_abuse(spark, tmp_path):
    rng = random.Random(17)
    docs = documents(
        spark,
        [
            (n, " ".join(generate_words(rng, 60) + ["Grömp", "snarv!"] * (n % 2)))
            for n in range(16)
        ],
    )
    create_labels_df(spark, [(n, n % 2) for n in range(12)]).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    filtered_df = drop_low_quality(docs, build_quality_rules(docs, str(tmp_path)))
    assert collect_sorted_rows(filtered_df, "doc_id") == [(n,) for n in range(0, 16, 2)]


def test_learns_insults_of_any_length(spark):
    rng = random.Random(24)
    long_insult = "grömpsnarv" * 8
    docs = documents(
        spark,
        [(n, " ".join([*generate_words(rng, 60), long_insult])) for n in range(6)],
    )
    assert get_weighted_words(
        docs, create_labels_df(spark, [(n, 1) for n in range(6)])
    ) == [long_insult]
    assert (
        collect_sorted_rows(
            docs.select(abuse_score(col("text"), {long_insult: 1, "z" * 5_000: 1}))
        )
        == [(1,)] * 6
    )


def test_empty_labels_return_no_weights(spark):
    assert (
        get_weighted_words(documents(spark, [(1, "text")]), create_labels_df(spark, []))
        == []
    )
