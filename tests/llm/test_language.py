"""Tests for language identification on held-out documents and edge cases."""

import zlib

import numpy as np
import pytest
from pyspark.sql.functions import expr

from scanlane.llm.language import (
    LanguageModel,
    identify_languages,
    train_language_model,
)
from scanlane.llm.linear_svm import DIMENSIONS, extract_features, fit, tokenize_words
from scanlane.llm.queries import predicted_languages, read
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    add_conflicting_columns,
    build_rows_with_edge_cases,
    split_words,
)
from tests.support import read_rows, collect_sorted_rows


@pytest.fixture(scope="module")
def training(spark, sample_dir):
    return read(spark, sample_dir, "documents").filter("doc_id % 2 = 0")


@pytest.fixture(scope="module")
def model(training):
    return train_language_model(training, sample_per_language=60)


def create_labelled_df(spark, rows):
    return spark.createDataFrame(rows, "lang string, text string")


def test_predicts_language_of_held_out_documents(spark, sample_dir):
    labels = {row["doc_id"]: row["lang"] for row in read_rows(sample_dir, "documents")}
    result = collect_sorted_rows(predicted_languages(spark, sample_dir))
    assert [row[:2] for row in result] == [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 4 == 2) for doc_id in sorted(labels)
    ]
    for language in set(labels.values()):
        is_correct = [
            prediction == language
            for doc_id, held_out, prediction, _ in result
            if held_out and labels[doc_id] == language
        ]
        assert np.mean(is_correct) >= 0.95


def test_trains_pairwise_classifiers_between_and_within_families(model):
    assert set(model.machines) == {
        ("", "Germanic", "Romance"),
        ("Germanic", "de", "en"),
        ("Romance", "es", "fr"),
    }


def test_accuracy_on_short_held_out_snippets(spark, sample_dir, model):
    held_out_rows = [
        row for row in read_rows(sample_dir, "documents") if row["doc_id"] % 2
    ]
    snippets = create_labelled_df(
        spark,
        [
            (row["lang"], " ".join(split_words(row["text"])[30:35]))
            for row in held_out_rows
        ],
    )
    result = identify_languages(snippets.filter("text != ''"), model)
    assert result.agg(expr("avg(int(lang = lang_pred))")).first()[0] > 0.9


def test_training_is_invariant_to_row_order_and_duplicates(training, model):
    retrained_model = train_language_model(
        training.union(training).repartition(5), sample_per_language=60
    )
    assert all(
        np.array_equal(weights, retrained_model.machines[key])
        for key, weights in model.machines.items()
    )


def test_only_texts_without_letters_are_undetermined(spark, model):
    rows = build_rows_with_edge_cases(["12 34 !?", "😀 ½", "ß", "the " * 200_000])
    result = identify_languages(
        add_conflicting_columns(documents(spark, rows)), model
    ).toArrow()
    assert len(result) == len(rows)
    for text, language, score in collect_sorted_rows(
        result, "text", "lang_pred", "score"
    ):
        has_letters = any(char.isalpha() for char in text or "")
        assert (
            language in (("de", "en", "es", "fr") if has_letters else ("und",))
            and 0 <= score <= has_letters
        )
    assert_conflicting_columns_preserved(result)


@pytest.mark.parametrize(
    ("examples", "expected"),
    [
        ([], ["und"] * 3),
        ([(None, "aaa"), ("xx", None), ("yy", "123")], ["und"] * 3),
        ([("xx", "aaa")], ["xx"] * 3),
        (
            [
                ("xx", "aaa aa"),
                ("yy", "bbb bb"),
                ("es", "ccc cc"),
                ("pt", "ddd"),
                ("it", "eee"),
            ],
            ["xx", "yy", "es"],
        ),
    ],
)
def test_trains_with_any_number_of_labels(spark, examples, expected):
    docs = documents(spark, enumerate(["aaaa", "bbbb", "cccc"]))
    result = identify_languages(
        docs, train_language_model(create_labelled_df(spark, examples))
    )
    assert collect_sorted_rows(result, "doc_id", "lang_pred") == list(
        enumerate(expected)
    )


def test_empty_input_returns_no_rows(spark, model):
    assert identify_languages(documents(spark, []), model).isEmpty()


def to_dense(vector):
    indices, values = vector
    return np.bincount(indices, values, DIMENSIONS)


def test_svm_weights_match_gradient_descent():
    rng = np.random.default_rng(7)
    points, labels = rng.normal(size=(60, 12)), [1] * 20 + [-1] * 40
    points[:20] += 0.7
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    costs = np.array([4 * 60 / labels.count(label) for label in labels])
    signed_points = (points.T * labels).T
    weights = np.zeros(12)
    for _ in range(5_000):
        weights -= 0.005 * (
            weights
            - (costs * np.maximum(1 - signed_points @ weights, 0)) @ signed_points
        )
    examples = [(np.arange(12), point.astype(np.float32)) for point in points]
    assert np.allclose(
        fit(examples, labels, cost=4, epochs=300)[:12], weights, atol=1e-3
    )


def test_predictions_match_reference_one_vs_one_voting(spark, sample_dir, model):
    def select_class(family, candidates, vector):
        def score_candidate(candidate):
            classifier_keys = [
                key
                for key in model.machines
                if key[0] == family and candidate in key[1:]
            ]
            margins = [
                model.machines[key] @ vector * (1 if key[1] == candidate else -1)
                for key in classifier_keys
            ]
            return sum(margin > 0 for margin in margins), min(margins, default=0)

        return max(candidates, key=score_candidate)

    def predict(text):
        vector = to_dense(extract_features(tokenize_words(text.encode())))
        family = select_class("", model.families, vector)
        return select_class(family, model.families[family], vector)

    texts = [
        " ".join(["a", *split_words(row["text"])[:3]])
        for row in read_rows(sample_dir, "documents")[:300]
    ]
    result = identify_languages(documents(spark, enumerate(texts)), model)
    assert collect_sorted_rows(result, "doc_id", "lang_pred") == list(
        enumerate(map(predict, texts))
    )


def test_tie_resolves_to_first_language(spark):
    classifier_keys = [("", "Germanic", "Romance"), ("Germanic", "de", "en")]
    zero_weights = dict.fromkeys(classifier_keys, np.zeros(DIMENSIONS, np.float32))
    model = LanguageModel({"Germanic": ["de", "en"], "Romance": ["fr"]}, zero_weights)
    assert collect_sorted_rows(
        identify_languages(documents(spark, [(1, "word")]), model), "lang_pred", "score"
    ) == [("de", 0.25)]
