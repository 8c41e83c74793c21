"""Language identification by hierarchical classification.

A text's language family is predicted first, then its language within that family. Each step is a
vote among one-vs-one linear support vector machines (SVMs), so the classifier for two closely
related languages uses all its weights on the features that distinguish just those two.
"""

from __future__ import annotations

import math
import random
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, create_map, lit, when, xxhash64

from scanlane.llm.batches import Batches, as_bytes, slice_batches, with_arrow_columns
from scanlane.llm.linear_svm import Features, extract_features, fit, tokenize_words
from scanlane.sources.scratch import stage, staging_scope

UNDETERMINED = "und"
SAMPLE_PER_LANGUAGE = 500

# ISO 639-1 codes by language family. Any other label is treated as its own family.
FAMILIES = {
    "Baltic": ("lt", "lv"),
    "Celtic": ("br", "cy", "ga", "gd"),
    "Finnic": ("et", "fi"),
    "Germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "Indo-Aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "Malayic": ("id", "ms"),
    "Romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "Slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "Turkic": ("az", "kk", "ky", "tr", "uz"),
}

# Limits the size of the broadcast model: each classifier takes 128 KB.
_MAX_CLASSIFIERS = 2048
# Excerpt lengths in words. Training uses these as well as each full text, so short texts are recognised too.
_EXCERPT_WORDS = (1, 2, 4, 12)


@dataclass(frozen=True)
class LanguageModel:
    """The trained languages by family, and SVM weights for each (family, positive, negative) class pair.

    For a classifier between two families, the family in the key is the empty string.
    """

    families: dict[str, list[str]]
    machines: dict[tuple[str, str, str], np.ndarray]


def train_language_model(
    labelled: DataFrame,
    *,
    families: Mapping[str, Sequence[str]] = FAMILIES,
    sample_per_language: int = SAMPLE_PER_LANGUAGE,
) -> LanguageModel:
    """Train on the `text` and `lang` of labelled rows that contain a letter. Each classifier is fitted in one task.

    At most `sample_per_language` distinct texts are used per language. They are sampled by
    hash, so the model does not depend on row order or on duplicate rows.
    """
    rows = labelled.select("lang", "text").filter(
        col("lang").isNotNull() & _has_letter()
    )
    rows = rows.withColumn("draw", xxhash64("text"))
    cutoffs = _sample_hash_cutoffs(rows, sample_per_language)
    family_by_language = {
        language: family
        for family, languages in families.items()
        for language in languages
    }
    trained_families: dict[str, list[str]] = {}
    for language in sorted(cutoffs):
        trained_families.setdefault(
            family_by_language.get(language, f"only {language}"), []
        ).append(language)

    class_pairs = {
        ("", pos, neg): (trained_families[pos], trained_families[neg])
        for pos, neg in combinations(trained_families, 2)
    }
    for family, languages in trained_families.items():
        class_pairs |= {
            (family, pos, neg): ([pos], [neg])
            for pos, neg in combinations(languages, 2)
        }
    if len(class_pairs) > _MAX_CLASSIFIERS:
        raise ValueError(
            "too many languages meet each other; group them into families of even size"
        )
    assignments = [
        (language, cutoffs[language], classifier_id, sign)
        for classifier_id, classes in enumerate(class_pairs.values())
        for sign, languages in zip((1, -1), classes)
        for language in languages
    ]
    assignments = labelled.sparkSession.createDataFrame(
        assignments, "lang string, cutoff bigint, contest int, sign int"
    )
    sample = rows.join(broadcast(assignments), "lang").filter("draw <= cutoff")
    sample = sample.select("contest", "sign", "draw", "text").distinct()
    fitted = sample.groupBy("contest").applyInArrow(
        _fit_classifier, "contest int, weights binary"
    )
    weights = {
        classifier_id: np.frombuffer(weight_bytes, np.float32)
        for classifier_id, weight_bytes in fitted.collect()
    }
    return LanguageModel(
        trained_families,
        {key: weights[classifier_id] for classifier_id, key in enumerate(class_pairs)},
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and its `score` from 0 to 1, predicted from the full `text` alone.

    The score increases with the winning margins of the family and the language. A text that is null or has
    no letters, or any text if the model is empty, gets "und" with score 0. Exact ties go to the first language
    in alphabetical order. A very long text is held in memory in full, at roughly thirty times its size.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.families, model.machines)
    )

    def predict(batches: Batches) -> Iterator[dict]:
        local_model = LanguageModel(*broadcast_model.value)
        for batch in slice_batches(batches):
            languages, scores = zip(
                *(_predict(local_model, text) for text in as_bytes(batch["text"]))
            )
            yield {"lang_pred": languages, "score": scores}

    text_with_letters = when(_has_letter(), col("text"))
    return with_arrow_columns(
        docs, predict, "lang_pred string, score double", text=text_with_letters
    )


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


@staging_scope()
def _sample_hash_cutoffs(rows: DataFrame, sample_size: int) -> dict[str, int]:
    """Return the highest hash included in each language's sample.

    Hashes are uniformly distributed, so the cutoff can be estimated from a language's row count. Only the lowest
    hashes, about twice the sample size, are collected, and no task has to sort all rows of a language.
    """
    hashes = stage(rows.select("lang", "draw").distinct())
    counts = hashes.groupBy("lang").count().limit(_MAX_CLASSIFIERS + 2).collect()
    if len(counts) > _MAX_CLASSIFIERS + 1:
        raise ValueError("too many languages")
    fractions = create_map(
        *(
            lit(item)
            for lang, count in counts
            for item in (lang, (2 * sample_size + 50) / count)
        )
    )
    lowest_hashes = (
        hashes.filter(col("draw") / 2.0**64 + 0.5 <= fractions[col("lang")]).collect()
        if counts
        else []
    )
    return {
        lang: [row.draw for row in group][:sample_size][-1]
        for lang, group in groupby(sorted(lowest_hashes), itemgetter(0))
    }


def _fit_classifier(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    examples = []
    for batch in batches:
        classifier_id = batch["contest"][:1]
        for text_hash, sign, text in zip(
            batch["draw"].to_pylist(),
            batch["sign"].to_pylist(),
            as_bytes(batch["text"]),
        ):
            words, rng = tokenize_words(text), random.Random(text_hash)
            spans = [
                (rng.randrange(len(words) - size), size)
                for size in _EXCERPT_WORDS
                if size < len(words)
            ]
            for excerpt in (
                words,
                *(words[start : start + size] for start, size in spans),
            ):
                examples.append((text_hash, sign, extract_features(excerpt)))
    _, signs, vectors = zip(*sorted(examples, key=lambda example: example[:2]))
    yield pa.record_batch(
        {"contest": classifier_id, "weights": [fit(vectors, signs).tobytes()]}
    )


def _predict(model: LanguageModel, text: bytes) -> tuple[str, float]:
    if not text or not model.families:
        return UNDETERMINED, 0.0
    vector = extract_features(tokenize_words(text))
    family, family_score = _one_vs_one_vote(model, "", list(model.families), vector)
    language, language_score = _one_vs_one_vote(
        model, family, model.families[family], vector
    )
    return language, family_score * language_score


def _one_vs_one_vote(
    model: LanguageModel, family: str, classes: Sequence[str], vector: Features
) -> tuple[str, float]:
    """Return the class with the most votes, breaking ties by highest minimum margin, and that margin as a score."""
    indices, values = vector
    margins = {label: [math.inf] for label in classes}
    for pos, neg in combinations(classes, 2):
        margin = float(model.machines[family, pos, neg].take(indices) @ values)
        margins[pos].append(margin)
        margins[neg].append(-margin)
    winner = max(
        classes,
        key=lambda label: (
            sum(margin > 0 for margin in margins[label]),
            min(margins[label]),
        ),
    )
    return winner, (1 + math.tanh(2 * min(margins[winner]))) / 2
