"""Two-stage language identification: predict the family, then the language within it.

Both stages use voting among one-versus-one linear support vector machines (SVMs) over hashed byte
n-grams. Each SVM is fitted in its own task, using the dual coordinate descent of Hsieh et al.,
"A Dual Coordinate Descent Method for Large-scale Linear SVM" (2008).
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import combinations, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    broadcast,
    ceil,
    col,
    create_map,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from planremit.llm.arrays import chunks, loads, padded_bytes, run_bounds
from planremit.llm.frames import use_small_arrow_batches, sanitized_text

UNDETERMINED = "und"
# ISO 639-1 codes of closely related languages. Any other language is a family of its own.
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
MAX_EXAMPLES = 1500
# A text on the boundary between two languages scores 0.5; clearly monolingual text scores near 1.
MIN_SCORE = 0.75

NGRAM_BYTES = (2, 4)
FEATURE_BITS = 16
MAX_LANGUAGES = 256
# Caps the weights at 128 MB, since every Python worker holds a copy.
MAX_MACHINES = 512
SVM_COST = 2.0
EPOCHS = 10
SNIPPET_WORDS = 6
MARGIN_SLOPE = 4.0


class _SparseFeatures(NamedTuple):
    """A sparse matrix in COO format, sorted by row, with one L2-normalised row per text."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class LanguageClassifier:
    """Languages grouped by family, with one row of `weights` per pair in `_one_vs_one_pairs`."""

    families: list[list[str]]
    weights: np.ndarray


def _one_vs_one_pairs(families: list[list[str]]) -> list[tuple[list[str], list[str]]]:
    """Return the languages in each SVM's two classes: family pairs, then within-family pairs."""
    within_family = (
        combinations([[language] for language in family], 2) for family in families
    )
    return [
        *combinations(families, 2),
        *(pair for pairs in within_family for pair in pairs),
    ]


def _extract_features(texts: pa.Array) -> _SparseFeatures:
    """Compute log-scaled byte n-gram counts of lower-cased words for one chunk of whole texts."""
    data, bounds = padded_bytes(pc.utf8_lower(texts), " ", "   ")
    ngrams = loads(
        np.where((data - ord("a") < 26) | (data > 127), data, ord(" ")), "<u4"
    ).copy()
    # Dropping n-grams that start with two spaces also drops all that cross into the next text.
    in_word = ngrams & 0xFFFF != 0x2020
    rows = np.repeat(
        np.arange(len(texts), dtype=np.uint32) << FEATURE_BITS, np.diff(bounds)
    )
    ngrams, rows = ngrams[in_word], rows[in_word]
    hashes = (
        (ngrams & (1 << 8 * size) - 1) * np.uint32(0x9E3779B1) for size in NGRAM_BYTES
    )
    cells = np.concatenate([rows | hashed >> 32 - FEATURE_BITS for hashed in hashes])
    cells.sort()
    runs = run_bounds(cells)
    cells = cells[runs[:-1]].astype(np.int64)
    rows, values = cells >> FEATURE_BITS, 1 + np.log(np.diff(runs).astype(np.float32))
    norms = np.sqrt(np.bincount(rows, values * values)).astype(np.float32)
    return _SparseFeatures(rows, cells & (1 << FEATURE_BITS) - 1, values / norms[rows])


def _fit_svm(examples: pa.Table) -> pa.Table:
    """Fit an SVM with squared hinge loss, adding a snippet of each text to cover short inputs."""
    examples = examples.sort_by([("lang", "ascending"), ("rank", "ascending")])
    rng = np.random.default_rng(0)
    snippets = []
    for text in examples["text"]:
        words = text.as_py().split()
        start = rng.integers(max(len(words), 1))
        snippets.append(
            " ".join(words[start : start + 1 + rng.integers(SNIPPET_WORDS)])
        )
    batches = [
        *examples.select(["text"]).to_batches(),
        pa.record_batch({"text": snippets}),
    ]
    vectors = []
    for chunk in chunks(batches):
        rows, columns, values = _extract_features(chunk["text"])
        columns = columns.astype(np.uint16)
        for start, end in pairwise(np.searchsorted(rows, np.arange(len(chunk) + 1))):
            vectors.append((columns[start:end], values[start:end]))

    labels = examples["sign"].to_pylist() * 2
    ridge = 0.5 / SVM_COST
    weights = np.zeros(1 << FEATURE_BITS, np.float32)
    duals = [0.0] * len(vectors)
    for _ in range(EPOCHS):
        for i in rng.permutation(len(vectors)):
            columns, values = vectors[i]
            gradient = (
                labels[i] * float(weights.take(columns) @ values) - 1 + ridge * duals[i]
            )
            if step := max(-gradient / (1 + ridge), -duals[i]):
                duals[i] += step
                weights[columns] += step * labels[i] * values
    return pa.table(
        {"machine": examples["machine"][:1], "weights": [weights.tobytes()]}
    )


def fit_classifier(
    labelled: DataFrame,
    families: Mapping[str, tuple[str, ...]] = FAMILIES,
    max_examples: int = MAX_EXAMPLES,
) -> LanguageClassifier:
    """Fit a classifier on the `text` and `lang` columns of a bounded sample of rows.

    Each SVM trains on at most about `max_examples` whole texts per class, split evenly among the
    class's languages. Texts are sampled by hash and deduplicated. Rows with a null language or no
    letters are dropped. If no rows remain, the classifier labels every text as undetermined.
    """
    spark = labelled.sparkSession
    examples = labelled.select(
        col("lang").cast("string"), sanitized_text().alias("text")
    )
    examples = examples.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    lang_counts = examples.groupBy("lang").agg(approx_count_distinct("text"))
    lang_counts = dict(lang_counts.limit(MAX_LANGUAGES + 1).collect())

    family_by_lang = {
        language: name for name, members in families.items() for language in members
    }
    langs_by_family: dict[str, list[str]] = {}
    for language in sorted(lang_counts):
        langs_by_family.setdefault(family_by_lang.get(language, language), []).append(
            language
        )
    class_pairs = _one_vs_one_pairs(list(langs_by_family.values()))
    if len(lang_counts) > MAX_LANGUAGES or len(class_pairs) > MAX_MACHINES:
        raise ValueError(
            "too many languages for one classifier; group them into `families`"
        )
    weights = np.zeros((len(class_pairs), 1 << FEATURE_BITS), np.float32)
    if not class_pairs:
        return LanguageClassifier(list(langs_by_family.values()), weights)

    assignments = [
        {
            "lang": language,
            "machine": svm_id,
            "sign": sign,
            "quota": max_examples / len(class_langs),
        }
        for svm_id, class_pair in enumerate(class_pairs)
        for sign, class_langs in zip((1, -1), class_pair)
        for language in class_langs
    ]
    # Downsample by hash first so that the most common language does not skew a single task.
    fractions = [
        lit(x)
        for lang, count in lang_counts.items()
        for x in (lang, 1.3 * max_examples / count)
    ]
    sample_key = pmod(xxhash64("text"), lit(1 << 52)) / (1 << 52)
    fitted_svms = (
        examples.filter(sample_key < create_map(*fractions)[col("lang")])
        .distinct()
        .withColumn(
            "rank", row_number().over(Window.partitionBy("lang").orderBy(sample_key))
        )
        .join(
            broadcast(spark.createDataFrame(pa.Table.from_pylist(assignments))), "lang"
        )
        .filter(col("rank") <= ceil("quota"))
        .groupBy("machine")
        .applyInArrow(_fit_svm, "machine long, weights binary")
    )
    for svm_id, weight_bytes in fitted_svms.collect():
        weights[svm_id] = np.frombuffer(weight_bytes, np.float32)
    return LanguageClassifier(list(langs_by_family.values()), weights)


def _vote(
    features: _SparseFeatures, num_texts: int, num_classes: int, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's most-voted class and a confidence based on its smallest margin."""
    votes = np.zeros((num_classes, num_texts))
    min_margins = np.full((num_classes, num_texts), np.inf)
    for (positive, negative), svm_weights in zip(
        combinations(range(num_classes), 2), weights
    ):
        terms = svm_weights.take(features.columns) * features.values
        margin = np.bincount(features.rows, terms, minlength=num_texts)
        for class_id, class_margin in ((positive, margin), (negative, -margin)):
            votes[class_id] += class_margin > 0
            np.minimum(min_margins[class_id], class_margin, out=min_margins[class_id])
    confidence = 1 / (1 + np.exp(-MARGIN_SLOPE * min_margins))
    winner = (votes + confidence / 2).argmax(axis=0)
    return winner, confidence[winner, np.arange(num_texts)]


def _predict(
    texts: pa.Array, families: list[list[str]], weights: np.ndarray
) -> pa.StructArray:
    num_texts = len(texts)
    languages = np.full(num_texts, UNDETERMINED, object)
    scores = np.zeros(num_texts)
    if families:
        has_letter = np.asarray(pc.match_substring_regex(texts, r"\p{L}"))
        features = _extract_features(texts)
        svm_offset = math.comb(len(families), 2)
        family_pred, family_confidence = _vote(
            features, num_texts, len(families), weights
        )
        for family_id, members in enumerate(families):
            in_family = (family_pred == family_id) & has_letter
            cells = np.flatnonzero(in_family[features.rows])
            family_features = _SparseFeatures(*(array[cells] for array in features))
            member_pred, confidence = _vote(
                family_features, num_texts, len(members), weights[svm_offset:]
            )
            languages[in_family] = np.array(members, object)[member_pred[in_family]]
            scores[in_family] = (family_confidence * confidence)[in_family]
            svm_offset += math.comb(len(members), 2)
    columns = {"lang_pred": pa.array(languages, pa.string()), "score": scores}
    return pa.record_batch(columns).to_struct_array()


def predicted_language(documents: DataFrame, classifier: LanguageClassifier) -> Column:
    """Return a struct of `lang_pred` and `score` (0 to 1), computed only from the full `text`."""
    use_small_arrow_batches(documents.sparkSession)
    families = classifier.families
    broadcast_weights = documents.sparkSession.sparkContext.broadcast(
        classifier.weights
    )

    @arrow_udf("lang_pred string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in chunks(pa.record_batch({"text": texts}) for texts in batches):
            yield _predict(chunk["text"], families, broadcast_weights.value)

    return predict(sanitized_text())


def identify_languages(
    documents: DataFrame, classifier: LanguageClassifier
) -> DataFrame:
    """Return `doc_id`, `lang_pred` and `score` for every row, regardless of its id.

    A text that is null or has no letters is labelled `und` with score 0. Tied votes are broken by
    the larger margin, then by alphabetical order.
    """
    predicted = predicted_language(documents, classifier).alias("predicted")
    return documents.select("doc_id", predicted).select("doc_id", "predicted.*")


def filter_by_language(
    documents: DataFrame,
    classifier: LanguageClassifier,
    min_score: float = MIN_SCORE,
    languages: tuple[str, ...] | None = None,
) -> DataFrame:
    """Keep the rows predicted as one of `languages` with a score of at least `min_score`.

    All columns are preserved. `languages` defaults to every language the classifier was trained on.
    """
    known_languages = [
        language for family in classifier.families for language in family
    ]
    predicted = predicted_language(documents, classifier)
    is_allowed = predicted["lang_pred"].isin(
        list(known_languages if languages is None else languages)
    )
    return documents.filter(is_allowed & (predicted["score"] >= min_score))
