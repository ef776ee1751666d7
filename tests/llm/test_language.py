"""Tests that the classifier identifies synthetic languages from the full document text alone."""

import random

import pyarrow as pa
import pytest

from planremit.llm import language
from planremit.llm.language import (
    fit_classifier,
    identify_languages,
    filter_by_language,
)
from tests.llm.corpus import make_df, sort_rows, make_edge_case_rows

# Synthetic languages labelled with real codes. Related languages share half their syllables.
SYLLABLES = {
    "da": "sk en at og øj dt",
    "sv": "sk en at ck ä ll",
    "es": "que ra do ñ ue ll",
    "it": "que ra do zz gli cc",
    "pt": "que ra do ão nh ç",
    "el": "κα το ου μη ει σσ",
}


def generate_text(lang: str, seed: int, num_words: int = 25) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang].split(), k=3)) for _ in range(num_words)
    )


def make_labelled_df(spark, rows):
    return make_df(spark, rows, lang=pa.string(), text=pa.string())


@pytest.fixture(scope="module")
def classifier(spark):
    rows = [(lang, generate_text(lang, n)) for lang in SYLLABLES for n in range(60)]
    rows += [("es", generate_text("es", 0))] * 300 + [
        (None, "unlabelled"),
        ("fi", None),
        ("fi", "42"),
    ]
    return fit_classifier(make_labelled_df(spark, rows), max_examples=40)


def test_identifies_language_of_unseen_texts(spark, classifier):
    assert classifier.families == [["da", "sv"], ["el"], ["es", "it", "pt"]]
    expected = dict(enumerate(list(SYLLABLES) * 30))
    documents_df = make_df(
        spark, [(n, generate_text(lang, 1000 + n, 8)) for n, lang in expected.items()]
    )
    predictions = identify_languages(documents_df, classifier).collect()
    assert {row.doc_id: row.lang_pred for row in predictions} == expected
    assert all(0.5 < row.score <= 1 for row in predictions)


def test_long_text_is_not_truncated(spark, classifier):
    documents_df = make_df(
        spark, [(1, "1, " * 100_000 + generate_text("pt", 1).upper())]
    )
    assert identify_languages(documents_df, classifier).first().lang_pred == "pt"


def test_edge_case_rows_are_undetermined_iff_they_have_no_letters(spark, classifier):
    rows = [*make_edge_case_rows(), (1, "12 + 3 = ١٥ 😀 …")]
    predictions = identify_languages(make_df(spark, rows), classifier).collect()
    expected = [(n, not any(map(str.isalpha, text or ""))) for n, text in rows]
    assert sort_rows(
        (row.doc_id, row.lang_pred == "und") for row in predictions
    ) == sort_rows(expected)
    assert all(0 <= row.score <= (row.lang_pred != "und") for row in predictions)


def test_filter_drops_unknown_scripts_and_unwanted_languages(spark, classifier):
    texts = [generate_text("da", 99), generate_text("it", 99), "漢字 漢字", "123", None]
    documents_df = make_df(spark, list(enumerate(texts)))
    filtered_df = filter_by_language(documents_df, classifier)
    assert filtered_df.columns == documents_df.columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == [0, 1]
    filtered_df = filter_by_language(documents_df, classifier, languages=("it",))
    assert [row.doc_id for row in filtered_df.collect()] == [1]


@pytest.mark.parametrize(
    "rows, expected", [([], ("und", 0)), ([("sv", "skenat")], ("sv", 1))]
)
def test_classifier_handles_zero_or_one_language(spark, rows, expected):
    model = fit_classifier(make_labelled_df(spark, rows))
    assert (
        identify_languages(make_df(spark, [(1, "word")]), model).first()[1:] == expected
    )
    assert identify_languages(make_df(spark, []), model).collect() == []


def test_rejects_model_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_MACHINES", 2)
    with pytest.raises(ValueError, match="too many languages"):
        fit_classifier(make_labelled_df(spark, [(lang, "word") for lang in SYLLABLES]))
