"""Tests for language identification. Each synthetic language draws words from its own alphabet."""

from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import EDGE_CASE_DOCS, Doc, make_documents_df, random_text
from tillhouse.llm import queries
from tillhouse.llm.language_id import (
    UNDETERMINED,
    LanguageIdentifier,
    build_codewords,
    decode,
)

ALPHABETS = {
    "en": "abcdefghijklmnop",
    "xa": "aeioustrvw",
    "xb": "aeiouxyzqé",
    "xc": "абвгдежзик",
    "xd": "αβγδεζηθικ",
    "xe": "茶具山水火木金土",
}


@pytest.mark.parametrize("n_languages", [2, 4, 5, 6, 20])
def test_decoding_corrects_bit_errors(n_languages):
    codewords = build_codewords(n_languages)
    min_distance = min((a != b).sum() for a, b in combinations(codewords, 2))
    assert 2 * min_distance > codewords.shape[1]
    margins = 3.0 * codewords
    margins[:, : (min_distance - 1) // 2] *= -1
    scores = decode(margins, np.full(codewords.shape, 1 / codewords.shape[1]))
    assert scores.argmax(axis=1).tolist() == list(range(n_languages))


def test_identifies_unseen_texts_and_flags_mixed_languages(spark):
    def make_docs(first_id, docs_per_language, n_words):
        languages = list(ALPHABETS) * docs_per_language
        return [
            Doc(n, random_text(n, n_words, ALPHABETS[lang]), lang)
            for n, lang in enumerate(languages, first_id)
        ]

    model = LanguageIdentifier.fit(
        make_documents_df(spark, make_docs(0, 15, 60) + EDGE_CASE_DOCS[:6])
    )
    unseen_docs = make_docs(1_000, 5, 12)
    mixed_doc = Doc(
        2_000,
        f"{random_text(0, 200, ALPHABETS['xc'])} {random_text(0, 200, ALPHABETS['xd'])}",
    )
    rows = model.identify(
        make_documents_df(spark, [*unseen_docs, mixed_doc, *EDGE_CASE_DOCS])
    ).collect()
    predictions = {row.doc_id: (row.lang_pred, row.ambiguous) for row in rows}

    assert len(rows) == len(unseen_docs) + 1 + len(EDGE_CASE_DOCS) and all(
        0 <= r.score <= 1 for r in rows
    )
    assert all(predictions[doc.doc_id] == (doc.lang, False) for doc in unseen_docs)
    assert predictions[2_000] in {("xc", True), ("xd", True)}
    assert {predictions[n] for n in (-1, -2, -3, -4)} == {(UNDETERMINED, True)}
    assert predictions[-7] == ("en", False)


@pytest.mark.parametrize(
    ("training", "expected"), [([], UNDETERMINED), ([Doc(1, "abc")], "en")]
)
def test_fit_handles_zero_or_one_language(spark, training, expected):
    model = LanguageIdentifier.fit(make_documents_df(spark, training))
    assert (
        model.identify(make_documents_df(spark, [Doc(2, "xyz")])).first().lang_pred
        == expected
    )
    assert model.identify(make_documents_df(spark, [])).isEmpty()


def test_holdout_accuracy_meets_threshold(spark, small_dir):
    holdout_df = queries.document_languages(spark, small_dir).filter("held_out")
    rows = holdout_df.join(queries.read_corpus(spark, small_dir), "doc_id").collect()
    assert np.mean([row.lang_pred == row.lang for row in rows]) >= 0.97
