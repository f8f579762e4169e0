import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import assert_same_rows
from tests.llm.corpus import EDGE_CASE_DOCS, Doc, make_documents_df, random_text
from tillhouse.llm.repeats import MAX_ANCHOR_BYTES, remove_repeats
from tillhouse.llm.suffix_array import build_suffix_array


def brute_force_remove_repeats(docs, window):
    texts = [(doc.text or "").encode() for doc in docs]
    ngrams_per_doc = [
        [text[n : n + window] for n in range(len(text) - window + 1)] for text in texts
    ]
    counts = Counter(ngram for ngrams in ngrams_per_doc for ngram in ngrams)
    for doc, text, ngrams in zip(docs, texts, ngrams_per_doc):
        repeat_mask = bytearray(len(text))
        for start, ngram in enumerate(ngrams):
            if counts[ngram] > 1:
                repeat_mask[start : start + window] = b"x" * window
        retained_bytes = bytes(
            value for value, is_repeated in zip(text, repeat_mask) if not is_repeated
        )
        yield doc.doc_id, len(text), [
            run.span() for run in re.finditer(b"x+", repeat_mask)
        ], retained_bytes


def assert_matches_brute_force(spark, docs, window, **options):
    actual_df = remove_repeats(make_documents_df(spark, docs), window, **options)
    assert_same_rows(
        actual_df.select("row.doc_id", "n_bytes", "spans", "kept"),
        brute_force_remove_repeats(docs, window),
    )


@settings(max_examples=300)
@given(
    st.binary()
    | st.lists(st.sampled_from([b"\0", b"ab", b"\xff", b"aaa"])).map(b"".join)
)
def test_suffix_array_is_sorted(data):
    assert build_suffix_array(data).tolist() == sorted(
        range(len(data)), key=lambda start: data[start:]
    )


@pytest.mark.parametrize("max_anchor_bytes", [MAX_ANCHOR_BYTES, 1_500])
def test_remove_repeats_matches_brute_force(spark, max_anchor_bytes):
    rng = random.Random(0)
    passage = random_text(0, 150)
    texts = [
        f"{random_text(n, 30)}{passage}{random_text(n + 50, 30)}" for n in range(1, 30)
    ]
    texts += [
        f"<{n}{random_text(length, 99)[:length]}{n}>"
        for length in (199, 200, 201)
        for n in (1, 2)
    ]
    texts += [
        random_text(70, 200)[rng.randrange(400) :][: rng.randint(150, 400)]
        for _ in range(12)
    ]
    texts += [
        f"{random_text(80, 40)} | {random_text(80, 40)}",
        "y" * 200,
        "x" * 201,
        random_text(81, 9) * 5,
    ]
    full_text = random_text(90, 60)[:300]
    texts += [full_text, full_text[:150], full_text[150:]]
    docs = [*EDGE_CASE_DOCS, *map(Doc, range(len(texts)), texts)]
    assert_matches_brute_force(spark, docs, 200, max_anchor_bytes=max_anchor_bytes)


@pytest.mark.parametrize("window", [1, 13])
def test_short_windows_match_brute_force_on_small_alphabet(spark, window):
    docs = [
        Doc(n, random_text(n, n, "ab") + chr(65 + n // 2 * 2 - n % 3))
        for n in range(60)
    ]
    assert_matches_brute_force(spark, docs, window)


def test_output_text_drops_partial_utf8_characters(spark):
    docs_df = make_documents_df(
        spark,
        [
            Doc(1, f"x{random_text(0, 50)}é1", "fr"),
            Doc(2, f"y{random_text(0, 50)}è2", None),
        ],
    )
    result_df = remove_repeats(docs_df, carry=("lang",)).select(
        "row.lang", "kept", "text"
    )
    assert_same_rows(result_df, [("fr", b"x\xa91", "x1"), (None, b"y\xa82", "y2")])


def test_remove_repeats_handles_empty_input(spark):
    assert remove_repeats(make_documents_df(spark, [])).isEmpty()
