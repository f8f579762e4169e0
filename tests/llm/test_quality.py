import unicodedata
from collections import Counter

import numpy as np
import pytest

from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    Doc,
    make_documents_df,
    random_text,
    table,
    split_words,
)
from tillhouse.llm import quality, quantiles

BASE_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def expected_base_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for n in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def test_metrics_match_brute_force_on_edge_cases_and_boundaries(spark):
    passage = random_text(0, 15)
    texts = [
        random_text(1, 19),
        random_text(1, 20),
        f"{passage} {random_text(2, 70)} {passage}",
        f"{passage} {random_text(2, 69)} {passage}",
        "a " * 8,
        "a " * 9,
        "same\n \nsame\nsame \n \nsame\r\n#*$%&|<>+",
    ]
    docs = [*EDGE_CASE_DOCS, *map(Doc, range(len(texts)), texts)]
    evaluated_df = quality.evaluate_quality(make_documents_df(spark, docs))
    assert_same_rows(
        evaluated_df.select("doc_id", *BASE_METRIC_COLUMNS),
        [(d[0], *expected_base_metrics(d.text)) for d in docs],
    )
    assert evaluated_df.filter("kept IS NULL OR kept AND base_failed").isEmpty()


def test_metrics_match_brute_force_on_unicode_and_overlapping_repeats(spark):
    rng = np.random.default_rng(0)
    vocabulary = [
        "a",
        "ab",
        "b",
        "Éa",
        "e\u0301",
        "Жук",
        "語",
        "\U0001d400#",
        "x\u00a0y",
        "7|",
    ]
    separators = [" ", " ", "  ", "\t", "\n", "\r\n", "\x0b", "\x0c"]

    def generate_text(n_words):
        words = rng.choice(rng.choice(vocabulary, 2), n_words)
        return "".join(
            word + sep for word, sep in zip(words, rng.choice(separators, n_words))
        )

    def count_letters(text):
        categories = [unicodedata.category(character) for character in text]
        return sum(category[0] in "LM" for category in categories), categories.count(
            "Lu"
        )

    docs = [Doc(n, generate_text(n)) for n in range(150)]
    metrics_df = quality.measure(make_documents_df(spark, docs))
    assert_same_rows(
        metrics_df.select("doc_id", *BASE_METRIC_COLUMNS, "n_letters", "n_capitals"),
        [
            (doc[0], *expected_base_metrics(doc.text), *count_letters(doc.text))
            for doc in docs
        ],
    )


@pytest.mark.parametrize("broadcast_threshold", ["10m", "-1"])
def test_thresholds_are_per_group_with_fallback_for_small_groups(
    spark, setting, broadcast_threshold
):
    setting("spark.sql.autoBroadcastJoinThreshold", broadcast_threshold)

    def make_code_text(seed):
        return random_text(seed, 60).replace(" ", " && ", 20)

    valid_docs = [Doc(n, random_text(n, 80)) for n in range(40)]
    valid_docs += [
        Doc(n, random_text(n, 80, longest=20), lang="de") for n in range(100, 140)
    ]
    valid_docs += [Doc(n, make_code_text(n), source=None) for n in range(200, 240)]
    valid_docs += [
        Doc(300, random_text(300, 80, longest=20), "de", "tiny"),
        Doc(None, random_text(301, 80) + " #"),
    ]
    low_quality_docs = [
        Doc(400, make_code_text(400)),
        Doc(401, random_text(401, 80, longest=20)),
        Doc(402, random_text(0, 80).upper()),
    ]
    low_quality_docs += [
        Doc(403, random_text(403, 80).upper(), "xx", "tiny"),
        Doc(0, "too short"),
    ]

    docs_df = make_documents_df(spark, valid_docs + low_quality_docs + valid_docs[:1])
    filtered_df = quality.filter_by_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert_same_rows(filtered_df.select(*Doc._fields), valid_docs + valid_docs[:1])


def test_margins_depend_on_group_and_document_length(spark):
    def make_multiline_text(seed, n_repeats):
        short_lines = ["more"] * (n_repeats + 1) + list("abcdefghi")
        return "\n".join(
            f"{random_text(10 * seed + n, 20)}\n{short_lines[n]}" for n in range(10)
        )

    valid_docs = [Doc(n, make_multiline_text(n, 0)) for n in range(40)]
    valid_docs += [
        Doc(n, make_multiline_text(n, n % 5), source="forum") for n in range(100, 140)
    ]
    valid_docs += [
        Doc(200, make_multiline_text(200, 8), source="forum"),
        Doc(201, make_multiline_text(201, 3) + " # # #"),
    ]
    # Synthetic low-quality documents: 8 of 20 lines duplicated, and a symbol on every tenth word.
    low_quality_docs = [
        Doc(300, make_multiline_text(200, 8)),
        Doc(301, make_multiline_text(301, 0).replace(" ", "# ", 21)),
    ]

    rejected = (
        quality.evaluate_quality(
            make_documents_df(spark, valid_docs + low_quality_docs)
        )
        .filter("NOT kept")
        .collect()
    )
    failures = {row.doc_id: row.failed_rules for row in rejected}
    assert failures == {300: ["duplicate_lines"], 301: ["symbols"]}


def test_merged_sketches_stay_within_relative_error(spark):
    values = np.append(np.random.default_rng(0).lognormal(0, 3, 1_800), np.zeros(200))
    rows = [(n % 7, "all", value) for n, value in enumerate([*values.tolist(), None])]
    sketches_df = quantiles.build_sketch(
        table(spark, rows, "part int, name string, x double"), ["part", "name"], "x"
    )
    levels = {"low": 0.05, "middle": 0.5, "high": 0.99}
    _, count, *estimates = quantiles.estimate_quantiles(
        sketches_df, ["name"], levels
    ).first()
    exact = np.quantile(values, list(levels.values()), method="inverted_cdf")
    assert count == 2_000
    assert estimates == pytest.approx(exact, rel=quantiles.RELATIVE_ERROR)


def test_quality_filter_handles_empty_input(spark):
    assert quality.filter_by_quality(make_documents_df(spark, [])).isEmpty()
