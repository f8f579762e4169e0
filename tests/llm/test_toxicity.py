"""Tests for toxic span tagging. The insults and texts built here are synthetic."""

from itertools import product

import numpy as np
import pytest

from tests.llm.corpus import EDGE_CASE_DOCS, Doc, make_documents_df, random_text, table
from tillhouse.llm import queries
from tillhouse.llm.chain import forward_backward
from tillhouse.llm.fitting import sample_labelled_texts
from tillhouse.llm.toxicity import SpanTagger, infer_spans

LABELS_SCHEMA = "doc_id long, toxic int"


def make_toxic_text(seed):
    return (
        f"{random_text(seed, 20)} zorkwit{seed % 7 * 's'} {random_text(seed + 500, 20)}"
    )


@pytest.mark.parametrize("n_tokens", [1, 2, 7, 10])
def test_forward_backward_matches_brute_force(n_tokens):
    emissions = np.random.default_rng(n_tokens).normal(0, 3, n_tokens)
    transition_weight = 1.7
    has_next = ~np.isin(np.arange(n_tokens), [3, n_tokens - 1])
    labellings = np.array(list(product([0, 1], repeat=n_tokens)))
    transition_counts = (labellings[:, :-1] & labellings[:, 1:]) @ has_next[:-1]
    weights = np.exp(labellings @ emissions + transition_weight * transition_counts)

    posterior = forward_backward(emissions, transition_weight, has_next)
    assert posterior.marginals == pytest.approx(weights @ labellings / weights.sum())
    assert posterior.bonds == pytest.approx(weights @ transition_counts / weights.sum())
    assert posterior.log_partition == pytest.approx(np.log(weights.sum()))


def test_near_duplicate_toxic_texts_do_not_cause_false_positive_spans():
    toxic_texts = [make_toxic_text(n) for n in range(30)] + [
        f"{make_toxic_text(0)} {n}" for n in range(60)
    ]
    texts = [
        text.encode()
        for text in toxic_texts + [random_text(n, 40) for n in range(100, 200)]
    ]
    usable_texts, spans_per_text = infer_spans(
        texts, [n < len(toxic_texts) for n in range(len(texts))]
    )
    stems = {
        text[start:end][:7]
        for text, spans in zip(usable_texts, spans_per_text)
        for start, end in spans
    }
    assert stems == {b"zorkwit"}


def test_tagger_handles_unseen_variants_and_long_texts_without_false_positives(spark):
    train_docs = [
        Doc(n, make_toxic_text(n) if n < 40 else random_text(n, 40)) for n in range(160)
    ]
    labels = [(n, int(n < 40)) for n in range(160)] + [
        (0, 1),
        (-1, 1),
        (-6, None),
        (None, 1),
    ]
    tagger = SpanTagger.fit(
        make_documents_df(spark, train_docs + EDGE_CASE_DOCS),
        table(spark, labels, LABELS_SCHEMA),
    )

    toxic_docs = [
        Doc(1, "İ🎁 ab ZORKWITTY, zorkwit! cd"),
        Doc(2, f"{random_text(7_000, 30_000)} zorkwit"),
    ]
    rows = tagger.tag(make_documents_df(spark, toxic_docs + EDGE_CASE_DOCS)).collect()
    assert len(rows) == len(toxic_docs + EDGE_CASE_DOCS) and all(
        0 <= row.score <= 1 for row in rows
    )
    flagged_spans = {row.doc_id: row.spans for row in rows if row.predicted}
    assert flagged_spans.keys() == {1, 2}
    span_texts = [
        [doc.text[start:end] for start, end in flagged_spans[doc.doc_id]]
        for doc in toxic_docs
    ]
    assert span_texts == [["ZORKWITTY, zorkwit"], ["zorkwit"]]


def test_untrained_tagger_scores_zero(spark):
    empty_df = make_documents_df(spark, [])
    tagger = SpanTagger.fit(empty_df, table(spark, [], LABELS_SCHEMA))
    assert {
        row.score
        for row in tagger.tag(make_documents_df(spark, EDGE_CASE_DOCS)).collect()
    } == {0}
    assert tagger.tag(make_documents_df(spark, EDGE_CASE_DOCS[:1])).collect() == [
        (-1, 0, 0, [])
    ]
    assert tagger.tag(empty_df).isEmpty()


def test_sample_respects_size_limits_and_balances_labels(spark):
    docs_df = make_documents_df(spark, [Doc(n, f"{n:010}") for n in range(2_000)])
    labels_df = table(
        spark, [(n, n < 200) for n in range(2_000)], "doc_id long, label boolean"
    )
    texts, sampled_labels = sample_labelled_texts(
        docs_df, labels_df, max_rows=100, max_bytes=10**6
    )
    assert len(texts) == 100 and 35 <= sum(sampled_labels) <= 65
    assert (
        len(sample_labelled_texts(docs_df, labels_df, max_rows=100, max_bytes=55)[0])
        == 5
    )


def test_held_out_accuracy_and_recall_meet_thresholds(spark, medium_dir):
    scored_df = queries.toxic_spans(spark, medium_dir).filter("held_out")
    rows = scored_df.join(
        queries.read_corpus(spark, medium_dir, "labels"), "doc_id"
    ).collect()
    assert np.mean([row.predicted == row.toxic for row in rows]) >= 0.95
    assert np.mean([row.predicted for row in rows if row.toxic]) >= 0.6
