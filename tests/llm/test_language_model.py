import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.comparison import assert_same_rows, sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    Doc,
    make_documents_df,
    lower_ascii,
    random_text,
    split_words,
)
from tillhouse.llm import queries
from tillhouse.llm.language_model import ContextTreeModel, WordModel

DEPTH = 3


def bit_events(text):
    """Yield (bit prefix within the byte, preceding bytes in reverse order, bit) for each bit."""
    data = b"\xff" * DEPTH + lower_ascii(text).encode() + b"\xff"
    for offset in range(DEPTH, len(data)):
        bits = f"{data[offset]:08b}"
        yield from (
            (bits[:n], data[offset - DEPTH : offset][::-1], int(bits[n]))
            for n in range(8)
        )


def ctw_log_probability(events, depth=0):
    """Recursively compute the context tree weighting log probability of (context, bit) events."""
    bit_counts, node_log_prob = [0, 0], 0.0
    children = defaultdict(list)
    for context, bit in events:
        node_log_prob += math.log((bit_counts[bit] + 0.5) / (sum(bit_counts) + 1))
        bit_counts[bit] += 1
        children[context[depth : depth + 1]].append((context, bit))
    if depth == DEPTH:
        return node_log_prob
    children_log_prob = sum(
        ctw_log_probability(child, depth + 1) for child in children.values()
    )
    return np.logaddexp(node_log_prob, children_log_prob) - math.log(2)


def tokenize(text):
    return [*split_words(lower_ascii(text)), None]


def expected_unigram_scores(train_docs, docs):
    counts = Counter(token for doc in train_docs for token in tokenize(doc.text))
    smoothed_total = counts.total() + len(counts) + 1
    for doc in docs:
        token_counts = [counts[token] for token in tokenize(doc.text)]
        yield doc.doc_id, len(token_counts), sum(map(bool, token_counts)), sum(
            math.log10((n + 1) / smoothed_total) for n in token_counts
        )


def test_context_tree_scores_match_ctw_probability_ratio(spark):
    train_docs = [Doc(n, random_text(n, 12, "abé")) for n in range(6)] + [
        Doc(9, "abab" * 9),
        Doc(10, None),
    ]
    eval_docs = [
        Doc(1, "AB éa"),
        Doc(1, "AB éa"),
        Doc(2, "new ☃"),
        Doc(None, "abababab"),
        Doc(4, None),
    ]
    events_by_prefix = defaultdict(list)
    for doc in train_docs:
        for prefix, *event in bit_events(doc.text):
            events_by_prefix[prefix].append(event)

    def expected_score(text):
        steps = (
            (events_by_prefix[prefix], event) for prefix, *event in bit_events(text)
        )
        return sum(
            ctw_log_probability([*history, event]) - ctw_log_probability(history)
            for history, event in steps
        ) / math.log(10)

    model = ContextTreeModel.fit(make_documents_df(spark, train_docs), DEPTH)
    actual = sorted_rows(
        model.score(make_documents_df(spark, eval_docs), 100).select("doc_id", "score")
    )
    expected = sorted_rows((doc.doc_id, expected_score(doc.text)) for doc in eval_docs)
    assert [row[1] for row in actual] == pytest.approx(
        [row[1] for row in expected], rel=1e-7
    )


@pytest.mark.parametrize("max_broadcast_keys", [1, 100_000])
def test_word_scores_match_brute_force_on_edge_cases(spark, max_broadcast_keys):
    train_docs = EDGE_CASE_DOCS[::2]
    model = WordModel.fit(make_documents_df(spark, train_docs))
    scores_df = model.score(
        make_documents_df(spark, EDGE_CASE_DOCS), max_broadcast_keys
    )
    columns = ("doc_id", "n_tokens", "n_known", "score")
    assert_same_rows(
        scores_df.select(*columns), expected_unigram_scores(train_docs, EDGE_CASE_DOCS)
    )


def test_untrained_context_tree_scores_eight_bits_per_byte(spark):
    empty_df = make_documents_df(spark, [])
    model = ContextTreeModel.fit(empty_df)
    bits_per_byte = [
        row.bits_per_byte
        for row in model.score(make_documents_df(spark, EDGE_CASE_DOCS)).collect()
    ]
    assert bits_per_byte == pytest.approx([8.0] * len(EDGE_CASE_DOCS))
    assert model.score(empty_df).isEmpty()


def test_text_likelihoods_fits_on_training_fold_only(spark, small_dir):
    docs = queries.read_corpus(spark, small_dir).collect()
    train_docs = [doc for doc in docs if zlib.crc32(str(doc.doc_id).encode()) % 7 != 2]
    rows = queries.text_likelihoods(spark, small_dir).collect()
    actual = [(row.doc_id, row.n_tokens, row.n_known, row.base_score) for row in rows]
    assert_same_rows(actual, expected_unigram_scores(train_docs, docs))
    assert sum(not row.held_out for row in rows) == len(train_docs)
    assert np.mean([row.bits_per_byte for row in rows if row.held_out]) < 3
