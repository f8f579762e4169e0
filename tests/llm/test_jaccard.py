import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    Doc,
    make_documents_df,
    lower_ascii,
    random_text,
    split_words,
)
from tillhouse.llm.arrays import mix64, lengths_to_offsets
from tillhouse.llm.jaccard import ShingleJoin, drop_near_duplicates
from tillhouse.llm.prefixes import prefix_signatures


def shingles(text):
    words = split_words(lower_ascii(text))
    return frozenset(
        tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1)) if words
    )


def meets_jaccard_threshold(a, b, percent=75):
    return bool(a) and 100 * len(a & b) >= percent * len(a | b)


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(0)
    texts = [
        "One two",
        "one  TWO\n",
        "one two three",
        "Él",
        "él",
        random_text(1, 7),
        random_text(1, 8),
    ]
    for cluster_id in range(12):
        variants = [
            random_text(100 + cluster_id, rng.choice([12, 40, 90, 200])).split()
        ]
        for _ in range(14):
            words = list(rng.choice(variants))
            start = rng.randrange(len(words))
            words[start : start + rng.randint(0, 2)] = random_text(
                rng.random(), rng.randint(0, 6)
            ).split()
            variants.append(words)
        texts += [
            " ".join([random_text(99, 10 * (cluster_id % 3)), *words])
            for words in variants
        ]
    return [
        *EDGE_CASE_DOCS,
        *map(Doc, rng.sample(range(1_000), len(texts)), texts),
        Doc(None, texts[0]),
    ]


@pytest.fixture(scope="module")
def join(spark, docs):
    return ShingleJoin.build(make_documents_df(spark, docs), class_limits=(3, 12))


@pytest.mark.parametrize("percent", [30, 75, 100])
@pytest.mark.parametrize("class_limits", [(1, 1), (2, 30), (16, 4096)])
def test_similar_sets_always_share_a_signature(percent, class_limits):
    rng = random.Random(percent)
    token_sets = [
        {token for token in range(size) if rng.random() < keep_prob}
        | {rng.randrange(400)}
        for size in (1, 3, 6, 9, 12, 20, 24, 45, 90)
        for keep_prob in (0.6, 0.9, 1.0) * 8
    ]
    token_sets += token_sets[::9]
    hashed_sets = [
        np.sort(mix64(np.array(list(tokens), np.uint64) + 1)) for tokens in token_sets
    ]
    tokens = np.concatenate(hashed_sets)
    frequencies = np.array(list(map(Counter(tokens).get, tokens)))
    offsets = lengths_to_offsets(list(map(len, token_sets)))
    flat_signatures, signature_offsets = prefix_signatures(
        tokens, frequencies, offsets, percent, class_limits
    )
    signatures = [
        set(chunk.tolist())
        for chunk in np.split(flat_signatures, signature_offsets[1:-1])
    ]
    early_signatures = [
        {signature | 1 for signature in signature_set} for signature_set in signatures
    ]
    similar_pairs = [
        (a, b)
        for a, b in combinations(range(len(token_sets)), 2)
        if meets_jaccard_threshold(token_sets[a], token_sets[b], percent)
    ]
    assert similar_pairs and all(
        signatures[a] & early_signatures[b] or signatures[b] & early_signatures[a]
        for a, b in similar_pairs
    )


def test_components_match_brute_force(docs, join):
    shingle_sets = [shingles(doc.text) for doc in docs]
    components = [{n} for n in range(len(docs))]
    for a, b in combinations(range(len(docs)), 2):
        if meets_jaccard_threshold(shingle_sets[a], shingle_sets[b]):
            for member in (merged := components[a] | components[b]):
                components[member] = merged
    expected = [
        (
            doc.doc_id,
            len(doc_shingles),
            min({docs[n].doc_id for n in component} - {None}, default=None),
        )
        for doc, doc_shingles, component in zip(docs, shingle_sets, components)
    ]
    assert_same_rows(
        join.components().select("doc_id", "n_shingles", "component_id"), expected
    )


def test_pairs_and_membership_match_brute_force(docs, join):
    canonical_ids = {}
    for doc in sorted(doc for doc in docs if doc.doc_id is not None):
        canonical_ids.setdefault(shingles(doc.text), doc.doc_id)
    expected_pairs = [
        (canonical_ids[a], canonical_ids[b], len(a & b) / len(a | b))
        for a, b in combinations(canonical_ids, 2)
        if meets_jaccard_threshold(a, b)
    ]
    assert 0.75 in {similarity for *_, similarity in expected_pairs}
    assert_same_rows(join.pairs(), expected_pairs)
    del canonical_ids[frozenset()]
    expected_membership = [
        (doc.doc_id, canonical_ids.get(shingles(doc.text), doc.doc_id)) for doc in docs
    ]
    assert_same_rows(join.membership(), expected_membership)


def test_deduplicates_large_cluster_to_one_row(spark):
    near_duplicates = [Doc(n, f"{random_text(0, 80)} {n % 300}") for n in range(5, 900)]
    singletons = [Doc(1, random_text(1, 80)), Doc(2, None), Doc(3, None)]
    docs = make_documents_df(
        spark,
        [
            *near_duplicates,
            near_duplicates[0],
            Doc(None, near_duplicates[0].text),
            *singletons,
        ],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        deduplicated_df.select(*Doc._fields), [near_duplicates[0], *singletons]
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).isEmpty()
