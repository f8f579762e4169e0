from collections import Counter
from fractions import Fraction
from math import ceil, floor

import pytest

from tests.llm.corpus import EDGE_CASE_DOCS, Doc, make_documents_df, table
from tillhouse.llm import mixing

WEIGHTS = {None: 2, "books": 12, "code": 1, "forum": 1, "news": 1, "web": 6}


def make_weights_df(spark, weights):
    return table(spark, weights.items(), "source string, weight long")


def earliest_deadline_first(weights, n_slots):
    shares = {
        source: Fraction(weight, sum(weights.values()))
        for source, weight in weights.items()
    }
    block_counts = Counter()
    for slot in range(n_slots):
        released = [
            source
            for source in shares
            if floor(block_counts[source] / shares[source]) <= slot
        ]
        source = min(released, key=lambda s: ceil((block_counts[s] + 1) / shares[s]))
        yield source, block_counts[source]
        block_counts[source] += 1
        assert all(abs(block_counts[s] - shares[s] * (slot + 1)) < 1 for s in shares)


def test_schedule_is_earliest_deadline_first_and_fills_every_slot(spark):
    docs = [
        Doc(n, "x" * (n % 37), source=source) for source in WEIGHTS for n in range(40)
    ]
    docs += [
        *(doc for doc in EDGE_CASE_DOCS if len(doc.text or "") < 999),
        Doc(1, "y", source="unlisted"),
    ]
    weights_df = make_weights_df(spark, WEIGHTS | {"off": 0, "unknown": None})
    rows = mixing.schedule_sources(
        make_documents_df(spark, docs), weights_df, block_size=16
    ).collect()

    assert sum(row.end - row.start for row in rows) == sum(
        len(d.text or "") + 1 for d in docs
    )
    assert [(row.source, row.in_mix) for row in rows if row.slot is None] == [
        ("unlisted", False)
    ]
    scheduled = [row for row in rows if row.slot is not None]
    expected = list(
        earliest_deadline_first(WEIGHTS, max(row.slot for row in scheduled) + 2)
    )
    assert all(expected[row.slot] == (row.source, row.block) for row in scheduled)
    assert all(row.release <= row.slot < row.deadline for row in scheduled)

    mix_slots = {row.slot for row in scheduled if row.in_mix}
    assert mix_slots == set(range(len(mix_slots))) and len(mix_slots) not in {
        row.slot for row in scheduled
    }
    positions = [
        row.position + n for row in scheduled for n in range(row.end - row.start)
    ]
    assert len(set(positions)) == len(positions)


def test_epochs_repeat_small_source(spark):
    docs_df = make_documents_df(
        spark, [Doc(n, "abc", source="web" if n else "rare") for n in range(9)]
    )
    weights_df = make_weights_df(spark, {"rare": 1, "web": 1})
    schedule_df = mixing.schedule_sources(docs_df, weights_df, block_size=4, epochs=3)
    mixed_df = mixing.mix_documents(docs_df, schedule_df)
    assert mixed_df.columns == docs_df.columns
    assert [row.source for row in mixed_df.collect()] == ["rare", "web"] * 3


def test_damping_downsamples_dominant_source_and_keeps_small_sources(spark):
    sizes = {"hot": 1_200, "a": 100, "b": 100, "c": 99, None: 1}
    docs_df = make_documents_df(
        spark, [Doc(n, "abc", source=s) for s in sizes for n in range(sizes[s])]
    )
    mixed_df = mixing.mix_documents(
        docs_df, mixing.build_damped_schedule(docs_df, block_size=4)
    )
    counts = dict(mixed_df.groupBy("source").count().collect())
    assert counts == pytest.approx(sizes | {"hot": 600}, abs=1)


def test_invalid_weights_raise_and_empty_input_returns_empty_mix(spark):
    empty_df = make_documents_df(spark, [])
    assert mixing.mix_documents(
        empty_df, mixing.build_damped_schedule(empty_df)
    ).isEmpty()
    with pytest.raises(ValueError):
        mixing.schedule_sources(empty_df, make_weights_df(spark, {"web": 10**9}))
    with pytest.raises(TypeError):
        mixing.schedule_sources(
            empty_df, table(spark, [("web", 0.5)], "source string, weight double")
        )
