import os

import pytest
import sentencepiece

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_DOCS, Doc, make_documents_df, random_text
from tillhouse.llm.queries import CORPUS_TABLES, PIECE_MODEL_FILE
from tillhouse.llm.shuffles import materialize


def test_each_stage_processes_previous_stage_output(spark):
    passage = random_text(500, 70)
    docs = [
        Doc(n, random_text(n, 700), source="hot" if n < 60 else f"s{n % 3}")
        for n in range(75)
    ]
    docs += [
        Doc(100, docs[60].text.upper()),
        Doc(101, f"{docs[61].text} again"),
        *EDGE_CASE_DOCS,
    ]
    docs += [
        Doc(n, f"{random_text(n, 90)}{n}{passage}", source="s0") for n in (102, 103)
    ]
    docs += [Doc(104, passage)]

    df, results = make_documents_df(spark, docs), {}
    for name, stage in corpus_pipeline.STAGES:
        assert not results or df.dtypes == list(CORPUS_TABLES["documents"].items())
        df = materialize(stage(spark, df, "unused"))
        results[name] = df.collect()
    filtered, deduplicated, trimmed, mixed, encoded = results.values()

    def get_ids(rows):
        return {row.doc_id for row in rows}

    assert get_ids(docs) - get_ids(filtered) == {100, -1, -2, -3, -4, -5, -8, -9}
    assert (
        get_ids(filtered) - get_ids(deduplicated) == {101}
        and len(deduplicated) == len(filtered) - 2
    )
    assert get_ids(deduplicated) - get_ids(trimmed) == {104}
    changed_texts = {row.text for row in set(trimmed) - set(deduplicated)}
    assert changed_texts == {f"{random_text(n, 90)}{n}" for n in (102, 103)}
    assert all(row.n_chars == len(row.text) for row in trimmed)
    assert {"hot", "web"} == {row.source for row in set(trimmed) - set(mixed)}

    model_path = os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)
    decoded = sentencepiece.SentencePieceProcessor(model_path).decode(
        [row.ids for row in encoded]
    )
    assert sorted(decoded) == sorted(row.text for row in mixed)


@pytest.mark.parametrize("name", ["repeated_passages", "source_mix"])
def test_downstream_stages_accept_unfiltered_input(spark, name):
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, make_documents_df(spark, EDGE_CASE_DOCS), "unused"
    )
    assert result_df.columns == corpus_pipeline.COLUMNS
    assert -6 in {row.doc_id for row in result_df.collect()}


def test_pipeline_handles_empty_input(spark, tmp_path):
    make_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
