import hashlib
import os
import random

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import assert_same_rows
from tests.llm.corpus import EDGE_CASE_DOCS, make_documents_df, table
from tillhouse.llm import pieces, queries
from tillhouse.llm.piece_model import PieceModel

FRAGMENTS = [
    *" a\n\r;)=-*é中🎁▁\0",
    "  ",
    " " * 17,
    "in",
    "the",
    "<s>",
    "<0x0A>",
    "ing",
    "=====",
]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], queries.PIECE_MODEL_FILE)


@pytest.fixture(scope="module")
def library(path):
    return sentencepiece.SentencePieceProcessor(model_file=path)


@pytest.fixture(scope="module")
def model(path):
    return PieceModel.load(path)


@pytest.fixture(scope="module")
def encoder(model):
    return pieces.BacktrackingEncoder(model)


@settings(max_examples=150)
@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1)
)
def test_backtracking_encoder_matches_sentencepiece(encoder, library, texts):
    assert encoder.encode(texts).to_pylist() == library.encode(texts)


def test_encoder_matches_sentencepiece_on_vocabulary_and_random_sequences(
    encoder, library, model
):
    rng = random.Random(0)
    texts = [
        *model.texts,
        *("".join(rng.choices(model.texts, k=6)) for _ in range(2_000)),
    ]
    assert encoder.encode(texts).to_pylist() == library.encode(texts)


def test_decoder_matches_sentencepiece_on_edge_case_ids(model, library):
    rng = random.Random(1)
    edge_case_ids = [
        0,
        1,
        2,
        35,
        259,
        264,
        28705,
        3 + 0xE2,
        3 + 0x96,
        3 + 0x81,
        3 + 0xFF,
        1000,
    ]
    sequences = [
        rng.choices(edge_case_ids[3:], k=rng.randint(0, 6)) for _ in range(500)
    ]
    sequences += [
        [first, second] for first in edge_case_ids for second in edge_case_ids
    ]
    assert pieces.Decoder(model).decode(pa.array(sequences)) == list(
        map(library.decode, sequences)
    )


def test_round_trip_matches_sentencepiece_on_edge_cases(spark, model, library):
    decoded_df = pieces.decode_documents(
        pieces.encode_documents(make_documents_df(spark, EDGE_CASE_DOCS), model), model
    )
    expected_ids = [library.encode(doc.text or "") for doc in EDGE_CASE_DOCS]
    assert_same_rows(
        decoded_df,
        [
            (d.doc_id, ids, library.decode(ids))
            for d, ids in zip(EDGE_CASE_DOCS, expected_ids)
        ],
    )


def test_null_ids_are_skipped_and_empty_input_returns_no_rows(spark, model):
    encoded_df = table(
        spark, [(1, None), (2, [None, 264])], "doc_id long, ids array<int>"
    )
    assert_same_rows(
        pieces.decode_documents(encoded_df, model).drop("ids"), [(1, ""), (2, "a")]
    )
    assert queries.tokenize_documents(make_documents_df(spark, [])).isEmpty()


def test_load_rejects_unsupported_model_type(tmp_path):
    # Synthetic model file: empty trainer and normaliser messages default to a unigram model.
    (tmp_path / "unigram.model").write_bytes(b"\x12\x00\x1a\x00")
    with pytest.raises(ValueError, match="merge type"):
        PieceModel.load(tmp_path / "unigram.model")


def test_piece_round_trip_hashes_ids_and_decoded_text(spark, small_dir, library):
    def expected_row(doc):
        ids = library.encode(doc.text)
        texts = (",".join(map(str, ids)), library.decode(ids))
        return (
            doc.doc_id,
            len(ids),
            *(hashlib.sha256(text.encode()).hexdigest() for text in texts),
        )

    docs = queries.read_corpus(spark, small_dir).collect()
    assert_same_rows(
        queries.piece_round_trip(spark, small_dir), map(expected_row, docs)
    )
