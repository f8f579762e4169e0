"""Predefined ``(spark, data_dir)`` queries that apply each operator to a full table.

Where an operator returns text, the query reports sizes and digests instead, so that runs are easy
to compare.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
)

from tillhouse.llm import embeddings, mixing, pieces, quality, repeats
from tillhouse.llm.jaccard import ShingleJoin
from tillhouse.llm.language_id import LanguageIdentifier
from tillhouse.llm.language_model import ContextTreeModel, WordModel
from tillhouse.llm.piece_model import PieceModel
from tillhouse.llm.shuffles import ROW_KEY, materialize
from tillhouse.llm.toxicity import SpanTagger
from tillhouse.sources.inputs import input_path, read_parquet

CORPUS_TABLES = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    "labels": {"doc_id": "bigint", "quality": "int", "toxic": "int"},
    "embeddings": {"vec_id": "bigint", "embedding": "array<float>", "label": "int"},
    "conversations": {
        "conv_id": "bigint",
        "turn": "bigint",
        "role": "string",
        "text": "string",
    },
}

PIECE_MODEL_FILE = "piece_bpe_32k.model"


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read one of the ``CORPUS_TABLES`` from ``data_dir``."""
    return read_parquet(
        spark, input_path(data_dir, table_name), CORPUS_TABLES[table_name]
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document block's position in a data mix that downweights large sources."""
    return mixing.build_damped_schedule(read_corpus(spark, data_dir)).drop(*ROW_KEY)


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its ids and decoded text."""
    return tokenize_documents(read_corpus(spark, data_dir)).drop("ids")


def tokenize_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize ``docs`` and return the ``piece_round_trip`` columns plus ``ids``.

    Loads ``PIECE_MODEL_FILE`` from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``.
    """
    model = PieceModel.load(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)
    )
    return pieces.round_trip_documents(docs, model).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
        "ids",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and whether it passes its language and source thresholds."""
    return quality.evaluate_quality(read_corpus(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "failed_rules",
    )


def toxic_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans, holding out a fifth of the labels."""
    docs = read_corpus(spark, data_dir)
    held_out = _assign_fold(5) == 0
    tagger = SpanTagger.fit(
        docs, read_corpus(spark, data_dir, "labels").filter(~held_out)
    )
    tagged_df = tagger.tag(docs)
    return tagged_df.select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "spans"
    )


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 75% Jaccard similarity over five-word shingles."""
    return ShingleJoin.build(read_corpus(spark, data_dir)).components().drop(*ROW_KEY)


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's matches and cluster within its label, at 0.98 cosine similarity."""
    return embeddings.group_near_duplicate_vectors(
        read_corpus(spark, data_dir, "embeddings")
    )


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents with a context tree model and a word baseline, holding out a seventh."""
    docs = read_corpus(spark, data_dir)
    held_out = _assign_fold(7) == 2
    train_df = docs.filter(~held_out)
    word_model = WordModel.fit(train_df)
    baseline_df = materialize(
        word_model.score(docs).withColumnRenamed("score", "base_score")
    )
    scores_df = (
        ContextTreeModel.fit(train_df)
        .score(docs)
        .drop("doc_id")
        .dropDuplicates(ROW_KEY)
    )
    return baseline_df.join(scores_df, ROW_KEY).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(word_model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "bits_per_byte",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics from removing all repeated 200-byte substrings."""
    return repeats.remove_repeats(read_corpus(spark, data_dir)).select(
        "row.doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = read_corpus(spark, data_dir)
    held_out = _assign_fold(3) == 1
    predictions_df = LanguageIdentifier.fit(docs.filter(~held_out)).identify(docs)
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def _assign_fold(n_folds: int) -> Column:
    """Assign a fold by CRC32 of ``doc_id`` so other tools can reproduce it. Null ids get -1."""
    return coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % n_folds, lit(-1)
    )
