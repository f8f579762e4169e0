"""Five-stage pipeline that turns raw documents into a tokenised training mix.

Each stage consumes the full output of the previous one. Its result is materialised as Parquet in
shared storage, so losing an executor never recomputes an earlier stage. Null and empty texts are
dropped in the first stage and duplicate rows in the second. Null ids, languages and sources pass
through, extra columns are dropped, long texts are not truncated, and empty input gives empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from tillhouse.llm import jaccard, mixing, quality, repeats
from tillhouse.llm.queries import CORPUS_TABLES, read_corpus, tokenize_documents
from tillhouse.llm.shuffles import materialize

COLUMNS = list(CORPUS_TABLES["documents"])


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules for their language and source."""
    return quality.filter_by_quality(docs.select(*COLUMNS))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id from each group of exact and near duplicates."""
    return jaccard.drop_near_duplicates(docs.select(*COLUMNS))


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every repeated 200-byte substring and drop documents left blank as a result."""
    deduplicated_df = repeats.remove_repeats(docs, carry=("doc_id", "lang", "source"))
    remaining_df = deduplicated_df.filter(
        (size("spans") == 0) | col("text").rlike(r"\S")
    )
    n_chars = length("text").cast("long").alias("n_chars")
    return remaining_df.select("row.*", "text", n_chars).select(*COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave sources using damped weights, downsampling overrepresented sources.

    Rows are written in mix order, so sources are balanced both across and within files.
    """
    return mixing.mix_documents(
        docs.select(*COLUMNS), mixing.build_damped_schedule(docs)
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids, with digests of the ids and the decoded text."""
    return tokenize_documents(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", remove_repeated_passages),
    ("source_mix", mix_sources),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
