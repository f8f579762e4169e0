"""Builders for small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMN_NAMES = """
    row key row_id row_check kept score spans ids size shard words lines n_words weight slot start
    position segment parts fingerprint node component_id count _salt
""".split()


class Doc(NamedTuple):
    doc_id: int | None
    text: str | None
    lang: str | None = "en"
    source: str | None = "web"


def random_text(
    seed: int, n_words: int, alphabet: str = "abcdefghijklmnop", longest: int = 8
) -> str:
    """Generate random words, deterministic for the given arguments."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(alphabet, k=rng.randint(2, longest)))
        for _ in range(n_words)
    )
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def table(spark: SparkSession, rows: Iterable[Sequence], ddl: str) -> DataFrame:
    """Build a three-partition DataFrame with extra columns from ``CONFLICTING_COLUMN_NAMES``."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    df = spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
    extra_columns = {
        name: lit("extra")
        for name in CONFLICTING_COLUMN_NAMES
        if name not in schema.names
    }
    return df.withColumns(extra_columns).repartition(3)


def make_documents_df(spark: SparkSession, docs: Iterable[Doc]) -> DataFrame:
    df = table(spark, docs, "doc_id long, text string, lang string, source string")
    return df.withColumn("n_chars", length("text").cast("long"))


EDGE_CASE_DOCS = [
    Doc(-1, None),
    Doc(-2, ""),
    Doc(-3, " \t\r\n\x0b\x0c "),
    Doc(-4, "12 + 34 = 46 !!"),
    Doc(-5, "İSTANBUL Straße naïve 茶具 🎁 \x00 ▁x", lang=None),
    Doc(-6, random_text(9_006, 40), source=None),
    Doc(-7, random_text(9_007, 30_000)),
    Doc(-8, "na " * 3_000),
    Doc(-9, "z" * 9_000),
    Doc(-10, random_text(9_010, 60)),
    Doc(-10, random_text(9_010, 60)),
    Doc(-11, random_text(9_011, 50)),
    Doc(-11, random_text(9_012, 50)),
    Doc(None, random_text(9_013, 50)),
    Doc(None, random_text(9_014, 50)),
    Doc(None, None, None, None),
]
