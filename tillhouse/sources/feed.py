"""Invoice feed source: Parquet files of messages, each containing one invoice line."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    lit,
    to_date,
    unix_date,
    zeroifnull,
)

from tillhouse import schemas


def stream_feed(
    spark: SparkSession, folder: str, files_per_batch: int = 1_000
) -> DataFrame:
    """Stream messages as they land in ``folder``, splitting a large backlog into micro-batches.

    No watermark is applied, so late and out-of-order messages are never dropped.
    """
    reader = spark.readStream.schema(schemas.ddl(schemas.FEED_MESSAGE))
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(folder)


def split_deliveries(feed: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split an archived feed into ``num_batches`` batches of consecutive ``sent_at`` dates."""
    epoch_day = unix_date(to_date("sent_at"))
    min_day, max_day = feed.agg(
        zeroifnull(F.min(epoch_day)), zeroifnull(F.max(epoch_day))
    ).first()
    boundaries = [
        date_from_unix_date(lit(min_day + (max_day - min_day + 1) * i // num_batches))
        for i in range(num_batches + 1)
    ]
    sent_at = col("sent_at")
    return [
        feed.filter((sent_at >= start) & (sent_at < end))
        for start, end in pairwise(boundaries)
    ]
