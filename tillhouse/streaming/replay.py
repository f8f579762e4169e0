"""Backfill by replaying archived input through a streaming job.

As in a scheduled run, the job processes the first part of the input and stops. The rest is then
delivered and the job resumes from its checkpoints, which also exercises checkpoint recovery.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.sources import files
from tillhouse.sources.exports import stream_exports, unpack_exports
from tillhouse.sources.feed import split_deliveries, stream_feed
from tillhouse.streaming.job import StreamingJob

# Small state partitions are dominated by per-batch overhead, and large ones are slow to restore.
MIN_MESSAGES_PER_PARTITION = 20_000
MAX_MESSAGES_PER_PARTITION = 20_000_000


def replay_feed(job: StreamingJob, feed: DataFrame, deliveries: int = 3) -> DataFrame:
    """Replay ``feed`` through ``job``, about one delivery per batch, and return the result."""
    inbox = f"{job.root}/inbox"
    num_partitions = _estimate_state_partitions(feed)
    for i, delivery in enumerate(split_deliveries(feed, deliveries), start=1):
        delivery.write.parquet(inbox, mode="append")
        if i >= deliveries - 1:
            part_files = list(files.list_visible_names(job.spark, inbox))
            stream = stream_feed(
                job.spark, inbox, files_per_batch=math.ceil(len(part_files) / i)
            )
            job.run(stream, partitions=num_partitions)
    return job.result()


def replay_exports(job: StreamingJob, archive: DataFrame) -> DataFrame:
    """Replay archived exports through ``job``, about half at a time, and return the result."""
    inbox = f"{job.root}/inbox"
    in_first_half = F.hash("file_name") < 0
    for delivery in (archive.filter(in_first_half), archive.filter(~in_first_half)):
        unpack_exports(delivery, inbox)
        job.run(stream_exports(job.spark, inbox))
    return job.result()


def _estimate_state_partitions(feed: DataFrame) -> int:
    num_messages = feed.count()
    num_cores = feed.sparkSession.sparkContext.defaultParallelism
    target_parallelism = min(
        num_cores, math.ceil(num_messages / MIN_MESSAGES_PER_PARTITION)
    )
    return max(
        1, target_parallelism, math.ceil(num_messages / MAX_MESSAGES_PER_PARTITION)
    )
