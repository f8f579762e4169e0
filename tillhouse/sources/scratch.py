"""Scratch space in the shared folder that the cluster names in ``spark.checkpoint.dir``.

Whatever is kept there outlives the loss of an executor.
"""

import re
import tempfile

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared directory, and set it as the checkpoint directory if none is set.

    Only local sessions fall back to a temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="tillhouse-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty directory that is deleted when the application exits."""
    return files.make_temporary_folder(spark, get_shared_folder(spark))


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, truncating its lineage."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch space as Parquet and read it back, truncating its lineage.

    This is slightly slower to write than ``checkpoint``, but pays off for data that is read often
    or joined: it allows column pruning and gives Spark accurate sizes for planning broadcast joins.
    """
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark)}/rows.parquet"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
