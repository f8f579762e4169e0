"""Ingest CSV exports into the raw layer as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tillhouse import schemas
from tillhouse.operators.records import parse_records, quarantined_records
from tillhouse.streaming.job import StreamingJob, append_stream


class ExportIngest(StreamingJob):
    """Ingest each file from ``stream_exports`` into the raw and quarantine tables exactly once."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.raw = self.table("ods_retail", {"file_name": "string", **schemas.RAW_LINE})
        self.quarantine = self.table("ods_quarantine", schemas.QUARANTINED_LINE)

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "raw": append_stream(self.raw, parse_records(stream)),
            "quarantine": append_stream(self.quarantine, quarantined_records(stream)),
        }

    def result(self) -> DataFrame:
        return self.raw.read()
