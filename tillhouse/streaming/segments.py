"""Incremental updates to customer segment centroids between full model fits."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillhouse.functions import dates
from tillhouse.models.clustering import CENTROID_COLUMNS, Centroid, update_centres
from tillhouse.models.rfm import rfm_values
from tillhouse.models.segments import SegmentModel
from tillhouse.operators.cleaning import clean_sales, prune_columns
from tillhouse.operators.summaries import CUSTOMER_KEY
from tillhouse.plans.tallies import INPUT_COLUMNS
from tillhouse.sources import files
from tillhouse.sources.scratch import materialize_as_parquet
from tillhouse.streaming.live_tables import LiveCustomers
from tillhouse.streaming.winners import ChangeSet

_KMEANS_STEP_SCHEMA = {
    "step": "int",
    "cluster": "int",
    "user_segment": "string",
    **dict.fromkeys(CENTROID_COLUMNS, "double"),
    "user_count": "bigint",
}


class LiveSegments(LiveCustomers):
    """Update the centroids with one k-means step per micro-batch instead of refitting the model.

    Each step reads the maintained customer summary, which matches a nightly build over the history
    and feed combined. All customers are included, since using only the latest buyers would bias
    every centroid towards a recency of 0. Feature scaling, cluster IDs and segment names are fixed
    by the initial fit.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.model_path = f"{root}/segment_model.json"
        self.steps = self.table(
            "segment_centres", _KMEANS_STEP_SCHEMA, partition_by=("step",)
        )

    def initialise(self, lines: DataFrame) -> None:
        """Store the raw history and fit the initial model (step 0) on it.

        Call this before the first start. Does nothing if a model is already saved.
        """
        if files.read_json(self.spark, self.model_path):
            return
        self.winners.history.in_place.overwrite(lines.withColumns(dates.month_fields()))
        sales = clean_sales(prune_columns(lines, *CUSTOMER_KEY))
        self.tallies.reset(materialize_as_parquet(sales.select(*INPUT_COLUMNS)))
        self.customers.overwrite(self.tallies.full_summary())
        rfm = rfm_values(self.customers.read())
        model = SegmentModel.fit(rfm)
        self._take_step(0, model, rfm, model.centres)
        model.save(self.spark, self.model_path)

    def follow(self, changes: ChangeSet, batch_id: int) -> None:
        super().follow(changes, batch_id)
        model = SegmentModel.load(self.spark, self.model_path)
        previous = (
            self.steps.read([(batch_id,)])
            .select("cluster", *CENTROID_COLUMNS)
            .collect()
        )
        centroids = [row[1:] for row in sorted(previous)]
        self._take_step(
            batch_id + 1, model, rfm_values(self.customers.read()), centroids
        )

    def result(self) -> DataFrame:
        """Return one row per step and segment, with its centroid and size."""
        return self.steps.read()

    def _take_step(
        self,
        step: int,
        model: SegmentModel,
        rfm: DataFrame,
        centroids: Sequence[Centroid],
    ) -> None:
        if centroids:
            clusters = update_centres(model.scaling.apply(rfm), centroids)
            segments = model.name_clusters(clusters.to_frame(self.spark))
            self.steps.overwrite_partitions(segments.withColumn("step", lit(step)))
