"""Customer segments: clusters in RFM space, labelled by mean spend."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count_distinct,
    desc,
    expr,
    get,
    isnotnull,
    lit,
    row_number,
)

from tillhouse.functions import money
from tillhouse.models.clustering import (
    CENTROID_COLUMNS,
    Centroid,
    fit_centres,
    nearest_centre,
    with_centre_coordinates,
)
from tillhouse.models.rfm import MEASURES, Z_SCORES, Scaling, rfm_from_sales
from tillhouse.models.training import SEED
from tillhouse.operators.relational import revenue_order, join_null_safe, top_per_group
from tillhouse.operators.summaries import CUSTOMER_KEY, order_totals
from tillhouse.sources import files
from tillhouse.sources.scratch import checkpoint

# The segment names shown in reports, in descending order of mean spend:
# high value, potential, regular and churned customers.
SEGMENT_NAMES = ("高价值用户", "潜力用户", "一般用户", "流失用户")

# Fixed centroids as (z_r, z_f, z_m), for reports that need stable segments across runs.
STANDARD_CENTRES = (
    (-1.0, 3.0, 3.0),
    (-0.8, 0.5, 0.5),
    (-0.5, -0.1, -0.1),
    (1.2, -0.3, -0.2),
)


@dataclass(frozen=True)
class SegmentModel:
    """The scaling parameters, centroids and names of non-empty clusters used to score customers."""

    scaling: Scaling
    centres: tuple[Centroid, ...]
    names: tuple[str | None, ...]

    @classmethod
    def fit(
        cls,
        rfm: DataFrame,
        names: Sequence[str] = SEGMENT_NAMES,
        logarithmic: bool = False,
        seed: int = SEED,
    ) -> "SegmentModel":
        """Fit one segment per name. ``rfm`` is read several times, so it should be materialized.

        Set ``logarithmic`` to keep a few very large accounts from forming their own clusters.
        """
        scaling = Scaling.fit(rfm, logarithmic)
        [centroids] = fit_centres(scaling.apply(rfm), [len(names)], seed)
        return cls._named(rfm, scaling, centroids, names)

    @classmethod
    def from_centres(
        cls,
        rfm: DataFrame,
        centroids: Sequence[Centroid] = STANDARD_CENTRES,
        names: Sequence[str] = SEGMENT_NAMES,
    ) -> "SegmentModel":
        """Build a model from fixed centroids, fitting only the scaling and name assignment."""
        if len(names) < len(centroids):
            raise ValueError(
                f"{len(centroids)} centres need as many names, not {len(names)}"
            )
        return cls._named(rfm, Scaling.fit(rfm), centroids, names)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SegmentModel":
        """Load a model written by ``save``."""
        document = files.read_json(spark, path)
        if not document:
            raise FileNotFoundError(f"No segment model at {path}")
        scaling = document["scaling"]
        return cls(
            Scaling(
                tuple(scaling["means"]),
                tuple(scaling["deviations"]),
                scaling["logarithmic"],
            ),
            tuple(map(tuple, document["centres"])),
            tuple(document["names"]),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as one small JSON file."""
        files.write_json(spark, path, asdict(self))

    def score(self, rfm: DataFrame) -> DataFrame:
        """Add z-scores, ``cluster`` and ``user_segment``, all null when recency is null."""
        clustered = self.scaling.apply(rfm).withColumn(
            "cluster", nearest_centre(self.centres)
        )
        return self.name_clusters(clustered)

    def name_clusters(self, df: DataFrame) -> DataFrame:
        """Add the ``user_segment`` name for each row's ``cluster``."""
        names = lit(list(self.names)).cast("array<string>")
        return df.withColumn("user_segment", get(names, "cluster"))

    def profile(self, rfm: DataFrame) -> DataFrame:
        """Return the ``describe_segments`` summary, using the model's own centroids."""
        return with_centre_coordinates(describe_segments(self.score(rfm)), self.centres)

    @classmethod
    def _named(
        cls,
        rfm: DataFrame,
        scaling: Scaling,
        centroids: Sequence[Centroid],
        names: Sequence[str],
    ) -> "SegmentModel":
        """Assign names to clusters by mean spend descending, then mean recency, then cluster ID."""
        ranking = (
            scaling.apply(rfm.filter(isnotnull("r")))
            .groupBy(nearest_centre(centroids).alias("cluster"))
            .agg(expr("sum(m) / count(*) AS avg_m"), avg("r").alias("avg_r"))
            .orderBy(desc("avg_m"), "avg_r", "cluster")
            .take(len(names))
        )
        name_by_id = {row.cluster: name for row, name in zip(ranking, names)}
        return cls(
            scaling, tuple(centroids), tuple(map(name_by_id.get, range(len(centroids))))
        )


def assign_segments(
    rfm: DataFrame, centroids: Sequence[Centroid] = STANDARD_CENTRES
) -> DataFrame:
    """Add ``cluster`` and ``user_segment`` using the given centroids, without running k-means."""
    scored = SegmentModel.from_centres(rfm, centroids).score(rfm)
    return scored.select(*rfm.columns, "cluster", "user_segment")


def describe_segments(scored: DataFrame) -> DataFrame:
    """Compute each segment's size, unscaled RFM means and centroid in z-score space."""
    size = F.count("*")
    return (
        scored.filter(isnotnull("r"))
        .groupBy("cluster", "user_segment")
        .agg(
            size.alias("user_count"),
            *(
                money.safe_ratio(F.sum(name), size).alias(f"avg_{name}")
                for name in MEASURES
            ),
            *(
                avg(score).alias(name)
                for score, name in zip(Z_SCORES, CENTROID_COLUMNS)
            ),
        )
    )


def segment_share(segments: DataFrame) -> DataFrame:
    """Compute each segment's size and share of customers and revenue.

    Customers with no segment are grouped into one row.
    """
    global_window = Window.partitionBy()
    size_window = Window.orderBy(desc("user_count"), asc_nulls_last("user_segment"))
    return (
        segments.groupBy("user_segment")
        .agg(F.count("*").alias("user_count"), money.total("m").alias("total_amount"))
        .select(
            "*",
            money.percent("user_count", F.sum("user_count").over(global_window)).alias(
                "user_pct"
            ),
            money.percent(
                "total_amount", F.sum("total_amount").over(global_window)
            ).alias("amount_pct"),
            row_number().over(size_window).alias("size_rank"),
        )
    )


def segment_top_products(
    sales: DataFrame, segments: DataFrame, count: int = 10
) -> DataFrame:
    """Return the top ``count`` products by revenue for each segment."""
    # Pre-aggregate before the join so that even the largest account has one row per product.
    purchases = (
        sales.filter("customer_id IS NOT NULL AND stock_code IS NOT NULL")
        .groupBy(*CUSTOMER_KEY, "stock_code")
        .agg(money.total("amount").alias("amount"))
    )
    members = segments.select(*CUSTOMER_KEY, "user_segment").filter(
        isnotnull("user_segment")
    )
    products = (
        join_null_safe(purchases, members, CUSTOMER_KEY)
        .groupBy("user_segment", "stock_code")
        .agg(
            money.total("amount").alias("total_amount"),
            count_distinct("customer_id").alias("customer_count"),
        )
    )
    top_products = top_per_group(
        products, ["user_segment"], revenue_order("stock_code"), count
    )
    return top_products.select(
        "user_segment", "rank", "stock_code", "total_amount", "customer_count"
    )


def segment_migration(
    sales: DataFrame, days: int = 90, centroids: Sequence[Centroid] = STANDARD_CENTRES
) -> DataFrame:
    """Count customers and sum their spend per segment transition over the last ``days``.

    The earlier segments are computed as of the cut-off date. Customers with no purchases by then
    have "new" as their earlier segment.
    """
    orders = checkpoint(order_totals(sales, "order_date", "country"))
    latest_date = orders.agg(F.max("order_date")).first()[0]
    is_recent = col("order_date") > lit(
        latest_date and latest_date - timedelta(days)
    ).cast("date")

    def compute_segments(df: DataFrame, output_column: str) -> DataFrame:
        assigned = assign_segments(rfm_from_sales(df), centroids)
        return assigned.select(*CUSTOMER_KEY, col("user_segment").alias(output_column))

    after = compute_segments(orders, "segment_after").filter(isnotnull("segment_after"))
    before = compute_segments(orders.filter(~is_recent), "segment_before")
    spend = (
        orders.filter(is_recent)
        .groupBy(*CUSTOMER_KEY)
        .agg(F.sum("amount").alias("amount"))
    )
    customers = join_null_safe(after, before, CUSTOMER_KEY, "left")
    return (
        join_null_safe(customers, spend, CUSTOMER_KEY, "left")
        .fillna({"segment_before": "new"})
        .groupBy("segment_before", "segment_after")
        .agg(
            F.count("*").alias("user_count"),
            money.total("amount").alias("recent_amount"),
        )
    )
