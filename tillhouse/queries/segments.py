"""Customer segmentation by recency (r), frequency (f) and monetary value (m)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from tillhouse.models import clustering, segments
from tillhouse.models.rfm import Z_SCORES, rfm_from_sales, standardise
from tillhouse.models.segments import SEGMENT_NAMES, STANDARD_CENTRES, SegmentModel
from tillhouse.operators.cleaning import clean_sales, prune_columns
from tillhouse.operators.rankings import quintile_scores
from tillhouse.operators.summaries import CUSTOMER_KEY
from tillhouse.plans.recipes import segment_report
from tillhouse.plans.warehouse import Warehouse
from tillhouse.queries._facts import (
    SALES_SQL,
    percent_sql,
    read_lines,
    read_sales,
    total_sql,
)
from tillhouse.queries.summaries import customer_summary_sql
from tillhouse.sources.inputs import read_input
from tillhouse.sources.scratch import create_scratch_folder


def _read_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm_from_sales(read_sales(spark, data_dir, *CUSTOMER_KEY))


def rfm_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's RFM features and their z-scores."""
    return standardise(_read_rfm(spark, data_dir))


def _features_sql(sales: str) -> str:
    z_scores = ", ".join(
        f"coalesce(({x} - avg({x}) OVER ()) / nullif(stddev_samp({x}) OVER (), 0), 0) AS z_{x}"
        for x in "rfm"
    )
    return f"""
WITH rfm AS (
    SELECT customer_id, country, recency_days AS r, total_orders AS f, total_amount AS m
    FROM ({customer_summary_sql(sales)}))
SELECT *, {z_scores} FROM rfm WHERE r IS NOT NULL
UNION ALL BY NAME
SELECT * FROM rfm WHERE r IS NULL
"""


RFM_FEATURES_SQL = _features_sql(SALES_SQL)


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit four k-means segments, label them by mean spend, and write them to ``ads_rfm``."""
    warehouse = Warehouse(spark, create_scratch_folder(spark))
    warehouse.store("ads_rfm", segment_report(_read_rfm(spark, data_dir)))
    return warehouse.read("ads_rfm")


def rfm_cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the centroid, size and mean RFM values of each fitted segment."""
    rfm_df = _read_rfm(spark, data_dir)
    return SegmentModel.fit(rfm_df).profile(rfm_df)


def rfm_log_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit four segments on log-transformed features so outliers don't form their own clusters."""
    rfm_df = _read_rfm(spark, data_dir).filter(isnotnull("r"))
    scored_df = SegmentModel.fit(rfm_df, logarithmic=True).score(rfm_df)
    return scored_df.select(*CUSTOMER_KEY, *Z_SCORES, "cluster", "user_segment")


def rfm_choose_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare k-means cost and silhouette score for k from 2 to 8 to validate the choice of 4."""
    return clustering.compare_cluster_counts(rfm_features(spark, data_dir))


def rfm_refine_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warm-start k-means from the standard centroids so cluster IDs stay comparable."""
    features_df = rfm_features(spark, data_dir)
    return clustering.refine_centres(features_df, STANDARD_CENTRES).to_frame(spark)


def rfm_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the model on history, then reload it to score customers on history plus feed."""
    model_path = f"{create_scratch_folder(spark)}/segment_model.json"
    SegmentModel.fit(_read_rfm(spark, data_dir)).save(spark, model_path)

    model = SegmentModel.load(spark, model_path)
    history_df = prune_columns(read_lines(spark, data_dir), *CUSTOMER_KEY)
    feed_df = prune_columns(read_input(spark, data_dir, "invoice_feed"), *CUSTOMER_KEY)
    scored_df = model.score(rfm_from_sales(clean_sales(history_df.union(feed_df))))
    return clustering.with_centre_coordinates(scored_df, model.centres).select(
        *CUSTOMER_KEY, *Z_SCORES, *clustering.CENTROID_COLUMNS, "user_segment"
    )


def rfm_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer to the segment of the nearest standard centroid, without refitting."""
    return segments.assign_segments(_read_rfm(spark, data_dir))


def _assignment_sql(sales: str) -> str:
    distances = ", ".join(
        f"(z_r - ({r})) ** 2 + (z_f - ({f})) ** 2 + (z_m - ({m})) ** 2"
        for r, f, m in STANDARD_CENTRES
    )
    return f"""
WITH clustered AS (
    SELECT *, [{distances}] AS distances,
        (list_position(distances, list_min(distances)) - 1 + 0 * r)::INT AS cluster
    FROM ({_features_sql(sales)})),
names AS (
    SELECT cluster, {list(SEGMENT_NAMES)}[
        row_number() OVER (ORDER BY avg(m) DESC, avg(r), cluster)] AS user_segment
    FROM clustered WHERE r IS NOT NULL GROUP BY cluster)
SELECT customer_id, country, r, f, m, cluster, user_segment
FROM clustered LEFT JOIN names USING (cluster)
"""


RFM_ASSIGN_SQL = _assignment_sql(SALES_SQL)


def segment_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each standard segment's size and share of customers and revenue."""
    return segments.segment_share(rfm_assign(spark, data_dir))


SEGMENT_SHARE_SQL = f"""
SELECT user_segment, count(*) AS user_count, {total_sql("m")} AS total_amount,
    {percent_sql("count(*)", "sum(count(*)) OVER ()")} AS user_pct,
    {percent_sql("sum(m)", "sum(sum(m)) OVER ()")} AS amount_pct,
    row_number() OVER (ORDER BY count(*) DESC, user_segment)::INT AS size_rank
FROM ({RFM_ASSIGN_SQL}) GROUP BY user_segment
"""


def segment_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 products by revenue in each standard segment, for targeted campaigns."""
    sales_df = read_sales(spark, data_dir, *CUSTOMER_KEY)
    return segments.segment_top_products(
        sales_df, segments.assign_segments(rfm_from_sales(sales_df))
    )


SEGMENT_TOP_PRODUCTS_SQL = f"""
SELECT user_segment,
    row_number() OVER (PARTITION BY user_segment ORDER BY sum(amount) DESC, stock_code)::INT
        AS rank,
    stock_code, {total_sql("amount")} AS total_amount,
    count(DISTINCT s.customer_id) AS customer_count
FROM ({SALES_SQL}) s JOIN ({RFM_ASSIGN_SQL}) c
    ON s.customer_id = c.customer_id AND s.country IS NOT DISTINCT FROM c.country
WHERE user_segment IS NOT NULL AND stock_code IS NOT NULL
GROUP BY user_segment, stock_code QUALIFY rank <= 10
"""


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise customer transitions between standard segments over the last 90 days."""
    return segments.segment_migration(read_sales(spark, data_dir, *CUSTOMER_KEY))


_CUT_OFF_SQL = f"(SELECT max(order_date) - 90 FROM ({SALES_SQL}))"
_EARLIER_SALES_SQL = f"SELECT * FROM ({SALES_SQL}) WHERE order_date <= {_CUT_OFF_SQL}"

SEGMENT_MIGRATION_SQL = f"""
WITH recent AS (
    SELECT customer_id, country, sum(amount) AS amount
    FROM ({SALES_SQL}) WHERE order_date > {_CUT_OFF_SQL} GROUP BY ALL)
SELECT coalesce(b.user_segment, 'new') AS segment_before, a.user_segment AS segment_after,
    count(*) AS user_count, {total_sql("recent.amount")} AS recent_amount
FROM ({RFM_ASSIGN_SQL}) a
LEFT JOIN ({_assignment_sql(_EARLIER_SALES_SQL)}) b
    ON b.customer_id = a.customer_id AND b.country IS NOT DISTINCT FROM a.country
LEFT JOIN recent
    ON recent.customer_id = a.customer_id AND recent.country IS NOT DISTINCT FROM a.country
WHERE a.user_segment IS NOT NULL GROUP BY 1, 2
"""


def rfm_quintile_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score RFM values from 1 to 5 by exact rank quintile, which is robust to outliers."""
    return quintile_scores(_read_rfm(spark, data_dir))


RFM_QUINTILE_SCORES_SQL = f"""
SELECT customer_id, country, r, f, m,
    (1 + 5 * (rank() OVER (ORDER BY r DESC) - 1) // count(*) OVER ())::INT AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY f) - 1) // count(*) OVER ())::INT AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY m) - 1) // count(*) OVER ())::INT AS m_score,
    concat(r_score, f_score, m_score) AS rfm_code
FROM ({RFM_FEATURES_SQL}) WHERE r IS NOT NULL
"""
