"""Recency, frequency and monetary value (RFM) features and their z-scores."""

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, isnotnull, log1p, when

from tillhouse.functions import money
from tillhouse.operators.summaries import CUSTOMER_KEY, with_recency
from tillhouse.sources.scratch import checkpoint

MEASURES = ("r", "f", "m")
Z_SCORES = ("z_r", "z_f", "z_m")


def rfm_values(customers: DataFrame) -> DataFrame:
    """Select the key columns and the ``r``, ``f`` and ``m`` values from the customer summary."""
    keys = [name for name in CUSTOMER_KEY if name in customers.columns]
    return customers.selectExpr(
        *keys, "recency_days AS r", "total_orders AS f", "total_amount AS m"
    )


def buyer_totals(sales: DataFrame) -> DataFrame:
    """Aggregate last order date, order count and spend per customer and country.

    Anonymous buyers are included.
    """
    return (
        sales.groupBy(*CUSTOMER_KEY, "invoice_no")
        .agg(
            F.max("order_date").alias("order_date"),
            money.total("amount").alias("amount"),
        )
        .groupBy(*CUSTOMER_KEY)
        .agg(
            F.max("order_date").alias("last_order_date"),
            F.count("invoice_no").alias("total_orders"),
            money.total("amount").alias("total_amount"),
        )
    )


def rfm_from_sales(sales: DataFrame) -> DataFrame:
    """Compute ``rfm_values`` in one pass over the sales, checkpointed for reuse."""
    buyers = checkpoint(buyer_totals(sales))
    latest_date = buyers.agg(F.max("last_order_date")).first()[0]
    return rfm_values(
        with_recency(buyers.filter(isnotnull("customer_id")), latest_date)
    )


@dataclass(frozen=True)
class Scaling:
    """The means and sample standard deviations of the RFM measures, optionally log-transformed."""

    means: tuple[float, ...]
    deviations: tuple[float, ...]
    logarithmic: bool = False

    @classmethod
    def fit(cls, rfm: DataFrame, logarithmic: bool = False) -> "Scaling":
        """Fit the scaling parameters on customers with a non-null recency.

        Sums use decimals. Floating-point sums would vary with partitioning, and would give a
        constant measure a tiny non-zero standard deviation.
        """
        if logarithmic:
            values = [log1p(name).cast("decimal(14,12)") for name in MEASURES]
        else:
            values = [col(name).cast("decimal(18,2)") for name in MEASURES]
        count, sums, sums_of_squares = (
            rfm.filter(isnotnull("r"))
            .agg(
                F.count("*"),
                array(*(F.sum(value) for value in values)),
                array(*(F.sum(value * value) for value in values)),
            )
            .first()
        )
        if count == 0:
            return cls((0.0,) * len(MEASURES), (0.0,) * len(MEASURES), logarithmic)
        means = [Fraction(total) / count for total in sums]
        variances = [
            (Fraction(sum_of_squares) - count * mean**2) / max(count - 1, 1)
            for sum_of_squares, mean in zip(sums_of_squares, means)
        ]
        return cls(
            tuple(map(float, means)), tuple(map(math.sqrt, variances)), logarithmic
        )

    def apply(self, rfm: DataFrame) -> DataFrame:
        """Add the z-scores. They are 0 for a constant measure and null when recency is null."""
        scores = map(self._z_score, MEASURES, self.means, self.deviations)
        return rfm.withColumns(dict(zip(Z_SCORES, scores)))

    def _z_score(self, name: str, mean: float, stddev: float) -> Column:
        value = log1p(name) if self.logarithmic else col(name).cast("double")
        return when(isnotnull("r"), (value - mean) / stddev if stddev else 0.0)


def standardise(rfm: DataFrame) -> DataFrame:
    """Add z-scores using scaling parameters fitted on ``rfm`` itself."""
    return Scaling.fit(rfm).apply(rfm)
