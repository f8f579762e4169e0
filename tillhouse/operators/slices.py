"""Slices: explicitly assigned partitions of bounded size that are preserved in downstream steps.

Lookup tables are broadcast or co-partitioned with the slices, so the sliced rows are shuffled only
once across all joins. Aggregations and windows that include ``SLICE_COLUMN`` need no extra shuffle.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, expr, lit, pmod

from tillhouse.functions import dates
from tillhouse.operators import skew
from tillhouse.operators.relational import join_null_safe

SLICE_COLUMN = "_task"

# Sentinel month index for lines with a null date. It is lower than that of any valid date.
_NULL_MONTH = -(2**30)

# A materialized lookup table with one row per key, and its join key columns.
Lookup = tuple[DataFrame, Sequence[str]]


@dataclass(frozen=True)
class Slices:
    """Rows assigned to ``count`` partitions by a zero-based ID in ``SLICE_COLUMN``.

    ``rows`` is read repeatedly, so it should be materialized.
    """

    rows: DataFrame
    count: int

    @classmethod
    def by_key(cls, df: DataFrame, *keys: Column | str, weight: float = 1) -> "Slices":
        """Assign slices by a hash of ``keys``. ``weight`` is a row's cost relative to a typical one."""
        num_slices = skew.task_count(df, df.count() * weight)
        return cls(
            df.withColumn(SLICE_COLUMN, pmod(F.hash(*keys), num_slices)), num_slices
        )

    @classmethod
    def by_month(cls, lines: DataFrame, *keys: Column | str) -> "Slices":
        """Allocate slices to each invoice month by row count, and hash ``keys`` within the month."""
        month = coalesce(dates.month_index("invoice_date"), lit(_NULL_MONTH))
        map_entries, num_slices = [], 0
        for month_index, num_rows in sorted(lines.groupBy(month).count().collect()) or [
            (_NULL_MONTH, 1)
        ]:
            month_slices = math.ceil(num_rows / skew.ROWS_PER_TASK)
            map_entries.append(f"{month_index}, array({num_slices}, {month_slices})")
            num_slices += month_slices
        allocation = expr(f"map({', '.join(map_entries)})")[month]
        return cls(
            lines.withColumn(
                SLICE_COLUMN, allocation[0] + pmod(F.hash(*keys), allocation[1])
            ),
            num_slices,
        )

    def dealt(self) -> DataFrame:
        """Repartition the rows into one partition per slice."""
        return self.rows.repartitionById(self.count, SLICE_COLUMN)

    def join(self, *lookups: Lookup) -> DataFrame:
        """Repartition the rows by slice and inner join each lookup table with null-safe equality."""
        joined = self.dealt()
        for lookup, keys in lookups:
            if skew.is_broadcastable(lookup):
                joined = join_null_safe(joined, broadcast(lookup), keys)
                continue
            aliases = {key: f"_right_{key}" for key in (SLICE_COLUMN, *keys)}
            copartitioned = (
                join_null_safe(
                    self.rows.select(SLICE_COLUMN, *keys).distinct(), lookup, keys
                )
                .withColumnsRenamed(aliases)
                .repartitionById(self.count, aliases[SLICE_COLUMN])
            )
            conditions = [col(key).eqNullSafe(col(aliases[key])) for key in keys]
            conditions.append(col(SLICE_COLUMN) == col(aliases[SLICE_COLUMN]))
            joined = joined.join(copartitioned.hint("shuffle_hash"), conditions).drop(
                *aliases.values()
            )
        return joined
