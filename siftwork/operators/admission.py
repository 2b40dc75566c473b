"""Assign dated rows to periods, and keep the earliest distinct rows of each group up to a quota."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, pmod, when

from siftwork.operators.bounded import MAX_NARROW_ROWS
from siftwork.operators.ranking import first_per_key, top_per_group
from siftwork.sources.storage import checkpoint

_CUTOFF_BUCKETS = 1 << 19


@dataclass(frozen=True)
class Period:
    """An inclusive date range from ``first_day`` to ``last_day``; open-ended if ``last_day`` is None."""

    label: str
    first_day: date
    last_day: date | None = None

    def contains(self, day: Column) -> Column:
        return (
            day >= self.first_day
            if self.last_day is None
            else day.between(self.first_day, self.last_day)
        )


def get_period_label(day: Column, periods: Sequence[Period]) -> Column:
    """Return the label of the first period that contains the day, or null if none does."""
    labels = (when(period.contains(day), period.label) for period in periods)
    return coalesce(*labels, lit(None).cast("string"))


@dataclass(frozen=True)
class Quota:
    """A limit of ``size`` rows per group, deduplicated on ``identity`` and taken in ``arrival`` order.

    With ``rescan`` only keys are shuffled, and the admitted rows are fetched in a second scan of the candidates.
    This requires a single arrival column that is unique except for redelivered rows, and is worthwhile unless the
    candidates are expensive to recompute.
    """

    size: int
    groups: Sequence[str]
    identity: Sequence[str]
    arrival: Sequence[str]
    rescan: bool = False

    def admit(self, candidates_df: DataFrame) -> DataFrame:
        """Return the first occurrence of each admitted row. Duplicates do not count towards the quota."""
        return self._fetched(
            self._first_distinct(candidates_df, self.arrival), candidates_df
        )

    def top_up(self, candidates_df: DataFrame, existing_df: DataFrame) -> DataFrame:
        """Return the new candidates that fit in the quota left by ``existing_df``, which needs only the key columns.

        Existing rows are sorted ahead of all candidates, so the same two shuffles both deduplicate against
        them and count them towards the quota.
        """
        existing_keys_df = existing_df.select(*self.groups, *self.identity).withColumn(
            "_is_new", lit(False)
        )
        combined_df = candidates_df.withColumn("_is_new", lit(True)).unionByName(
            existing_keys_df, allowMissingColumns=True
        )
        admitted_df = (
            self._first_distinct(combined_df, ["_is_new", *self.arrival])
            .filter("_is_new")
            .drop("_is_new")
        )
        return self._fetched(admitted_df, candidates_df)

    def _first_distinct(self, df: DataFrame, order: Sequence[str]) -> DataFrame:
        keys = [*self.groups, *self.identity]
        if self.rescan:
            deduplicated_df = df.groupBy(*keys).agg(
                *(F.min(name).alias(name) for name in order)
            )
        else:
            deduplicated_df = first_per_key(df, keys, order)
        return top_per_group(deduplicated_df, self.groups, order, self.size)

    def _fetched(self, admitted_df: DataFrame, candidates_df: DataFrame) -> DataFrame:
        """Return the full admitted rows. If there are too many to broadcast, filter out later arrivals before the join."""
        if not self.rescan:
            return admitted_df
        (arrival_col,), admitted_df = self.arrival, checkpoint(admitted_df)
        admitted_keys_df = admitted_df.select(col(arrival_col).alias("_wanted"))
        if admitted_df.count() <= MAX_NARROW_ROWS:
            admitted_keys_df = broadcast(admitted_keys_df)
        else:
            # Groups in a hash bucket share its latest cutoff, so this table stays small for any number of groups.
            bucket = pmod(F.hash(*self.groups), lit(_CUTOFF_BUCKETS))
            cutoffs_df = admitted_df.groupBy(bucket.alias("_bucket")).agg(
                F.max(arrival_col).alias("_last")
            )
            within_cutoff = (bucket == col("_bucket")) & (
                col(arrival_col) <= col("_last")
            )
            candidates_df = candidates_df.join(
                broadcast(cutoffs_df), within_cutoff, "left_semi"
            )
        return candidates_df.join(
            admitted_keys_df, col(arrival_col) == col("_wanted"), "left_semi"
        ).dropDuplicates([arrival_col])
