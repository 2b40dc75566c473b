"""Collect the first distinct reviews per feed and period, up to a quota, and append them to CSV files.

Reviews are deduplicated, filtered to the configured periods, and then capped at the quota. Ratings are ignored,
so neutral and unrated reviews count toward the quota. A review seen on two devices can be admitted on both.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    lit,
    pmod,
    struct,
    url_encode,
)

from siftwork.operators.admission import Period, Quota
from siftwork.operators.bounded import collect_table_if_small
from siftwork.plans.reviews.fields import (
    BLOCK_ARRIVAL_COLUMNS,
    FEED_KEYS,
    DEDUP_KEYS,
    PAGE_ARRIVAL_COLUMNS,
    PERIODS,
    parse_page_reviews,
    with_content_key,
    filter_to_periods,
)
from siftwork.progress import logger, log_progress, phase
from siftwork.sources.csv_files import append_csv, read_csv
from siftwork.sources.outputs import run_concurrently
from siftwork.sources.storage import (
    checkpoint,
    escape_glob_path,
    list_matching_paths,
    prepare_output_path,
)
from siftwork.sources.stored_table import VersionedTable, running_totals_table
from siftwork.sources.tables import create_small_dataframe
from siftwork.streaming.feeds import run_stream_to_completion

QUOTA_KEYS = (*FEED_KEYS, "period")
_REVIEW_COLUMNS = {
    "app_id": "string",
    "device": "string",
    "review_date": "date",
    "rating": "double",
    "period": "string",
    "content": "string",
}
_ARRIVAL_TYPES = {"seq": "bigint", "page_id": "bigint", "block_no": "int"}
_MAX_BROADCAST_FEEDS = 200_000
_NUM_STATE_BUCKETS = 1024


@dataclass(frozen=True)
class CollectionRules:
    """The ordered periods to collect and the maximum number of reviews per feed and period."""

    periods: Sequence[Period] = PERIODS
    quota: int = 500


DEFAULT_RULES = CollectionRules()


@dataclass(frozen=True)
class ReviewFiles:
    """A collector's CSV output, partitioned by device and run. ``arrival`` lists the arrival-order columns."""

    spark: SparkSession
    path: str
    arrival: Sequence[str] = BLOCK_ARRIVAL_COLUMNS

    def read(self) -> DataFrame:
        """Read all stored reviews, including the ``run_no`` that wrote each one."""
        column_types = (
            {name: _ARRIVAL_TYPES[name] for name in self.arrival}
            | _REVIEW_COLUMNS
            | {"run_no": "int"}
        )
        schema = ", ".join(
            f"{name} {type_name}" for name, type_name in column_types.items()
        )
        if not self.last_run_no():
            return create_small_dataframe(self.spark, [], schema)
        stored_reviews = read_csv(
            self.spark, escape_glob_path(self.path), f"{schema}, from_device string"
        )
        # String fields are never null on write, so any null read back was originally an empty string.
        return stored_reviews.select(*column_types).fillna("")

    def last_run_no(self) -> int:
        """Return the number of the last run that wrote data, or 0 if there is none."""
        return max(
            (int(folder.rpartition("=")[2]) for folder in self._run_folders("*")),
            default=0,
        )

    def write_run(self, reviews: DataFrame, run_no: int, replace: bool = False) -> None:
        """Append reviews to a run's partitions, or overwrite them if ``replace`` is set. Other runs are unaffected."""
        if replace:
            for folder in self._run_folders(run_no):
                prepare_output_path(self.spark, folder)
        output_df = reviews.select(
            *self.arrival,
            *_REVIEW_COLUMNS,
            url_encode("device").alias("from_device"),
            lit(run_no).alias("run_no"),
        )
        append_csv(output_df, self.path, partition_by=["from_device", "run_no"])

    def _run_folders(self, run_no: int | str) -> list[str]:
        return list_matching_paths(
            self.spark, self.path, f"from_device=*/run_no={run_no}"
        )


def _candidates(reviews: DataFrame, rules: CollectionRules) -> DataFrame:
    """Filter reviews to the periods. Null feed keys become empty strings, since CSV cannot distinguish the two."""
    return with_content_key(
        filter_to_periods(reviews.fillna("", list(FEED_KEYS)), rules.periods)
    )


def _build_quota(rules: CollectionRules, arrival_columns: Sequence[str]) -> Quota:
    """Build the quota. Blocks are rescanned to avoid shuffling their text; reparsing pages would cost more."""
    return Quota(
        rules.quota,
        QUOTA_KEYS,
        DEDUP_KEYS,
        arrival_columns,
        rescan=tuple(arrival_columns) == BLOCK_ARRIVAL_COLUMNS,
    )


def admit_reviews(
    reviews: DataFrame,
    arrival_columns: Sequence[str] = BLOCK_ARRIVAL_COLUMNS,
    rules: CollectionRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the reviews that a collector with no prior state would store."""
    return (
        _build_quota(rules, arrival_columns)
        .admit(_candidates(reviews, rules))
        .select(*arrival_columns, *_REVIEW_COLUMNS)
    )


def collect_reviews(
    reviews: DataFrame,
    files: ReviewFiles,
    rules: CollectionRules = DEFAULT_RULES,
    skip_devices: Collection[str] = (),
    run_no: int | None = None,
) -> None:
    """Append reviews that are not already stored, up to the remaining quota.

    The output files are the only state, so runs are idempotent and can resume after any earlier run, even a
    partial one. Data for devices in ``skip_devices`` is left unchanged.
    """
    filtered_reviews = reviews.filter(~col("device").isin(list(skip_devices)))
    admitted_df = _build_quota(rules, files.arrival).top_up(
        _candidates(filtered_reviews, rules), with_content_key(files.read())
    )
    files.write_run(admitted_df, run_no or files.last_run_no() + 1)


def _feed_bucket() -> Column:
    return pmod(F.hash(*FEED_KEYS), lit(_NUM_STATE_BUCKETS)).alias("bucket")


@dataclass(frozen=True)
class QuotaState:
    """Streaming quota state: the deduplication keys and counts of admitted reviews.

    State size is bounded by the quota for each feed and period. Rejected reviews need no state, because their
    period has already reached its quota.
    """

    spark: SparkSession
    folder: str
    rules: CollectionRules = DEFAULT_RULES

    @property
    def progress(self) -> VersionedTable:
        """``n_admitted`` per feed and period, as of the last batch."""
        key_schema = "app_id string, device string, period string"
        return running_totals_table(
            self.spark, f"{self.folder}/progress", key_schema, ["n_admitted"]
        )

    @property
    def keys(self) -> VersionedTable:
        schema = "bucket int, app_id string, device string, period string, review_date date, content_key binary"
        return VersionedTable(
            self.spark, f"{self.folder}/ledger", schema, cluster_by="bucket"
        )

    def _open_feeds(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the batch's feeds that are below quota in at least one period, with their buckets."""
        period_labels = {period.label for period in self.rules.periods}
        quota_reached = col("period").isin(*period_labels) & (
            col("n_admitted") >= self.rules.quota
        )
        feed_key = struct(*FEED_KEYS).alias("feed")
        full_period_counts = (
            self.progress.read(before=batch_id)
            .filter(quota_reached)
            .groupBy(feed_key)
            .count()
        )
        completed_feeds = full_period_counts.filter(col("count") == len(period_labels))
        return (
            batch_df.select(feed_key, _feed_bucket())
            .distinct()
            .join(completed_feeds, "feed", "left_anti")
        )

    def still_open(
        self, batch_df: DataFrame, batch_id: int
    ) -> tuple[DataFrame, DataFrame]:
        """Return the batch's candidate rows and the previously admitted keys to check them against.

        If the open feeds are small enough to broadcast, rows of completed feeds are filtered out and the state read
        is pruned to the buckets of open feeds. This optimization does not change which reviews are admitted.
        """
        existing_keys = self.keys.read(before=batch_id)
        open_feeds = collect_table_if_small(
            self._open_feeds(batch_df, batch_id), _MAX_BROADCAST_FEEDS
        )
        if open_feeds is None:
            return batch_df, existing_keys
        existing_keys = existing_keys.filter(
            col("bucket").isin(open_feeds["bucket"].unique().to_pylist())
        )
        feeds_df = broadcast(self.spark.createDataFrame(open_feeds))
        join_condition = struct(*FEED_KEYS) == col("feed")
        return batch_df.join(feeds_df, join_condition, "left_semi"), existing_keys.join(
            feeds_df, join_condition, "left_semi"
        )

    def entries(
        self, admitted_df: DataFrame, batch_id: int, seen: DataFrame | None = None
    ) -> list[Callable[[], None]]:
        """Return callables that write a batch's state updates. Feeds in ``seen`` are also added to ``progress``."""
        counts = admitted_df.select(*QUOTA_KEYS, lit(1).alias("n_admitted"))
        if seen is not None:
            counts = counts.union(
                seen.select(*FEED_KEYS, lit(self.rules.periods[0].label), lit(0))
            )
        new_keys = admitted_df.select(_feed_bucket(), *QUOTA_KEYS, *DEDUP_KEYS)
        return [
            lambda: self.keys.append(new_keys, batch_id),
            lambda: self.progress.append(counts, batch_id),
        ]


@dataclass(frozen=True)
class PageCollector:
    """Review collector for a stream of pages. Its output files and quota state share one folder."""

    spark: SparkSession
    folder: str
    rules: CollectionRules = DEFAULT_RULES

    @property
    def files(self) -> ReviewFiles:
        return ReviewFiles(self.spark, f"{self.folder}/reviews", PAGE_ARRIVAL_COLUMNS)

    @property
    def ledger(self) -> QuotaState:
        return QuotaState(self.spark, self.folder, self.rules)

    @property
    def progress(self) -> VersionedTable:
        return self.ledger.progress

    def run(self, page_stream: DataFrame) -> None:
        """Process all pages that have arrived since the last run, then stop.

        If the checkpoint is lost, ``collect_reviews`` can still resume collection from the output files.
        """
        run_stream_to_completion(
            page_stream.fillna("", list(FEED_KEYS)), self.folder, self._store
        )

    def _store(self, pages: DataFrame, batch_id: int) -> None:
        self.ledger.keys.require_not_past(batch_id)
        with phase(f"Batch {batch_id}"):
            pages, existing_keys = self.ledger.still_open(pages, batch_id)
            candidates = _candidates(parse_page_reviews(pages), self.rules)
            admitted_df = checkpoint(
                _build_quota(self.rules, PAGE_ARRIVAL_COLUMNS).top_up(
                    candidates, existing_keys
                )
            )
            run_concurrently(
                self.spark,
                lambda: self.files.write_run(admitted_df, batch_id + 1, replace=True),
                *self.ledger.entries(admitted_df, batch_id),
            )
            if logger.isEnabledFor(logging.INFO):
                self._log_progress()

    def _log_progress(self) -> None:
        agg_exprs = (
            F.sum("n_admitted"),
            count_if(col("n_admitted") >= self.rules.quota),
            count("*"),
        )
        for period, n_reviews, n_full, n_feeds in sorted(
            self.progress.read().groupBy("period").agg(*agg_exprs).collect()
        ):
            log_progress(
                f"{period}: {n_reviews} reviews, {n_full} of {n_feeds} feeds full"
            )
