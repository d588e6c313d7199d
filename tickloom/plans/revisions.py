"""Upsert late-arriving and corrected rows into stored feeds, and restate the affected results.

Each step is safe to rerun after an interruption, and applying revisions is idempotent.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.conversion import Conversion
from tickloom.functions.nulls import all_not_null
from tickloom.functions.times import DAY, HOUR, MICROSECOND, add_lookback_days
from tickloom.operators.asof import asof_join
from tickloom.operators.cells import (
    TIME_BUCKET,
    assign_time_buckets,
    replicate_to_adjacent_buckets,
)
from tickloom.operators.crowding import GroupSizes, is_crowded
from tickloom.operators.rolling import DEFAULT_WINDOW
from tickloom.plans.adjustment import (
    ADJUSTED_PRICES_SCHEMA,
    INPUT_TABLES,
    QUOTE_TTL,
    join_rules,
    match_quotes,
    estimate_quote_join_sizes,
    quoted_prices,
)
from tickloom.plans.deviations import (
    SIDES,
    STDEVS,
    estimate_stdev_sizes,
    snapshot_deviations,
)
from tickloom.plans.incremental import QUOTE_LOOKBACK_DAYS, deviation_table
from tickloom.sources.storage import materialize, generate_work_path
from tickloom.sources.stored import DayTable, StoredTable
from tickloom.sources.tables import (
    QUOTES_SCHEMA,
    SNAPSHOTS_SCHEMA,
    column_names,
    list_days,
    read_table,
    read_tables,
)

_ORIGINAL_DELIVERY = "original"
_PRICE_CHANGES = (
    "ccy_pair string, timestamp timestamp_ntz, price double, previous_new_price double, "
    "new_price double, previous_message string, error_message string"
)


class RevisedFeed(DayTable):
    """A feed table that keeps the latest revision for each series and timestamp.

    ``received_at`` comes from the retained row. ``outcome`` is 'kept' for a row that was never
    revised, 'inserted' for one that appears only in revisions, and 'replaced' otherwise. Rows with
    a null key are quarantined in ``_set_aside/<delivery>`` under the table's path.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        series_col: str,
        time: str,
        day: str,
    ) -> None:
        table_schema = f"{schema}, received_at timestamp_ntz, outcome string"
        super().__init__(spark, path, table_schema, time, day, [series_col, time])
        self._values = [name for name in column_names(schema) if name not in self.key]

    def load(self, df: DataFrame) -> None:
        """Load the original feed, deduplicating by key and keeping the highest-valued row."""
        originals = self._keyed(df, _ORIGINAL_DELIVERY).selectExpr(
            "*", "CAST(NULL AS TIMESTAMP_NTZ) AS received_at", "'kept' AS outcome"
        )
        if self.is_empty():
            self.replace_partitions(self._winners(originals))
        else:
            self.upsert(originals, self._winners)

    def revise(self, revisions: DataFrame, delivery: str) -> None:
        """Upsert one named delivery of revisions. Deliveries may arrive in any order."""
        if delivery == _ORIGINAL_DELIVERY or not re.fullmatch(
            r"[A-Za-z0-9][\w.-]*", delivery
        ):
            raise ValueError(f"{delivery!r} cannot be the name of a delivery")
        incoming = self._keyed(revisions, delivery).withColumn(
            "outcome", F.lit("inserted")
        )
        self.upsert(incoming, self._winners)

    def _keyed(self, df: DataFrame, delivery: str) -> DataFrame:
        has_key = all_not_null(*self.key)
        df.filter(~has_key).write.parquet(
            f"{self.path}/_set_aside/{delivery}", mode="overwrite"
        )
        return df.filter(has_key)

    def _winners(self, df: DataFrame) -> DataFrame:
        sort_key = F.struct(
            F.expr("outcome != 'kept' AS is_revision"), "received_at", *self._values
        )
        outcome = F.expr(
            "if(min(outcome) = max(outcome), min(outcome), 'replaced') AS outcome"
        )
        latest = df.groupBy(*self.key).agg(F.max(sort_key).alias("winner"), outcome)
        return latest.selectExpr(*self.key, "winner.*", "outcome")


def stored_snapshots(spark: SparkSession, path: str) -> RevisedFeed:
    """Return the snapshot table at ``path``, with support for revisions."""
    return RevisedFeed(
        spark, path, SNAPSHOTS_SCHEMA, "security_id", "snap_time", "snap_date"
    )


def get_quote_table(spark: SparkSession, path: str) -> RevisedFeed:
    """Return the quote table at ``path``, with support for revisions."""
    return RevisedFeed(
        spark, path, QUOTES_SCHEMA, "ccy_pair", "timestamp", "quote_date"
    )


class AdjustedPriceStore:
    """Stores ``quotes`` and the derived adjusted ``prices``, keeping them in sync across revisions.

    Each price is stored with its rule, so a restatement needs neither the ticks nor the rules.
    The price changes from each delivery are logged in ``changes``.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self.quotes = get_quote_table(spark, f"{path}/quotes")
        schema = (
            f"{ADJUSTED_PRICES_SCHEMA}, convert_price boolean, conversion_factor double"
        )
        key_cols = ["ccy_pair", "timestamp", "convert_price", "conversion_factor"]
        self.prices = DayTable(
            spark, f"{path}/prices", schema, "timestamp", "price_date", key_cols
        )

    def load(self, ticks: DataFrame, quotes: DataFrame, rules: DataFrame) -> GroupSizes:
        """Load quotes, rebuild the ticks' date partitions, and return group sizes for ``revise``."""
        self.quotes.load(quotes)
        stored_quotes = self.quotes.read()
        # A price is stored once per rule for its pair, so estimate sizes after joining the rules.
        sizes = estimate_quote_join_sizes(join_rules(ticks, rules), stored_quotes)
        prices_with_rules = join_rules(
            quoted_prices(ticks, stored_quotes, sizes), rules
        )
        self.prices.replace_partitions(
            prices_with_rules.select("*", *Conversion().outcome())
        )
        return sizes

    def revise(
        self,
        revisions: DataFrame,
        delivery: str,
        initial_sizes: GroupSizes | None = None,
    ) -> DataFrame:
        """Apply revised quotes, update the prices, and return those that changed.

        If a single ``load`` populated the store, pass its result as ``initial_sizes`` to avoid
        materializing and sampling the prices. The output is the same either way.
        """
        self.quotes.revise(revisions, delivery)
        self.prices.finish_compaction()

        valid_revisions = revisions.filter(all_not_null(*self.quotes.key))
        replicated = replicate_to_adjacent_buckets(
            valid_revisions, "timestamp", QUOTE_TTL, QUOTE_TTL
        )
        affected_buckets = materialize(
            replicated.select("ccy_pair", TIME_BUCKET).distinct()
        )
        days = list_days(affected_buckets, TIME_BUCKET)
        depends_on_rate = "convert_price AND conversion_factor IS NOT NULL"
        candidates = (
            assign_time_buckets(
                self.prices.read(days).filter(depends_on_rate), "timestamp", QUOTE_TTL
            )
            .join(affected_buckets, ["ccy_pair", TIME_BUCKET], "left_semi")
            .selectExpr(
                *self.prices.key,
                "price",
                "new_price AS previous_new_price",
                "error_message AS previous_message",
            )
        )
        sizes = (
            initial_sizes
            + estimate_quote_join_sizes(candidates.limit(0), valid_revisions)
            if initial_sizes
            else None
        )
        if sizes is None or is_crowded(self.spark, sizes):
            # The join must detect skewed buckets itself, so it scans the prices more than once.
            candidates, sizes = materialize(candidates), None
        quotes = self.quotes.read_versions(add_lookback_days(days, QUOTE_LOOKBACK_DAYS))
        changed = materialize(
            match_quotes(candidates, quotes, rank_by=["version"], sizes=sizes)
            .select("*", *Conversion().outcome())
            .filter(
                "NOT (new_price <=> previous_new_price AND error_message = previous_message)"
            )
        )

        # Write the change log first: once the prices are updated, a retry finds no changes to log.
        partition_spec = {"delivery string": f"'{delivery}'"}
        change_log = StoredTable(
            self.spark, f"{self.path}/changes", _PRICE_CHANGES, partition_spec
        )
        change_log.replace_partitions(changed)
        self.prices.upsert(changed)
        return changed.selectExpr(*change_log.columns)

    def compact(self) -> None:
        """Compact the accumulated revisions into both tables' base Parquet files."""
        self.quotes.compact()
        self.prices.compact()


class RollingStdevStore:
    """Stores ``snapshots`` and their rolling ``deviations``, kept in sync across revisions."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.snapshots = stored_snapshots(spark, f"{path}/snapshots")
        self.deviations = deviation_table(spark, f"{path}/deviations")

    def load(self, snapshots: DataFrame) -> GroupSizes:
        """Load snapshots, compute all rolling stdevs, and return group sizes for ``revise``."""
        self.snapshots.load(snapshots)
        all_snapshots = self.snapshots.read()
        sizes = estimate_stdev_sizes(all_snapshots)
        self.deviations.replace_partitions(
            snapshot_deviations(all_snapshots, sizes=sizes)
        )
        return sizes

    def revise(
        self,
        revisions: DataFrame,
        delivery: str,
        initial_sizes: GroupSizes | None = None,
    ) -> DataFrame:
        """Apply revised snapshots, and return the old and new values of each affected window.

        If a single ``load`` populated the store, pass its result as ``initial_sizes`` to avoid
        materializing and sampling the snapshots. The output is the same either way.
        """
        self.snapshots.revise(revisions, delivery)
        self.deviations.finish_compaction()

        key_cols = self.snapshots.key
        lookback = (DEFAULT_WINDOW - 1) * HOUR
        revised_keys = revisions.filter(all_not_null(*key_cols)).select(*key_cols)
        replicated = replicate_to_adjacent_buckets(
            revised_keys, "snap_time", DAY, lookback, both_ways=True
        )
        required_buckets = materialize(
            replicated.select("security_id", TIME_BUCKET).distinct()
        )
        days = list_days(required_buckets, TIME_BUCKET)

        def filter_to_required_buckets(df: DataFrame) -> DataFrame:
            bucketed = assign_time_buckets(df, "snap_time", DAY)
            return bucketed.join(
                required_buckets, ["security_id", TIME_BUCKET], "left_semi"
            ).drop(TIME_BUCKET)

        history = self.snapshots.read(days, narrow=filter_to_required_buckets)
        revision_sizes = estimate_stdev_sizes(revised_keys)
        sizes = initial_sizes + revision_sizes if initial_sizes else None
        if sizes is None or is_crowded(self.spark, sizes):
            history = materialize(history)
            sizes = estimate_stdev_sizes(history)
        windows = snapshot_deviations(history, sizes=sizes)

        # The as-of join sorts the same rows plus the revisions, with the windows' bucket width.
        sizes += revision_sizes
        affected_windows = asof_join(
            materialize(windows) if is_crowded(self.spark, sizes) else windows,
            revised_keys.withColumnRenamed("snap_time", "revised_time"),
            by=["security_id"],
            left_time="snap_time",
            right_time="revised_time",
            tolerance=lookback + MICROSECOND,
            sizes=sizes,
        ).filter(all_not_null("revised_time"))
        previous = self.deviations.read(
            days, narrow=filter_to_required_buckets
        ).selectExpr(
            *key_cols, "is_contiguous AS was_contiguous", "mid_stdev AS old_mid_stdev"
        )
        restated = materialize(
            affected_windows.join(previous, key_cols, "left").selectExpr(
                *previous.columns, "is_contiguous", *STDEVS
            )
        )
        self.deviations.upsert(restated)
        return restated

    def compact(self) -> None:
        """Compact the accumulated revisions into both tables' base Parquet files."""
        self.snapshots.compact()
        self.deviations.compact()


def snapshot_upsert(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load the snapshots, upsert the revisions, and return the merged table."""
    table = stored_snapshots(spark, generate_work_path(spark, "snapshots"))
    table.load(read_table(spark, input_dir, "price_snapshots"))
    table.revise(read_table(spark, input_dir, "snapshot_revisions"), "revisions")
    return table.read().selectExpr(*table.key, *SIDES, "received_at", "outcome")


def fx_restatement(spark: SparkSession, input_dir: str) -> DataFrame:
    """Store the adjusted prices, apply the revised quotes, and return the changed prices."""
    store = AdjustedPriceStore(spark, generate_work_path(spark, "price-book"))
    initial_sizes = store.load(*read_tables(spark, input_dir, *INPUT_TABLES))
    return store.revise(
        read_table(spark, input_dir, "spot_revisions"), "revisions", initial_sizes
    )


def rolling_stdev_restatement(spark: SparkSession, input_dir: str) -> DataFrame:
    """Store the rolling stdevs, apply the revised snapshots, and return the affected windows."""
    store = RollingStdevStore(spark, generate_work_path(spark, "deviation-book"))
    initial_sizes = store.load(read_table(spark, input_dir, "price_snapshots"))
    return store.revise(
        read_table(spark, input_dir, "snapshot_revisions"), "revisions", initial_sizes
    )
