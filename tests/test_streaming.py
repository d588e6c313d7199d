"""Tests for streaming jobs with out-of-order rows, multiple micro-batches, crashes and replays."""

from __future__ import annotations

from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from tests.awkward import make_edge_case_tables
from tests.support import (
    FAR_FUTURE,
    SimulatedCrash,
    arrow_table,
    assert_matches_sql,
    at,
    list_data_files,
    create_df,
    collect_rows,
)
from tickloom.plans.incremental import adjusted_price_table, deviation_table
from tickloom.sources import stored
from tickloom.sources.tables import RULES_SCHEMA, SCHEMAS, read_table, get_table_path
from tickloom.streaming import (
    quotes,
    quotes_sql,
    results,
    results_sql,
    ticks,
    ticks_sql,
)
from tickloom.streaming.feeds import read_feed_stream

TABLES = make_edge_case_tables()


def start_prices(tick_stream, quote_stream, table):
    rules_df = create_df(tick_stream.sparkSession, TABLES["ccy_rules"], RULES_SCHEMA)
    return results.start_price_adjustment(tick_stream, quote_stream, rules_df, table)


# Job name -> (input feeds, start function, result reader, SQL for the expected final result).
JOBS = {
    "prices": (
        ["price_ticks", "spot_quotes"],
        start_prices,
        lambda spark, table: adjusted_price_table(spark, table)
        .read()
        .drop("price_date"),
        results_sql.STREAM_FX_ADJUSTED_PRICES,
    ),
    "deviations": (
        ["price_snapshots"],
        results.start_rolling_stdev,
        lambda spark, table: deviation_table(spark, table).read().drop("snap_date"),
        results_sql.STREAM_ROLLING_STDEV,
    ),
    "ticks": (
        ["price_ticks"],
        ticks.start_tick_ingest,
        lambda spark, table: ticks.landed_ticks(spark, table).read(),
        ticks_sql.STREAM_TICK_INGEST,
    ),
    "bars": (
        ["price_ticks"],
        ticks.start_hourly_bars,
        ticks.read_hourly_bars,
        ticks_sql.STREAM_HOURLY_BARS,
    ),
    "latest spot": (
        ["spot_quotes"],
        quotes.start_latest_spot,
        quotes.read_latest_spot,
        quotes_sql.STREAM_LATEST_SPOT,
    ),
    "coverage": (
        ["spot_quotes"],
        quotes.start_quote_coverage,
        quotes.read_quote_coverage,
        quotes_sql.STREAM_QUOTE_COVERAGE,
    ),
}


class StreamingHarness:
    """Run one streaming job from a directory of feed files to a result table."""

    def __init__(self, spark, root: Path, job: str):
        self.spark = spark
        self.feeds, self.start, self.read, self.sql = JOBS[job]
        self.inbox = str(root / "inbox")
        self.table = str(root / "table")
        for feed in self.feeds:
            Path(get_table_path(self.inbox, feed)).mkdir(parents=True)

    def deliver(self, feed: str, rows: list[tuple]) -> None:
        feed_dir = Path(get_table_path(self.inbox, feed))
        file_name = f"{len(list(feed_dir.iterdir()))}.parquet"
        pq.write_table(arrow_table(rows, SCHEMAS[feed]), feed_dir / file_name)

    def catch_up(self) -> None:
        streams = [
            read_feed_stream(self.spark, self.inbox, feed, 1) for feed in self.feeds
        ]
        self.start(*streams, self.table).awaitTermination()

    def stop_before_commit(self) -> None:
        """Process one micro-batch, then crash before Spark commits it to force a replay."""
        original_foreach_batch = DataStreamWriter.foreachBatch

        def crashing_foreach_batch(writer, process_batch):
            def process_then_crash(batch_df, batch_id):
                process_batch(batch_df, batch_id)
                raise SimulatedCrash("stopped for the test")

            return original_foreach_batch(writer, process_then_crash)

        with mock.patch.object(
            DataStreamWriter, "foreachBatch", crashing_foreach_batch
        ):
            with pytest.raises(StreamingQueryException, match="stopped for the test"):
                self.catch_up()

    def result(self):
        return self.read(self.spark, self.table)


@pytest.mark.parametrize("job", JOBS)
def test_stream_matches_batch_result_after_late_rows_and_replays(
    spark, awkward_folder, tmp_path, job
):
    harness = StreamingHarness(spark, tmp_path, job)
    for deliveries in ([0], [1, 2]):
        for feed in harness.feeds:
            for delivery in deliveries:
                harness.deliver(feed, TABLES[feed][delivery::3])
        harness.stop_before_commit()
        harness.catch_up()
    harness.deliver(harness.feeds[0], [])
    harness.catch_up()
    assert_matches_sql(harness.result(), harness.sql, awkward_folder)

    if job == "ticks":
        raw_df = read_table(spark, awkward_folder, "price_ticks")
        valid_df = raw_df.dropna().filter("abs(price) < double('inf')")
        quarantined_df = spark.read.parquet(f"{harness.table}/_quarantine/ticks")
        assert quarantined_df.count() == raw_df.count() - valid_df.count()


def test_ingest_replay_ignores_uncommitted_task_output(spark, tmp_path):
    harness = StreamingHarness(spark, tmp_path, "ticks")
    rows = [(at(), "s", 1.0, "p")]
    stale_task_dir = Path(
        harness.table, "_temporary/0/task_1_0001_m_000000", f"tick_date={at().date()}"
    )
    stale_task_dir.mkdir(parents=True)
    pq.write_table(
        arrow_table(rows, SCHEMAS["price_ticks"]),
        stale_task_dir / "part-killed.parquet",
    )
    harness.deliver("price_ticks", rows)
    harness.catch_up()
    assert harness.result().count() == 1


def test_late_quote_reprices_only_affected_pair_and_hours(spark, tmp_path, scratch):
    harness = StreamingHarness(spark, tmp_path, "prices")
    same_pair_ticks = [(at(hour), "s", 100.0, "AVOBEX") for hour in (12.25, 14, 60)]
    harness.deliver("price_ticks", [*same_pair_ticks, (at(12.25), "s", 100.0, "other")])
    harness.catch_up()
    base_files = list_data_files(harness.table)
    scratch_paths = set(scratch.glob("*/*"))
    harness.deliver("spot_quotes", [(at(11.5), "AVOBEX", 2.0)])
    harness.catch_up()
    repriced_df = harness.result().orderBy("ccy_pair", "timestamp").select("new_price")
    assert collect_rows(repriced_df) == [(3.0,), (None,), (None,), (100.0,)]
    assert list_data_files(harness.table) == base_files
    assert spark.read.parquet(f"{harness.table}/_changes/*/*=*").count() == 1
    assert (scratch / "tickloom").exists() and set(scratch.glob("*/*")) == scratch_paths


@pytest.mark.parametrize("job", ["deviations", "bars"])
def test_batch_replay_after_compaction_is_idempotent(spark, tmp_path, job):
    harness = StreamingHarness(spark, tmp_path, job)
    row = (at(), "s", 1.0, 1.0, 1.0) if job == "deviations" else (at(), "s", 1.0, "p")
    with mock.patch.object(stored, "MOST_CHANGES", 1):
        harness.deliver(harness.feeds[0], [row])
        harness.catch_up()
        harness.deliver(harness.feeds[0], [row])
        harness.stop_before_commit()
        harness.catch_up()
    count_expr = "count(*)" if job == "deviations" else "sum(n_ticks)"
    for df in (harness.result(), spark.read.parquet(harness.table)):
        assert df.selectExpr(count_expr).first()[0] == 2
    assert len(list(Path(harness.table).glob("_arrivals/day=*/*.parquet"))) <= 1


@pytest.mark.parametrize("job", ["prices", "deviations"])
def test_retains_rows_dated_after_year_9999(spark, tmp_path, job):
    harness = StreamingHarness(spark, tmp_path, job)
    values = (1.0, "p") if job == "prices" else (1.0, 1.0, 1.0)
    for timestamp in (FAR_FUTURE, FAR_FUTURE + 1):
        harness.deliver(harness.feeds[0], [(timestamp, "s", *values)])
    harness.catch_up()
    assert harness.result().count() == 2


def test_late_snapshot_completes_next_day_windows(spark, tmp_path):
    harness = StreamingHarness(spark, tmp_path, "deviations")
    rows = [(at(hour), "s", 1.0, 2.0, 3.0) for hour in range(11, 31)]
    for batch_rows, n_contiguous in ((rows[1:], 0), (rows[:1], 1)):
        harness.deliver("price_snapshots", batch_rows)
        harness.catch_up()
        assert harness.result().filter("is_contiguous").count() == n_contiguous


def test_late_quote_merges_two_coverage_intervals(spark, tmp_path):
    harness = StreamingHarness(spark, tmp_path, "coverage")
    harness.deliver("spot_quotes", [(at(0), "p", 1.0), (at(2), "p", 1.0)])
    harness.catch_up()
    assert harness.result().count() == 2
    harness.deliver("spot_quotes", [(at(1), "p", None)])
    harness.catch_up()
    assert collect_rows(harness.result()) == [("p", at(0), at(3), 3)]
