"""Daily incremental jobs must be resumable, idempotent and independent of batch boundaries."""

from __future__ import annotations

import pytest

from tests.support import (
    FAR_FUTURE,
    assert_matches_sql,
    assert_same_rows,
    at,
    list_data_files,
    create_df,
    recording_passes,
    collect_rows,
    stopped_at,
    write_tables,
)
from tickloom.functions.times import Day
from tickloom.plans import incremental_sql
from tickloom.plans.incremental import (
    adjust_new_days,
    adjusted_price_table,
    backfill_deviations,
    deviation_table,
    fx_incremental_runs,
)
from tickloom.sources.stored import StoredTable
from tickloom.sources.tables import RULES_SCHEMA, SCHEMAS, get_table_path

TODAY, TOMORROW = Day.of(at()), Day.of(at(24))

parametrize_jobs = pytest.mark.parametrize(
    ("run", "open_table", "sql"),
    [
        (adjust_new_days, adjusted_price_table, incremental_sql.FX_INCREMENTAL_RUNS),
        (backfill_deviations, deviation_table, incremental_sql.ROLLING_STDEV_BACKFILL),
    ],
    ids=["prices", "deviations"],
)


@parametrize_jobs
def test_interrupted_job_resumes_without_rewriting_finished_partitions(
    spark, awkward_folder, tmp_path, run, open_table, sql
):
    table = open_table(spark, str(tmp_path))
    with stopped_at(StoredTable, "replace_partitions", call=2, after=True):
        run(spark, awkward_folder, table.path, days_per_run=4)
    finished_days = table.finished_days()
    files = list_data_files(tmp_path)
    assert len(finished_days) == 4

    resumed_days = run(spark, awkward_folder, table.path)
    assert finished_days.isdisjoint(resumed_days)
    unchanged = {
        name for name in files if files[name] == list_data_files(tmp_path)[name]
    }
    assert {name.split("=")[1] for name in unchanged} == set(map(str, finished_days))
    assert (
        run(spark, awkward_folder, table.path, through=resumed_days[-1])
        == resumed_days[-1:]
    )
    assert run(spark, awkward_folder, table.path) == []
    assert_matches_sql(table.read(), sql, awkward_folder)


@parametrize_jobs
def test_incremental_runs_and_reruns_preserve_other_partitions(
    spark, awkward_folder, tmp_path, run, open_table, sql
):
    table = open_table(spark, str(tmp_path))
    assert run(spark, awkward_folder, table.path, through=TODAY)[-1] == TODAY
    assert (
        run(spark, awkward_folder, table.path, through=Day(TODAY + 365))[0] == TOMORROW
    )
    files = list_data_files(tmp_path)

    with stopped_at(StoredTable, "replace_partitions"):
        run(spark, awkward_folder, table.path, rerun=[TODAY])
    assert run(spark, awkward_folder, table.path) == [TODAY]
    (rewritten,) = (
        name for name in files if files[name] != list_data_files(tmp_path)[name]
    )
    assert rewritten.endswith(str(TODAY))
    assert_matches_sql(table.read(), sql, awkward_folder)


@parametrize_jobs
def test_loads_late_rows_for_open_day_and_dates_after_year_9999(
    spark, tmp_path, run, open_table, sql
):
    table = open_table(spark, str(tmp_path / "table"))
    times = [at(-24), FAR_FUTURE, at(0), at(1), at(24)]
    for n_arrived in (3, 5):
        ticks = [(time, "s", 1.0, "p") for time in times[:n_arrived]]
        snapshots = [(time, "s", 1.0, 1.0, 1.0) for time in times[:n_arrived]]
        folder = write_tables(
            tmp_path / "feeds", price_ticks=ticks, price_snapshots=snapshots
        )
        written_days = run(spark, folder, table.path)
        assert table.read().count() == n_arrived
    assert list(map(str, written_days)) == ["2021-11-21", "2021-11-22", "+53860-03-08"]


@pytest.mark.parametrize(
    "number", [-800_000, -719_163, -1, 0, 11_016, 2_932_896, 2_932_897, 10**8]
)
def test_day_formatting_and_parsing_match_spark(spark, number):
    (text,) = spark.sql(f"SELECT string(date_from_unix_date({number}))").first()
    assert (f"{Day(number)}", Day.parse(text)) == (text, number)


def test_run_prunes_finished_source_partitions(spark, tmp_path):
    def append_to_feed(feed, partition_col, rows):
        df = create_df(spark, rows, SCHEMAS[feed]).selectExpr(
            "*", f"date(timestamp) AS {partition_col}"
        )
        df.write.parquet(
            get_table_path(folder, feed), mode="append", partitionBy=partition_col
        )

    folder = str(tmp_path / "feeds")
    table_path = str(tmp_path / "prices")
    create_df(spark, [("p", True, 1.0)], RULES_SCHEMA).write.parquet(
        get_table_path(folder, "ccy_rules")
    )
    append_to_feed("spot_quotes", "quote_date", [(at(11.5), "p", 0.5)])
    append_to_feed(
        "price_ticks", "tick_date", [(at(), "s", 1.0, "p"), (None, "s", 9.0, "p")]
    )
    assert adjust_new_days(spark, folder, table_path, through=TODAY) == [TODAY]

    for file in tmp_path.glob(f"feeds/*/tick_date={TODAY}/*.parquet"):
        file.write_text(
            "damaged on purpose for the test, so that opening it would fail"
        )
    append_to_feed("price_ticks", "tick_date", [(at(12.25), "s", 2.0, "p")])
    assert adjust_new_days(spark, folder, table_path) == [TOMORROW]
    assert_same_rows(
        spark.read.parquet(table_path).select("new_price"), [(None,), (2.5,)]
    )
    assert spark.read.parquet(f"{table_path}/_set_aside/ticks").count() == 1


def test_rerun_clears_partition_when_source_ticks_are_deleted(spark, tmp_path):
    ticks = [(at(), "s", 1.0, "p"), (at(24), "s", 2.0, "p"), (None, "s", 3.0, "p")]
    table_path = str(tmp_path / "prices")
    adjust_new_days(
        spark, write_tables(tmp_path / "first", price_ticks=ticks), table_path
    )
    corrected_folder = write_tables(tmp_path / "corrected", price_ticks=ticks[1:])
    adjust_new_days(spark, corrected_folder, table_path, rerun=[TODAY])
    stored_df = spark.read.parquet(table_path).selectExpr(
        "unix_date(price_date)", "price"
    )
    assert collect_rows(stored_df) == [(TOMORROW, 2.0)]
    assert (
        collect_rows(spark.read.parquet(f"{table_path}/_set_aside/ticks")) == ticks[2:]
    )


def test_feeds_are_sampled_once_across_batches(spark, tmp_path):
    days = [at(24 * day) for day in range(3)]
    folder = write_tables(
        tmp_path / "feeds",
        price_ticks=[(time, "s", 1.0, "p") for time in days],
        spot_quotes=[(time, "p", 0.5) for time in days],
    )
    table_path = str(tmp_path / "prices")
    for expected_scans in (len(days) + 1, 0):
        with recording_passes(spark) as scans:
            adjust_new_days(
                spark, folder, table_path, through=Day.of(days[-1]), days_per_run=1
            )
        assert len(scans.over("spot_quotes.parquet")) == expected_scans


@pytest.mark.parametrize("busy_pair", ["p", None])
def test_only_skewed_batch_is_split(spark, tmp_path, were_cut, busy_pair):
    base_ticks = [
        (at(), "s", 1.0, "p"),
        (at(), None, None, None),
        (None, "s", 3.0, "p"),
    ]
    folder = write_tables(
        tmp_path,
        price_ticks=2 * base_ticks + 150 * [(at(12), "s", 2.0, busy_pair)],
        spot_quotes=[(at(11.5), "p", 0.5), (at(11.5), None, 0.5), (None, "p", 0.5)],
        ccy_rules=2 * [("p", True, 1.0)],
    )
    prices = fx_incremental_runs(spark, folder)
    assert_matches_sql(prices, incremental_sql.FX_INCREMENTAL_RUNS, folder)
    assert were_cut == [False, True]
