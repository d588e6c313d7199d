"""Revisions must produce the same tables regardless of batching, replays or partial failures."""

from __future__ import annotations

import shutil

import pytest

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    list_data_files,
    create_df,
    recording_passes,
    run_sql,
    stopped_at,
    write_tables,
)
from tickloom.plans import revisions_sql
from tickloom.plans.adjustment import INPUT_TABLES, adjust_prices
from tickloom.plans.deviations import snapshot_deviations
from tickloom.plans.revisions import (
    RollingStdevStore,
    AdjustedPriceStore,
    fx_restatement,
    rolling_stdev_restatement,
    stored_snapshots,
)
from tickloom.sources import storage
from tickloom.sources.stored import DayTable, StoredTable
from tickloom.sources.tables import QUOTES_SCHEMA, SCHEMAS, read_table, read_tables


@pytest.fixture
def snapshots(spark, awkward_folder):
    return read_table(spark, awkward_folder, "price_snapshots")


@pytest.fixture
def revisions(spark, awkward_folder):
    return read_table(spark, awkward_folder, "snapshot_revisions")


def assert_fully_merged(table, input_dir):
    expected = run_sql(revisions_sql.SNAPSHOT_UPSERT, input_dir)
    assert_same_rows(table.read().select(expected.column_names), expected)


def test_revisions_are_order_independent_and_idempotent(
    spark, awkward_folder, tmp_path, snapshots, revisions
):
    table = stored_snapshots(spark, str(tmp_path))
    is_latest = "received_at <=> TIMESTAMP_NTZ '2021-11-25 17:00:00'"
    table.revise(revisions.filter(is_latest), "newest")
    table.load(snapshots)
    for _ in range(2):
        table.revise(revisions.filter(f"NOT {is_latest}"), "older")
    assert_fully_merged(table, awkward_folder)

    has_null_key = "security_id IS NULL OR snap_time IS NULL"
    quarantined_df = spark.read.parquet(f"{tmp_path}/_set_aside/*")
    assert (
        quarantined_df.count()
        == snapshots.filter(has_null_key).count()
        + revisions.filter(has_null_key).count()
    )


def test_merge_is_atomic_and_writes_only_revised_rows(
    spark, awkward_folder, tmp_path, snapshots, revisions
):
    table = stored_snapshots(spark, str(tmp_path))
    table.load(snapshots)
    base_files = list_data_files(tmp_path)
    with stopped_at(storage, "write_marker"):
        table.revise(revisions, "all")
    assert table.read().filter("outcome != 'kept'").isEmpty()
    table.revise(revisions, "all")
    assert_fully_merged(table, awkward_folder)
    assert list_data_files(tmp_path) == base_files
    n_revised = revisions.select(table.key).dropna().distinct().count()
    assert spark.read.parquet(f"{tmp_path}/_changes/*/*=*").count() == n_revised


def test_compaction_recovers_from_crash_between_partition_delete_and_rename(
    spark, awkward_folder, tmp_path, snapshots, revisions
):
    table = stored_snapshots(spark, str(tmp_path))
    table.load(snapshots)
    table.revise(revisions, "all")
    with stopped_at(StoredTable, "_overwrite"):
        table.compact()
    shutil.rmtree(tmp_path / "snap_date=2021-11-21")
    table.revise(revisions, "all")
    assert_fully_merged(table, awkward_folder)
    assert_same_rows(
        spark.read.parquet(str(tmp_path)).select(table.read().columns), table.read()
    )


@pytest.mark.parametrize("delivery", ["", "..", "a/b", "original"])
def test_rejects_unsafe_delivery_names(spark, tmp_path, revisions, delivery):
    with pytest.raises(ValueError):
        stored_snapshots(spark, str(tmp_path)).revise(revisions, delivery)


def test_restated_prices_match_full_recompute_after_crash(
    spark, awkward_folder, tmp_path
):
    ticks_df, quotes_df, rules_df = read_tables(spark, awkward_folder, *INPUT_TABLES)
    revisions_df = read_table(spark, awkward_folder, "spot_revisions")
    store = AdjustedPriceStore(spark, str(tmp_path))
    store.load(ticks_df, quotes_df, rules_df)
    with stopped_at(store.prices, "upsert"):
        store.revise(revisions_df, "monday")
    store.revise(revisions_df, "monday")
    assert store.revise(revisions_df, "tuesday").isEmpty()

    expected_df = adjust_prices(ticks_df, store.quotes.read(), rules_df)
    assert_same_rows(store.prices.read().select(expected_df.columns), expected_df)
    changelog_df = spark.read.parquet(f"{tmp_path}/changes").drop("delivery")
    assert_same_rows(
        changelog_df, run_sql(revisions_sql.FX_RESTATEMENT, awkward_folder)
    )


def test_price_restatement_scans_stored_prices_and_quotes_once(spark, awkward_folder):
    with recording_passes(spark) as passes:
        fx_restatement(spark, awkward_folder)
    (restatement_plan,) = passes.over("/quotes/_changes/")
    assert passes.over("/prices/") == [restatement_plan]
    assert "LeftAnti" not in restatement_plan
    assert len(passes.over("price_ticks.parquet")) == 2


def test_latest_revision_sets_price_regardless_of_rate_or_delivery_order(
    spark, tmp_path
):
    input_dir = write_tables(
        tmp_path / "feeds",
        price_ticks=[
            (at(0.5), "s", 1.0, "p"),
            (at(0.5), "s", 1.0, None),
            (None, "s", 1.0, "p"),
        ],
        spot_quotes=[(at(), "p", 9.0), (at(), "p", 9.0), (at(), None, 9.0)],
        ccy_rules=[("p", True, 1.0), ("p", True, 1.0), (None, True, 1.0)],
    )
    store = AdjustedPriceStore(spark, str(tmp_path / "book"))
    load_result = store.load(*read_tables(spark, input_dir, *INPUT_TABLES))

    def apply_revisions(delivery, rows):
        changed_df = store.revise(
            create_df(spark, 2 * rows, SCHEMAS["spot_revisions"]), delivery, load_result
        )
        return changed_df.select("previous_new_price", "new_price")

    assert apply_revisions(
        "keyless", [(None, "p", 1.0, at(9)), (at(), None, 1.0, at(9))]
    ).isEmpty()
    assert_same_rows(
        apply_revisions("lower", [(at(), "p", 2.0, at(2))]), 2 * [(10.0, 3.0)]
    )
    assert_same_rows(
        apply_revisions("withdrawn", [(at(), "p", None, at(3))]), 2 * [(3.0, None)]
    )
    store.compact()
    assert apply_revisions("overtaken", [(at(), "p", 7.0, at(1))]).isEmpty()


@pytest.mark.parametrize(("n_rules", "n_revisions"), [(1, 150), (15, 1)])
def test_price_restatement_splits_partitions_skewed_by_revisions_or_rules(
    spark, tmp_path, were_cut, n_rules, n_revisions
):
    input_dir = write_tables(
        tmp_path,
        price_ticks=[(at(seconds=20 * n), "s", 1.0, "p") for n in range(10)],
        ccy_rules=[("p", True, 1.0 + n) for n in range(n_rules)],
        spot_revisions=[
            (at(seconds=n), "p", float(n), at(24)) for n in range(n_revisions)
        ],
    )
    assert_matches_sql(
        fx_restatement(spark, input_dir), revisions_sql.FX_RESTATEMENT, input_dir
    )
    assert were_cut[-1]


def test_restated_stdevs_match_full_recompute(spark, tmp_path, snapshots, revisions):
    store = RollingStdevStore(spark, str(tmp_path))
    store.load(snapshots)
    for _ in range(2):
        store.revise(revisions, "all")
        stored_df = store.deviations.read().drop("snap_date")
        assert_same_rows(stored_df, snapshot_deviations(store.snapshots.read()))


def test_stdev_restatement_scans_stored_tables_once(spark, awkward_folder):
    with recording_passes(spark) as passes:
        rolling_stdev_restatement(spark, awkward_folder)
    (restatement_plan,) = passes.over("/snapshots/_changes/")
    assert passes.over("/deviations/") == [restatement_plan]


@pytest.mark.parametrize("seconds_apart", [0, 1])
def test_stdev_restatement_splits_partitions_skewed_by_revisions(
    spark, tmp_path, were_cut, seconds_apart
):
    hourly_rows = [
        (at(hour), "s", 1.0, float(hour % 3), None) for hour in range(-25, 25)
    ]
    null_key_rows = [(None, "s", 1.0, 1.0, 1.0), (at(), None, 1.0, 1.0, 1.0)]
    late_rows = [
        (at(seconds=n * seconds_apart), "s", 1.0, 7.0, 2.0) for n in range(150)
    ]
    input_dir = write_tables(
        tmp_path,
        price_snapshots=2 * hourly_rows + null_key_rows,
        snapshot_revisions=[(*row, None) for row in late_rows + null_key_rows],
    )
    restated_df = rolling_stdev_restatement(spark, input_dir)
    assert_matches_sql(restated_df, revisions_sql.ROLLING_STDEV_RESTATEMENT, input_dir)
    # Duplicate revisions are stored as one snapshot, so they skew only the final step, the join.
    assert were_cut == [False, seconds_apart > 0, True]


def test_filtered_read_returns_latest_rows_for_selected_keys(spark, tmp_path):
    table = DayTable(
        spark, str(tmp_path), QUOTES_SCHEMA, "timestamp", "quote_date", ["ccy_pair"]
    )
    table.replace_partitions(
        create_df(
            spark, [(at(), pair, 9.0) for pair in ("p", "q", None)], QUOTES_SCHEMA
        )
    )
    for rate in (2.0, 1.0):
        table.upsert(
            create_df(
                spark,
                [(at(), pair, rate) for pair in ("p", "p", "q", None)],
                QUOTES_SCHEMA,
            )
        )
        filtered_df = table.read(
            narrow=lambda df: df.filter("ccy_pair IS DISTINCT FROM 'q'")
        )
        expected = [("p", rate), ("p", rate), (None, 9.0)]
        assert_same_rows(filtered_df.select("ccy_pair", "spot_mid_rate"), expected)
