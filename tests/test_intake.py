"""Tests for the ingestion jobs' output tables. The malformed input is synthetic test data."""

from __future__ import annotations

from tests.support import assert_same_rows, at, create_df, collect_rows
from tickloom.plans.intake import judge_snapshots, load_text_ticks, validate_snapshots
from tickloom.sources.tables import SCHEMAS, TICKS_SCHEMA, read_table


def test_text_ticks_are_loaded_or_quarantined(spark, tmp_path):
    rows = [
        (text, "s", 1.0, "p") for text in (" 2021-11-21T12:00:00.0000009", " ", "noon")
    ]
    table_path = str(tmp_path / "ticks")
    quarantine_path = str(tmp_path / "quarantine")
    load_text_ticks(
        create_df(spark, rows, SCHEMAS["text_price_ticks"]), table_path, quarantine_path
    )
    assert (
        spark.read.parquet(table_path).dtypes
        == create_df(spark, [], TICKS_SCHEMA).dtypes
    )
    assert collect_rows(spark.read.parquet(table_path)) == [(at(), "s", 1.0, "p")]
    rejected = [(*rows[1], "missing"), (*rows[2], "unreadable")]
    assert_same_rows(spark.read.parquet(quarantine_path), rejected)


def test_validation_preserves_all_rows_and_is_idempotent(
    spark, awkward_folder, tmp_path
):
    snapshots = read_table(spark, awkward_folder, "price_snapshots")
    output_path = f"{tmp_path}/out"
    validate_snapshots(snapshots, output_path)
    clean_df, quarantine_df = (
        spark.read.parquet(f"{output_path}/table={name}")
        for name in ("clean", "quarantine")
    )
    assert_same_rows(
        clean_df.unionByName(quarantine_df).select(snapshots.columns), snapshots
    )
    revalidated_df = judge_snapshots(clean_df.drop("verdict"))
    assert collect_rows(revalidated_df.select("verdict").distinct()) == [("ok",)]
    reasons = {reason for (reason,) in collect_rows(quarantine_df.select("verdict"))}
    assert reasons == {"no_key", "off_hour", "missing_value", "crossed", "repeat"}
