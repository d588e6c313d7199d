"""Tests for the cleanup of materialized intermediate tables."""

from __future__ import annotations

from tests.support import assert_same_rows
from tickloom.sources.storage import exists, materialize, materialize_steps


def test_materialize_steps_deletes_intermediates_and_preserves_input(spark):
    files_read = []

    def double_ids(df):
        files_read.append(df.inputFiles()[0])
        return df.selectExpr("2 * id AS id")

    result_df = materialize_steps(materialize(spark.range(3)), [double_ids] * 3)
    assert_same_rows(result_df, [(0,), (8,), (16,)])
    assert [exists(spark, file) for file in files_read] == [True, False, False]
