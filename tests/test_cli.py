"""End-to-end CLI tests, from input files to output files."""

from __future__ import annotations

import subprocess
import sys
from pathlib import Path
from unittest import mock

import pandas as pd
import pytest

from tests.support import at, collect_rows, settings, write_tables
from tickloom import cli


def read_report_lines(folder: Path) -> list[str]:
    parts = [part.read_text().splitlines() for part in sorted(folder.glob("part-*"))]
    return [parts[0][0], *(line for part in parts for line in part[1:])]


def test_adjust_prices_in_subprocess_with_default_paths(tmp_path, monkeypatch):
    data_dir = tmp_path / "data"
    data_dir.mkdir()
    ticks = {
        "timestamp": [at(), at(2)],
        "security_id": "s",
        "price": 156.0,
        "ccy_pair": "AVOBEX",
    }
    quotes = {"timestamp": [at(-0.5)], "ccy_pair": "AVOBEX", "spot_mid_rate": 0.002}
    pd.DataFrame(ticks).to_parquet(data_dir / "price_ticks.parquet")
    pd.DataFrame(quotes).to_parquet(data_dir / "spot_quotes.parquet")
    rules = {"ccy_pair": ["AVOBEX"], "conversion_factor": 1000, "convert_price": True}
    pd.DataFrame(rules).to_csv(data_dir / "ccy_rules.csv", index=False, sep="\t")
    monkeypatch.setenv("PYTHONPATH", str(Path(cli.__file__).parents[1]))
    command = [
        sys.executable,
        "-m",
        "tickloom",
        "adjust-prices",
        "--ccy-separator",
        r"\t",
    ]
    subprocess.run(command, cwd=tmp_path, check=True, timeout=300)
    header, *rows = read_report_lines(tmp_path / "results" / "adjusted_prices.csv")
    assert header.split(";") == [
        *("ccy_pair", "timestamp", "price", "new_price"),
        *("conversion_applied", "insufficient_data", "error_message"),
    ]
    assert sorted(rows) == [
        'AVOBEX;2021-11-21 12:00:00;156.0;0.16;true;false;""',
        "AVOBEX;2021-11-21 14:00:00;156.0;;false;true;No spot rate in window",
    ]


@pytest.mark.parametrize("is_partitioned", [False, True])
def test_rolling_stdev_with_integer_prices_and_unpadded_dates(
    spark, tmp_path, is_partitioned
):
    times = pd.date_range("2021-11-01 22:00", periods=5, freq="h")
    snapshots = pd.DataFrame(
        {"snap_time": times, "security_id": "s", "bid": range(5), "mid": 7}
    )
    snapshots.assign(ask=range(0, 10, 2), day=times.date).to_parquet(
        tmp_path / "in.parq", partition_cols=["day"] if is_partitioned else None
    )
    command = [
        "rolling-stdev",
        *("--input-file", f"{tmp_path}/in.parq", "--output-file", f"{tmp_path}/out"),
        *("--start-date", "2021-11-2 00:00:00", "--end-date", "2021-11-2 1:00"),
        *("--lookback-days", "1", "--rolling-window", "3"),
        *(["--date-column", "day"] if is_partitioned else []),
    ]
    assert cli.main(command, spark) == 0
    assert read_report_lines(tmp_path / "out") == [
        "security_id;snap_time;is_contiguous;bid_stdev;mid_stdev;ask_stdev",
        "s;2021-11-02 00:00:00;true;1.0;0.0;2.0",
        "s;2021-11-02 01:00:00;true;1.0;0.0;2.0",
    ]


def test_multi_part_report_is_sorted_and_matches_single_part_report(
    spark, sample_folder, tmp_path
):
    command = [
        "rolling-stdev",
        "--input-file",
        f"{sample_folder}/price_snapshots.parquet",
    ]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        assert cli.main([*command, "--output-file", f"{tmp_path}/many"], spark) == 0
        assert (
            cli.main(
                [*command, "--output-file", f"{tmp_path}/one", "--single-part"], spark
            )
            == 0
        )
    assert len(list(tmp_path.glob("many/part-*"))) > 1
    assert read_report_lines(tmp_path / "many") == read_report_lines(tmp_path / "one")
    (part_file,) = tmp_path.glob("one/part-*")
    keys = pd.read_csv(part_file, sep=";", usecols=["security_id", "snap_time"])
    assert keys.equals(
        keys.sort_values(["security_id", "snap_time"], ignore_index=True)
    )


@pytest.mark.parametrize(
    ("command", "message"),
    [
        ("adjust-prices --price-file {output}/none.parquet", "does not exist"),
        ("rolling-stdev --input-file {output}/none.parquet", "does not exist"),
        (
            "rolling-stdev --input-file {snapshots} --rolling-window 0",
            "must be positive",
        ),
        ("rolling-stdev --input-file {snapshots} --rolling-window many", "invalid int"),
        (
            "rolling-stdev --input-file {snapshots} --start-date soon",
            "cannot read 'soon'",
        ),
    ],
)
def test_failure_prints_error_and_returns_exit_code_one(
    spark, empty_folder, tmp_path, capsys, command, message
):
    paths = {
        "output": tmp_path / "out",
        "snapshots": f"{empty_folder}/price_snapshots.parquet",
    }
    assert (
        cli.main(f"{command} --output-file {{output}}".format(**paths).split(), spark)
        == 1
    )
    assert message in capsys.readouterr().err
    assert not paths["output"].exists()


def test_keyboard_interrupt_prints_error_and_returns_exit_code_one(capsys):
    with mock.patch.object(cli, "start_session", side_effect=KeyboardInterrupt):
        assert cli.main(["adjust-prices"]) == 1
    assert "interrupted" in capsys.readouterr().err


@pytest.mark.parametrize(
    "commands",
    [
        [
            "adjust-days --through 2021-11-21 --days-per-run 9",
            "adjust-days --rerun 2021-11-21",
        ],
        ["backfill --through 2021-11-12"],
        ["audit-ticks"],
        ["validate-snapshots"],
        ["load-text-ticks --quarantine {root}/quarantine"],
        ["store snapshots", "revise snapshots --delivery monday"],
        ["stream prices --files-per-batch 1"],
        ["query rule_audit"],
    ],
    ids=lambda commands: commands[-1].split()[0],
)
def test_table_commands_write_non_empty_output(
    spark, awkward_folder, tmp_path, commands
):
    path_args = ["--from", awkward_folder, "--to", f"{tmp_path}/table"]
    for command in commands:
        assert (
            cli.main([*command.format(root=tmp_path).split(), *path_args], spark) == 0
        )
    assert not spark.read.parquet(f"{tmp_path}/table").isEmpty()


def test_daily_and_store_jobs_read_nanosecond_timestamps(spark, tmp_path):
    times = pd.to_datetime([at(0), at(24)]).as_unit("ns")
    snapshots = pd.DataFrame(
        {"snap_time": times, "security_id": "s", "bid": 1, "mid": 2, "ask": 3}
    )
    folder = write_tables(tmp_path / "feeds")
    for name, data in {
        "price_ticks": {
            "timestamp": times,
            "security_id": "s",
            "price": 1.0,
            "ccy_pair": "p",
        },
        "price_snapshots": snapshots,
        "snapshot_revisions": snapshots.assign(mid=9, received_at=times),
    }.items():
        pd.DataFrame(data).to_parquet(f"{folder}/{name}.parquet")

    def run_and_collect(command: str, table: str, column: str) -> list[tuple]:
        path = f"{tmp_path}/{table}"
        assert cli.main([*command.split(), "--from", folder, "--to", path], spark) == 0
        return sorted(collect_rows(spark.read.parquet(path).select(column)))

    assert run_and_collect("adjust-days", "prices", "timestamp") == [
        (at(0),),
        (at(24),),
    ]
    assert run_and_collect("backfill", "deviations", "snap_time") == [
        (at(0),),
        (at(24),),
    ]
    assert run_and_collect("store snapshots", "store", "snap_time") == [
        (at(0),),
        (at(24),),
    ]
    assert (
        run_and_collect("revise snapshots --delivery monday", "store", "mid")
        == [(2.0,)] * 2
    )
    assert cli.main(["compact", "store-snapshots", f"{tmp_path}/store"], spark) == 0
    assert (
        collect_rows(spark.read.parquet(f"{tmp_path}/store").select("mid"))
        == [(9.0,)] * 2
    )


def test_list_prints_query_descriptions(capsys):
    assert cli.main(["list"]) == 0
    assert "Find the pairs whose rules are missing" in capsys.readouterr().out
