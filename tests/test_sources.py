"""Tests for readers, writers and work directories. All unusual or malformed text is synthetic."""

from __future__ import annotations

from datetime import datetime
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from tests.support import (
    INF,
    NAN,
    assert_same_rows,
    at,
    create_df,
    collect_rows,
    settings,
)
from tickloom.functions.times import Day
from tickloom.plans.adjustment import read_rules
from tickloom.session import CHECKPOINT_DIR_KEY
from tickloom.sources.delimited import read_csv, read_report, write_csv
from tickloom.sources.parquet import read_parquet
from tickloom.sources.rule_files import parse_rule_files
from tickloom.sources.storage import generate_work_path
from tickloom.sources.tables import (
    RULES_SCHEMA,
    SCHEMAS,
    TICKS_SCHEMA,
    read_feed_days,
    read_table,
    get_table_path,
)

TIMESTAMP_SCHEMA = "time timestamp_ntz, price double"
TIMES = [
    datetime(2021, 3, 14, 2, 30, 0, 123456),
    datetime(1969, 12, 31, 23, 59, 59, 999999),
    None,
]
NANOS = [1615689000123456789, -1, None]


@pytest.mark.parametrize(
    "stored",
    [
        pa.array(TIMES, pa.timestamp("us")),
        pa.array(TIMES, pa.timestamp("us", "UTC")),
        pa.array(NANOS, pa.timestamp("ns")),
        pa.array(["2021-3-14T02:30:00.123456789", "1969-12-31 23:59:59.999999", None]),
    ],
    ids=["microseconds", "zoned", "nanoseconds", "text"],
)
def test_reads_parquet_timestamps_as_ntz(spark, tmp_path, stored):
    path = str(tmp_path / "prices.parq")
    pq.write_table(
        pa.table({"price": [1, 2, 3], "extra": ["x"] * 3, "time": stored}), path
    )
    df = read_parquet(spark, path, TIMESTAMP_SCHEMA)
    assert df.dtypes == [("time", "timestamp_ntz"), ("price", "double")]
    assert collect_rows(df) == list(zip(TIMES, [1.0, 2.0, 3.0]))
    assert spark.conf.get("spark.sql.legacy.parquet.nanosAsLong") == "false"


@pytest.mark.parametrize("names", ["abc", "cba"])
def test_reads_parquet_files_with_mixed_timestamp_units(spark, tmp_path, names):
    partition_dir = (
        tmp_path / "odd name, 100%" / "price_ticks.parquet" / f"tick_date={at().date()}"
    )
    partition_dir.mkdir(parents=True)
    for name, unit in zip(names, ("ns", "us", "ms")):
        timestamps = pa.array([at()], pa.timestamp(unit))
        columns = {
            "ccy_pair": ["p"],
            "price": [1.0],
            "security_id": [unit],
            "timestamp": timestamps,
        }
        pq.write_table(pa.table(columns), partition_dir / f"{name}[1].parquet")
    expected = [(at(), unit, 1.0, "p") for unit in ("ns", "us", "ms")]
    input_dir = str(partition_dir.parents[1])
    assert_same_rows(read_table(spark, input_dir, "price_ticks"), expected)
    assert_same_rows(
        read_feed_days(spark, input_dir, "price_ticks", [Day.of(at())]), expected
    )


@pytest.mark.parametrize(
    ("columns", "message"),
    [
        ({"time": ["soon"], "price": [1.0]}, "cannot read time as a time: soon"),
        ({"time": [1615689000], "price": [1.0]}, "not a time"),
        ({"time": TIMES}, "price"),
    ],
)
def test_invalid_parquet_input_raises(spark, tmp_path, columns, message):
    pq.write_table(pa.table(columns), tmp_path / "prices.parquet")
    with pytest.raises(Exception, match=message):
        read_parquet(spark, str(tmp_path), TIMESTAMP_SCHEMA).collect()


@pytest.mark.parametrize(
    "text",
    [
        "ccy_pair,convert_price,conversion_factor\nAVOBEX,True,10\nAVOCIR,False,\n,,2.5\n",
        "\ufeffconversion_factor,note,convert_price,ccy_pair\r\n"
        '10.0,"a, ""b""",TRUE,AVOBEX\r\n\r\n"",,false,"AVOCIR"\r\n2.5,,,',
    ],
)
def test_rules_are_read_by_header_name(spark, tmp_path, text):
    (tmp_path / "rules.csv").write_bytes(text.encode())
    rules_df = read_csv(spark, str(tmp_path / "rules.csv"), RULES_SCHEMA)
    assert collect_rows(rules_df) == [
        ("AVOBEX", True, 10.0),
        ("AVOCIR", False, None),
        (None, None, 2.5),
    ]


@pytest.mark.parametrize("separator", ",;\t|")
def test_read_rules_uses_only_the_configured_separator(spark, tmp_path, separator):
    text = 'conversion_factor,convert_price,ccy_pair\n1e-4,True,"a,""\nb"\n,,\n'
    (tmp_path / "rules.csv").write_text(text.replace(",", separator))
    rules_df = read_rules(spark, str(tmp_path), separator)
    assert collect_rows(rules_df) == [
        (f'a{separator}"\nb', True, 1e-4),
        (None, None, None),
    ]
    with pytest.raises(AnalysisException, match="ccy_pair"):
        read_rules(spark, str(tmp_path), ":")


def test_large_csv_file_is_split_across_partitions(spark, tmp_path):
    (tmp_path / "prices.csv").write_text(
        "price,time\n" + "1.5,2021-11-21 12:00:00\n" * 10_000
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "64k"}):
        prices_df = read_csv(spark, str(tmp_path), TIMESTAMP_SCHEMA).selectExpr(
            "*", "spark_partition_id()"
        )
        rows = collect_rows(prices_df)
    assert [row[:2] for row in rows] == [(at(), 1.5)] * 10_000 and rows[-1][2] > 1


def test_invalid_rules_csv_raises(spark, tmp_path):
    (tmp_path / "header.csv").write_text(
        "ccy_pair,convert_price,factor\nAVOBEX,True,10\n"
    )
    (tmp_path / "factor.csv").write_text(
        "ccy_pair,convert_price,conversion_factor\nA,True,1O0\n"
    )
    with pytest.raises(AnalysisException, match="conversion_factor"):
        read_csv(spark, str(tmp_path / "header.csv"), RULES_SCHEMA)
    with pytest.raises(Exception, match="cannot read conversion_factor as double: 1O0"):
        read_csv(spark, str(tmp_path / "factor.csv"), RULES_SCHEMA).collect()


def test_csv_report_round_trips_exactly(spark, tmp_path):
    texts = [
        None,
        "",
        " a ",
        '"',
        '""',
        "a;b",
        "\\",
        '\\"',
        "#",
        "a\nb",
        "a\r\nb",
        "\r",
        "\t",
        "é",
    ]
    prices = [None, NAN, INF, -INF, 1e-4, 0.1 + 0.2, 1e300]
    rows = [(TIMES[n % 3], text, prices[n % 7], text) for n, text in enumerate(texts)]
    rows.append((None,) * 4)
    write_csv(create_df(spark, rows, TICKS_SCHEMA), str(tmp_path))
    assert_same_rows(read_report(spark, str(tmp_path), TICKS_SCHEMA), rows, tolerance=0)


def test_csv_report_is_plain_text_and_overwrites_previous_report(spark, tmp_path):
    report_path = tmp_path / "report.csv"
    report_path.write_text("timestamp;security_id;price;ccy_pair\n;old;;\n")
    for rows in ([], [(None, "a", 1.5, "b")], [(TIMES[0], "", 2.5, None)]):
        write_csv(create_df(spark, rows, TICKS_SCHEMA).coalesce(1), str(report_path))
    (part_file,) = report_path.glob("part-*")
    assert part_file.read_text().splitlines() == [
        "timestamp;security_id;price;ccy_pair",
        '2021-03-14 02:30:00.123456;"";2.5;',
    ]


@pytest.mark.parametrize("name", ["notes.txt", "part-00000.csv"])
def test_csv_report_does_not_overwrite_unrelated_files(spark, tmp_path, name):
    (tmp_path / name).write_text("something;else\n")
    for target in (tmp_path, tmp_path / name):
        with pytest.raises(ValueError, match="not replacing"):
            write_csv(create_df(spark, [], TICKS_SCHEMA), str(target))
    assert (tmp_path / name).read_text() == "something;else\n"


def test_parse_rule_files_flags_invalid_lines(spark):
    content = (
        '\ufeffnote,conversion_factor,ccy_pair,convert_price\r\n"a, ""b""",-2.5," A""B",tRuE\r\n'
        "\r\n,1e3,B,true\r\nshort,5\r\n,,C,,surplus\r\n,1,D,yes"
    )
    files = [("a", at(), content), ("b", at(), "ccy_pair,factor\nE,1"), ("c", at(), "")]
    parsed_df = parse_rule_files(create_df(spark, files, SCHEMAS["rule_files"])).drop(
        "published_at"
    )
    expected = [
        ("a", 2, ' A"B', True, -2.5, True),
        ("a", 4, "B", True, None, False),
        ("a", 5, None, None, 5.0, False),
        ("a", 6, "C", None, None, True),
        ("a", 7, "D", None, 1.0, False),
        ("b", 2, "E", None, None, False),
    ]
    assert_same_rows(parsed_df, expected)


def test_read_feed_days_prunes_date_partitions(spark, tmp_path):
    input_dir = str(tmp_path)
    ticks_df = create_df(
        spark, [(at(24 * day), "s", 1.0, "p") for day in range(3)], TICKS_SCHEMA
    )
    dated_df = ticks_df.selectExpr("*", "date(timestamp) AS tick_date")
    dated_df.write.parquet(
        get_table_path(input_dir, "price_ticks"), partitionBy="tick_date"
    )
    assert read_table(spark, input_dir, "price_ticks").columns == ticks_df.columns
    for file in tmp_path.glob(f"*/tick_date={at(24).date()}/*.parquet"):
        file.write_text("unreadable, so that opening it would fail")
    single_day_df = read_feed_days(spark, input_dir, "price_ticks", [Day.of(at())])
    assert collect_rows(single_day_df) == [(at(), "s", 1.0, "p")]


def make_fake_session(master: str, conf: dict):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_work_path_uses_checkpoint_dir_and_requires_it_on_a_cluster():
    configured_session = make_fake_session(
        "yarn", {CHECKPOINT_DIR_KEY: "hdfs:///shared/"}
    )
    assert generate_work_path(configured_session, "job").startswith(
        "hdfs:///shared/tickloom/job-"
    )
    with pytest.raises(ValueError, match=CHECKPOINT_DIR_KEY):
        generate_work_path(make_fake_session("yarn", {}), "job")
