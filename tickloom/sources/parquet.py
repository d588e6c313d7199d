"""Read external Parquet files whose column order and types may vary, even within a directory."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Container, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    LongType,
    NullType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tickloom.functions.times import Day, from_epoch_micros
from tickloom.sources import storage

_NANOS_AS_LONG = "spark.sql.legacy.parquet.nanosAsLong"
_FOOTER_READ_CONCURRENCY = 32

# Matches a top-level column in a Parquet schema string: physical type, name and annotation.
_PARQUET_COLUMN_PATTERN = re.compile(
    r"^  \w+ (\S+) (.+?)(?: \((.*)\))?(?: = -?\d+)?;$", re.MULTILINE
)

# The Parquet types that Spark reads correctly as each declared type.
_COMPATIBLE_PARQUET_TYPES = {
    "timestamp_ntz": {"TIMESTAMP(MILLIS,false)", "TIMESTAMP(MICROS,false)"},
    "date": {"DATE"},
    "string": {"STRING"},
    "double": {"double"},
    "boolean": {"boolean"},
}
_IN_FOLDER_NAME, _ABSENT = "partition", "absent"


def read_parquet(
    spark: SparkSession, path: str, schema: str, subfolders: Sequence[str] | None = None
) -> DataFrame:
    """Read columns by name and conform them to the order and types of ``schema``, ignoring extras.

    Timestamps may be stored as strings, dates, or timezone-aware or naive timestamps with up to
    nanosecond precision, and the type may differ between files. They are returned timezone-naive
    and truncated to microseconds, with timezone-aware values converted to UTC. Missing columns
    and unparseable timestamp strings raise an error. If ``subfolders`` is given, only files under
    them are opened.
    """
    target_schema = StructType.fromDDL(schema)
    if subfolders is not None and not subfolders:
        return create_empty_dataframe(spark, target_schema)
    input_paths = [f"{path}/{name}" for name in subfolders] if subfolders else [path]
    options = {"basePath": path} if storage.is_folder(spark, path) else {}
    df = spark.read.options(**options).schema(target_schema).parquet(*input_paths)

    files_by_schema = defaultdict(list)
    for file, parquet_types in _read_file_schemas(
        spark, df.inputFiles(), target_schema.names
    ):
        files_by_schema[parquet_types].append(
            re.sub(r"[\\*?[\]{}]", r"\\\g<0>", unquote(file))
        )
    if all(
        all(map(_matches_declared_type, target_schema, parquet_types))
        for parquet_types in files_by_schema
    ):
        return df.selectExpr(*(f"`{name}`" for name in target_schema.names))
    conformed_dfs = (
        _conform_to_schema(_open(spark, files, options), target_schema, parquet_types)
        for parquet_types, files in files_by_schema.items()
    )
    return reduce(DataFrame.union, conformed_dfs)


def read_day_partitions(
    spark: SparkSession,
    path: str,
    schema: str,
    partition_column: str,
    days: Container[int],
) -> DataFrame:
    """Read a date-partitioned table with ``read_parquet``, pruning partitions to ``days``.

    ``partition_column`` is appended as the last column. A table that is not partitioned by it is
    read in full, without that column.
    """
    partition_days = list_day_partitions(spark, path, partition_column)
    if not partition_days:
        return read_parquet(spark, path, schema)
    subfolders = [
        f"{partition_column}={day}" for day in partition_days if int(day) in days
    ]
    return read_parquet(spark, path, f"{schema}, {partition_column} date", subfolders)


def list_day_partitions(
    spark: SparkSession, path: str, partition_column: str
) -> list[Day]:
    """List a table's partition dates in ascending order."""
    partition_pattern = re.compile(
        re.escape(partition_column) + r"=([+-]?\d{4,}-\d\d-\d\d)"
    )
    matches = map(partition_pattern.fullmatch, storage.list_names(spark, path))
    return sorted(Day.parse(match[1]) for match in matches if match)


def create_empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    null_exprs = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    )
    return spark.range(1).selectExpr(*null_exprs).limit(0)


def _read_file_schemas(
    spark: SparkSession, files: Sequence[str], column_names: Sequence[str]
) -> Iterator[tuple[str, tuple[str, ...]]]:
    """Yield each file with the Parquet types of the given columns, read from its footer.

    Spark would infer the schema from a single file and could misread microseconds as nanoseconds.
    """
    path_class, uri_class, reader_class = (
        getattr(spark._jvm, name)
        for name in (
            "org.apache.hadoop.fs.Path",
            "java.net.URI",
            "org.apache.parquet.hadoop.ParquetFileReader",
        )
    )
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()

    def read_column_types(file: str) -> tuple[str, ...]:
        footer = reader_class.readFooter(hadoop_conf, path_class(uri_class(file)))
        columns = _PARQUET_COLUMN_PATTERN.findall(
            footer.getFileMetaData().getSchema().toString()
        )
        types_by_column = {
            name.lower(): annotation or physical_type
            for physical_type, name, annotation in columns
        }
        types_by_column |= dict.fromkeys(
            re.findall(r"/([^/=]+)=", file.lower()), _IN_FOLDER_NAME
        )
        return tuple(
            types_by_column.get(name.lower(), _ABSENT) for name in column_names
        )

    with ThreadPoolExecutor(_FOOTER_READ_CONCURRENCY) as pool:
        yield from zip(files, pool.map(read_column_types, files))


def _matches_declared_type(field: StructField, stored: str) -> bool:
    return stored in {
        _IN_FOLDER_NAME,
        *_COMPATIBLE_PARQUET_TYPES.get(field.dataType.simpleString(), ()),
    }


def _open(
    spark: SparkSession, files: Sequence[str], options: dict[str, str]
) -> DataFrame:
    """Read files that share a schema using inferred types, with nanosecond timestamps as longs."""
    # Only schema inference rejects nanoseconds, so the setting can be restored before execution.
    original_setting = spark.conf.get(_NANOS_AS_LONG)
    spark.conf.set(_NANOS_AS_LONG, "true")
    try:
        return spark.read.options(**options).parquet(*files)
    finally:
        spark.conf.set(_NANOS_AS_LONG, original_setting)


def _conform_to_schema(
    df: DataFrame, target_schema: StructType, parquet_types: Sequence[str]
) -> DataFrame:
    selected_df = df.select(*target_schema.names).toDF(*target_schema.names)
    conversions = {
        field.name: _convert_column(
            field.name, source_field.dataType, field.dataType, "NANOS" in parquet_type
        )
        for field, source_field, parquet_type in zip(
            target_schema, selected_df.schema, parquet_types
        )
        if field.dataType != source_field.dataType
    }
    return selected_df.withColumns(conversions) if conversions else selected_df


def _convert_column(
    name: str, stored: DataType, target_type: DataType, is_nanos: bool
) -> Column:
    value = F.col(name)
    if target_type != TimestampNTZType() or stored in (DateType(), NullType()):
        return value.cast(target_type)
    if stored == TimestampType():
        return from_epoch_micros(F.unix_micros(value))
    if stored == LongType() and is_nanos:
        nanos_per_micro = F.lit(1000)
        return from_epoch_micros(
            F.call_function(
                "div", value - F.pmod(value, nanos_per_micro), nanos_per_micro
            )
        )
    if stored == StringType():
        parse_error = F.raise_error(
            F.concat(F.lit(f"cannot read {name} as a time: "), value)
        )
        return F.when(
            value.isNotNull(), F.coalesce(value.try_cast(target_type), parse_error)
        )
    raise ValueError(
        f"column {name} holds {stored.simpleString()}, which is not a time"
    )
