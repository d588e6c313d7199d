"""Read and write delimited files with headers, such as rule files and reports."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from tickloom.sources import storage

REPORT_SEPARATOR = ";"


def write_csv(
    rows: DataFrame,
    path: str,
    separator: str = REPORT_SEPARATOR,
    *,
    single_part: bool = False,
) -> None:
    """Write a directory of CSV part files, each with a header, overwriting previous output.

    Microsecond precision and whitespace are preserved. Nulls are written as empty fields and empty
    strings as ``""``. Sort order is preserved when the parts are read in filename order.
    ``single_part`` is for consumers that need one file. Use it only for small reports, since a
    single task writes all the data.
    """
    _require_replaceable(rows.sparkSession, path, separator.join(rows.columns))
    if single_part:
        rows = rows.coalesce(1)
    timestamp_columns = [
        field.name for field in rows.schema if field.dataType == TimestampNTZType()
    ]
    rows.withColumns(
        {name: F.col(name).cast("string") for name in timestamp_columns}
    ).write.csv(
        path,
        mode="overwrite",
        sep=separator,
        header=True,
        escape='"',
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def _require_replaceable(spark: SparkSession, path: str, header: str) -> None:
    """Raise if ``path`` holds anything but the same report, so a typo cannot cause data loss."""
    if storage.is_file(spark, path):
        is_same_report = storage.read_first_line(spark, path) == header
    else:
        names = storage.list_names(spark, path)
        part_files = [
            name for name in names if name.startswith("part-") and name.endswith(".csv")
        ]
        is_same_report = set(names) <= {*part_files, "_SUCCESS", "_temporary"} and (
            not part_files
            or storage.read_first_line(spark, f"{path}/{part_files[0]}") == header
        )
    if not is_same_report:
        raise ValueError(
            f"{path} holds something other than earlier output; not replacing it"
        )


def _build_csv_reader(spark: SparkSession, separator: str, multiline: bool):
    # Spark reads both empty fields and nullValue as null. Setting nullValue to a random sentinel
    # lets "" be read as an empty string.
    return spark.read.options(
        sep=separator,
        header=True,
        escape='"',
        multiLine=multiline,
        nullValue=uuid.uuid4().hex,
    )


def read_report(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """Read ``write_csv`` output back losslessly. Each part file is read by a single task."""
    reader = _build_csv_reader(spark, REPORT_SEPARATOR, multiline=True)
    return reader.schema(schema).csv(
        path, mode="FAILFAST", enforceSchema=False, lineSep="\n"
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str,
    separator: str = ",",
    *,
    multiline: bool = False,
) -> DataFrame:
    """Read the columns of ``schema`` by header name, in any order, ignoring extra columns.

    Spark applies an explicit schema by position, which would turn swapped columns into nulls.
    Empty fields are read as null. Missing columns and values that cannot be cast raise an error.
    ``multiline`` allows line breaks in quoted fields but makes files non-splittable.
    """
    raw_df = _build_csv_reader(spark, separator, multiline).csv(
        path, enforceSchema=False
    )
    return raw_df.select(*map(_cast_field, StructType.fromDDL(schema)))


def _cast_field(field: StructField) -> Column:
    raw_value = F.col(field.name)
    if field.dataType == StringType():
        return raw_value
    error_prefix = f"cannot read {field.name} as {field.dataType.simpleString()}: "
    value = F.coalesce(
        raw_value.try_cast(field.dataType),
        F.raise_error(F.concat(F.lit(error_prefix), raw_value)),
    )
    return F.when(F.trim(raw_value) != "", value).alias(field.name)
