"""Parse published rule files, each stored as a single string with its own header layout."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.sources.tables import RULES_SCHEMA, column_names

_BYTE_ORDER_MARK = "\\A\ufeff"
_LINE_END = r"\r?\n"
_QUOTED = r'"(?:[^"]++|"")*+"'
_FIELD_AND_COMMA = rf"({_QUOTED}|[^,]*+),"
_FACTOR = r"\A-?[0-9]+(\.[0-9]+)?\z"


def _split_fields(line: Column) -> Column:
    """Split a comma-separated line into an array of unquoted fields."""

    def unquote(field: Column) -> Column:
        unquoted = F.replace(
            F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.rlike(rf"\A{_QUOTED}\z"), unquoted).otherwise(field)

    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_FIELD_AND_COMMA)
    )
    return F.transform(raw_fields, unquote)


def parse_rule_files(files: DataFrame) -> DataFrame:
    """Parse each non-empty data line into a typed rule, mapping fields by header name.

    ``is_valid`` is false if the currency pair is missing, the flag or factor cannot be parsed, or
    the header lacks one of the three required columns. Empty and missing fields are null.
    """
    required_columns = column_names(RULES_SCHEMA)
    lines = F.split(F.regexp_replace("content", _BYTE_ORDER_MARK, ""), _LINE_END)
    raw_rules = (
        files.withColumn("lines", lines)
        .withColumn("header", _split_fields(F.get("lines", 0)))
        .select(
            "file_name",
            "published_at",
            "header",
            F.posexplode("lines").alias("index", "line"),
        )
        .filter("index > 0 AND line != ''")
        .withColumn("fields", _split_fields(F.col("line")))
        .withColumns(
            {
                name: F.expr(
                    f"nullif(get(fields, int(array_position(header, '{name}')) - 1), '')"
                )
                for name in required_columns
            }
        )
    )

    flag_text = F.lower("convert_price")
    factor_text = F.col("conversion_factor")
    flag = F.when(flag_text.isin("true", "false"), flag_text == "true")
    factor = F.when(factor_text.rlike(_FACTOR), factor_text.try_cast("double"))
    is_valid = (
        (
            F.size(F.array_intersect("header", F.lit(required_columns)))
            == len(required_columns)
        )
        & F.isnotnull("ccy_pair")
        & (flag.isNull() == flag_text.isNull())
        & (factor.isNull() == factor_text.isNull())
    )
    return raw_rules.select(
        "file_name",
        "published_at",
        (F.col("index") + 1).alias("line_no"),
        "ccy_pair",
        flag.alias("convert_price"),
        factor.alias("conversion_factor"),
        is_valid.alias("is_valid"),
    )
