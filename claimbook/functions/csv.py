"""Strict parsing and validation of CSV records.

Spark's CSV reader repairs malformed quotes, rounds `1.005` to fit a money column and accepts `1e3` as a number.
A billing feed must not be repaired silently, so these expressions report a specific error for an invalid record.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, DecimalType, StringType, StructType

# Possessive quantifiers prevent the JVM regex engine from recursing once per character of a long field.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'


def split_record(line: Column) -> Column:
    """Split a line into an array of unquoted fields, or return null if its quoting is malformed."""
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),")
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"),
        F.transform(raw_fields, _unquote),
    )


def record_error(fields: Column, schema: StructType) -> Column:
    """Validate the fields against the schema and return the first error code, or null if they are valid."""
    error = F.when(fields.isNull(), "bad_quoting").when(
        F.size(fields) != len(schema), "wrong_field_count"
    )
    for index, column in enumerate(schema):
        if not isinstance(column.dataType, StringType):
            is_valid = F.get(fields, index).rlike(
                rf"\A(?:{_type_pattern(column.dataType)})?\z"
            )
            error = error.when(~is_valid, f"invalid_{column.name}")
    return error


def cast_fields(fields: Column, schema: StructType) -> list[Column]:
    """Cast a valid record's fields to the schema's named, typed columns. Empty fields become null."""
    return [
        F.nullif(F.get(fields, index), F.lit(""))
        .try_cast(column.dataType)
        .alias(column.name)
        for index, column in enumerate(schema)
    ]


def _unquote(field: Column) -> Column:
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def _type_pattern(data_type: DataType) -> str:
    if isinstance(data_type, BooleanType):
        return "(?i:true|false)"
    if isinstance(data_type, DecimalType):
        fraction = rf"(?:\.\d{{1,{data_type.scale}}})?" if data_type.scale else ""
        return rf"-?\d{{1,{data_type.precision - data_type.scale}}}{fraction}"
    raise TypeError(
        f"CSV feeds hold text, booleans and decimals, not {data_type.simpleString()}"
    )
