"""Delivery-safe JSON values, derived from the schema and computed in the JVM.

Spark's JSON writer drops null fields, cuts timestamps to milliseconds and
writes decimals as exact numbers. Delivery needs every key present, ISO 8601
timestamps with six fraction digits only when the microseconds are non-zero,
decimals as double-precision numbers, and nested arrays and structs
converted recursively. ``json_safe`` rewrites one column by walking its
type; ``row_json`` turns whole rows into JSON object text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    DecimalType,
    MapType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

JSON_OPTIONS = {"ignoreNullFields": "false"}


def iso_timestamp(c: Column) -> Column:
    """'YYYY-MM-DDTHH:MM:SS', plus '.ffffff' only when the microseconds are non-zero."""
    whole = F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss")
    micros = F.date_format(c, "SSSSSS")
    return F.when(c.isNull(), F.lit(None).cast("string")).when(
        micros == "000000", whole
    ).otherwise(F.concat(whole, F.lit("."), micros))


def json_safe(c: Column, data_type: DataType) -> Column:
    """Rewrite one value so that ``to_json`` writes it the delivery way."""
    if isinstance(data_type, DecimalType):
        return c.cast("double")
    if isinstance(data_type, (TimestampType, TimestampNTZType)):
        return iso_timestamp(c)
    if isinstance(data_type, DateType):
        return F.date_format(c, "yyyy-MM-dd")
    if isinstance(data_type, BinaryType):
        return F.base64(c)
    if isinstance(data_type, ArrayType):
        return F.transform(c, lambda x: json_safe(x, data_type.elementType))
    if isinstance(data_type, MapType):
        return F.transform_values(c, lambda _k, v: json_safe(v, data_type.valueType))
    if isinstance(data_type, StructType):
        fields = [json_safe(c[f.name], f.dataType).alias(f.name) for f in data_type.fields]
        return F.when(c.isNull(), F.lit(None)).otherwise(F.struct(*fields))
    if data_type.typeName() in ("daytimeinterval", "yearmonthinterval", "time"):
        return c.cast("string")
    return c


def json_safe_columns(df: DataFrame, columns: Sequence[str] | None = None) -> list[Column]:
    """JSON-safe versions of ``columns`` (default all), keeping their names."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    names = list(columns) if columns is not None else df.columns
    return [json_safe(F.col(f"`{n}`"), fields[n]).alias(n) for n in names]


def row_json(df: DataFrame, columns: Sequence[str] | None = None, names: Sequence[str] | None = None) -> Column:
    """Each row as a JSON object text: every key present, nulls as null, non-ASCII unescaped.

    ``names`` renames the keys (same order as ``columns``).
    """
    safe = json_safe_columns(df, columns)
    if names is not None:
        safe = [c.alias(n) for c, n in zip(safe, names)]
    return F.to_json(F.struct(*safe), JSON_OPTIONS)
