"""Typed key-value items: every attribute tagged ``N`` (number, as text) or ``S`` (text)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, TimestampType

ITEM_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _text(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType
    if isinstance(dtype, TimestampType):
        return F.date_format(F.col(name), ITEM_TIME_FORMAT)
    return F.col(name).cast("string")


def typed_attribute(df: DataFrame, name: str, null_as_zero: bool = False) -> Column:
    """``{"N": text}`` for numeric columns, ``{"S": text}`` otherwise.

    With ``null_as_zero`` a NULL of any type becomes the number ``0``; without it a
    NULL attribute is left out of the item.
    """
    numeric = isinstance(df.schema[name].dataType, NumericType)
    tag = F.lit("N" if numeric else "S")
    value = F.create_map(tag, _text(df, name))
    if null_as_zero:
        return F.when(F.col(name).isNull(), F.create_map(F.lit("N"), F.lit("0"))).otherwise(value)
    return F.when(F.col(name).isNotNull(), value)


def typed_item(df: DataFrame, names: Sequence[str], null_as_zero: bool = False, extra: dict | None = None) -> Column:
    """JSON text of an item holding ``names`` (in order) plus ``extra`` name -> Column pairs."""
    fields = [typed_attribute(df, n, null_as_zero).alias(n) for n in names]
    for n, col in (extra or {}).items():
        fields.append(col.alias(n))
    return F.to_json(F.struct(*fields))


def string_attribute(col: Column) -> Column:
    return F.create_map(F.lit("S"), col)


def number_attribute(col: Column) -> Column:
    return F.create_map(F.lit("N"), col.cast("string"))
