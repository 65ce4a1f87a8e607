"""Edits of nested columns: elements of arrays and entries of maps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def without_first(values: Column, value: Column) -> Column:
    """An array without the first element that equals ``value``; unchanged if there is none."""
    at = F.array_position(values, value).cast("int")
    return F.when(at > 0, F.concat(F.slice(values, F.lit(1), at - 1), F.slice(values, at + 1, F.size(values)))).otherwise(values)


def without_entry(entries: Column, key: Column) -> Column:
    """A map without ``key``."""
    return F.map_filter(entries, lambda k, _: k != key)


def with_entry(entries: Column, key: Column, value: Column) -> Column:
    """A map in which ``key`` has ``value``, whether it was there before or not."""
    return F.map_concat(without_entry(entries, key), F.create_map(key, value))
