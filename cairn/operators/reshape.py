"""Reshaping: wide to long and back, splitting and uniting text columns, indicator columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.operators.linear import string_levels


def pivot_longer(df: DataFrame, ids: Sequence[str], values: Sequence[str], names_to: str = "name",
                 values_to: str = "value") -> DataFrame:
    """Wide to long, keeping nulls (one row per id row and value column)."""
    return df.unpivot(list(ids), list(values), names_to, values_to)


def pivot_wider(df: DataFrame, ids: Sequence[str], names_from: str, values_from: str,
                names: Sequence[str] | None = None) -> DataFrame:
    """Long to wide; give ``names`` to skip the distinct-values pass and fix the output columns."""
    g = df.groupBy(*ids)
    g = g.pivot(names_from, list(names)) if names is not None else g.pivot(names_from)
    return g.agg(F.first(values_from, ignorenulls=True))


def separate(col: Column, sep: str, into: Sequence[str]) -> list[Column]:
    """Split text on a regex into named pieces; missing pieces are null and extras are dropped."""
    parts = F.split(col, sep)
    return [F.get(parts, i).alias(name) for i, name in enumerate(into)]


def unite(cols: Sequence[str], sep: str = "_") -> Column:
    """Join text columns with a separator, skipping nulls."""
    return F.concat_ws(sep, *[F.col(c).cast("string") for c in cols])


def dummy_columns(df: DataFrame, col: str, keep: Sequence[str] = (), levels: Sequence[str] | None = None,
                  lower_names: bool = False) -> DataFrame:
    """One 0/1 column per level except the first (code-point order); null where the value is null."""
    lv = list(levels) if levels is not None else string_levels(df, col)
    outs = []
    for level in lv[1:]:
        name = f"{col}_{level.lower() if lower_names else level}"
        outs.append(F.when(F.col(col).isNull(), F.lit(None)).otherwise((F.col(col) == level).cast("int")).alias(name))
    return df.select(*[F.col(c) for c in keep], *outs)
