"""Headed CSV exports that bring every value back as it was."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cairn.operators.relational import natural_join
from cairn.sources.tables import SCHEMAS

#: How exports are written and read. All values are quoted, so that line breaks and white space at either end are kept;
#: a double quote inside a value is doubled and a backslash has no meaning. ``NA`` stands for a missing value.
FORMAT = {
    "header": True, "quote": '"', "escape": '"', "nullValue": "NA", "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as headed CSV files in a new folder. Files can't be split when read, so give ``df`` many partitions if it is large."""
    df.write.options(quoteAll=True, **FORMAT).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A headed CSV export with the types of ``schema``; fails on other headers and on values of another type.

    Texts that are exactly empty or exactly ``NA`` are missing values.
    """
    rows = spark.read.options(multiLine=True, enforceSchema=False, mode="FAILFAST", **FORMAT).schema(schema).csv(path)
    return rows.select(*[F.nullif(F.col(f.name), F.lit("")).alias(f.name) if isinstance(f.dataType, T.StringType) else f.name
                         for f in schema])


def load_posts(spark: SparkSession, posts: str, details: str, columns: list[str], detail_columns: list[str]) -> DataFrame:
    """Posts from two exports, one with ``columns`` and one with ``detail_columns``, joined on the columns they share."""
    schema = SCHEMAS["posts"]
    sides = [read_csv(spark, path, T.StructType([schema[c] for c in names])) for path, names in [(posts, columns), (details, detail_columns)]]
    return natural_join(*sides).select(schema.names)
