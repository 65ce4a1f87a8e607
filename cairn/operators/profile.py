"""Table shape and per-column profiles, each in one scan of the table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cairn.operators.quantiles import exact_quantiles

NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.DecimalType, T.DoubleType, T.FloatType)


def describe_table(df: DataFrame) -> DataFrame:
    """One row per column: ordinal, name, SQL type, with the table's row and column counts."""
    n = df.agg(F.count(F.lit(1))).scalar()
    entries = F.array(*[
        F.struct(F.lit(i + 1).alias("ordinal"), F.lit(f.name).alias("column_name"),
                 F.lit(f.dataType.simpleString()).alias("data_type"))
        for i, f in enumerate(df.schema.fields)
    ])
    return df.sparkSession.range(1).select(F.inline(entries)).select(
        "ordinal", "column_name", "data_type", n.alias("n_rows"), F.lit(len(df.columns)).alias("n_columns")
    )


def null_counts(df: DataFrame) -> DataFrame:
    """Null cells per column, plus an '(all)' row with the total (one aggregate, then unpivot)."""
    names = df.columns
    agg = df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(f"c{i}") for i, c in enumerate(names)])
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").alias("n_null")) for i, c in enumerate(names)],
                   F.struct(F.lit("(all)").alias("column_name"),
                            sum((F.col(f"c{i}") for i in range(len(names))), F.lit(0)).cast("long").alias("n_null")))
    return agg.select(F.inline(rows))


def null_counts_by_type(df: DataFrame) -> DataFrame:
    """Null cells summed over text columns and over numeric columns."""
    text = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    num = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.IntegerType, T.LongType, T.DecimalType, T.DoubleType))]

    def total(cols):
        return sum((F.count_if(F.col(f"`{c}`").isNull()) for c in cols), F.lit(0)).cast("long")

    agg = df.agg(total(text).alias("t"), total(num).alias("n"))
    rows = F.array(
        F.struct(F.lit("text").alias("type_class"), F.lit(len(text)).alias("n_columns"), F.col("t").alias("n_null")),
        F.struct(F.lit("numeric").alias("type_class"), F.lit(len(num)).alias("n_columns"), F.col("n").alias("n_null")),
    )
    return agg.select(F.inline(rows))


def profile_table(df: DataFrame) -> DataFrame:
    """Per column: missing count and rate, distinct count, numeric moments and quartiles, text lengths."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        aggs += [F.count_if(c.isNull()).alias(f"m{i}"), F.count_distinct(c).alias(f"d{i}")]
        if isinstance(f.dataType, NUMERIC):
            aggs += [F.avg(c.cast("double")).alias(f"a{i}"), F.stddev_samp(c.cast("double")).alias(f"s{i}")]
        if isinstance(f.dataType, T.StringType):
            aggs += [F.min(F.length(c)).alias(f"l{i}"), F.max(F.length(c)).alias(f"h{i}")]
    wide = df.agg(*aggs)
    numeric = [(i, f.name) for i, f in enumerate(fields) if isinstance(f.dataType, NUMERIC)]
    quart = None
    if numeric:
        long = df.select(F.explode(F.array(*[
            F.struct(F.lit(name).alias("column_name"), F.col(f"`{name}`").cast("double").alias("v")) for _, name in numeric
        ])).alias("e")).select("e.*")
        quart = exact_quantiles(long, "v", [0.0, 0.25, 0.5, 0.75, 1.0], by=["column_name"],
                                names=["p0", "p25", "p50", "p75", "p100"]).drop("n")
    null_d = F.lit(None).cast("double")
    null_i = F.lit(None).cast("int")
    entries = []
    for i, f in enumerate(fields):
        is_num = isinstance(f.dataType, NUMERIC)
        is_txt = isinstance(f.dataType, T.StringType)
        entries.append(F.struct(
            F.lit(f.name).alias("column_name"), F.col(f"m{i}").alias("n_missing"),
            F.try_divide(F.col(f"m{i}"), F.col("_rows")).cast("double").alias("missing_rate"),
            F.col(f"d{i}").alias("n_distinct"),
            (F.col(f"a{i}") if is_num else null_d).alias("mean"), (F.col(f"s{i}") if is_num else null_d).alias("sd"),
            (F.col(f"l{i}").cast("int") if is_txt else null_i).alias("min_length"),
            (F.col(f"h{i}").cast("int") if is_txt else null_i).alias("max_length"),
        ))
    base = wide.select(F.inline(F.array(*entries)))
    if quart is not None:
        base = base.join(quart, "column_name", "left")
    else:
        for q in ["p0", "p25", "p50", "p75", "p100"]:
            base = base.withColumn(q, null_d)
    return base.select("column_name", "n_missing", "missing_rate", "n_distinct", "mean", "sd",
                       "p0", "p25", "p50", "p75", "p100", "min_length", "max_length")
