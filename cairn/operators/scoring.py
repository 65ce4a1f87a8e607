"""How well predicted probabilities tell two classes apart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.operators.quantiles import prefix_sums


def class_scores(scored: DataFrame, cut: float = 0.5) -> DataFrame:
    """One row of scores for rows with a ``probability`` and a boolean ``label``, none of them null.

    ``n`` rows, ``majority_share`` (share of the larger class), ``accuracy`` (share predicted right, true
    from ``cut`` on) and ``auc``: the share of pairs of one true and one false row in which the true row has
    the higher probability, ties counting half. It is exact and takes no pairs: rows fold into counts per
    distinct probability, and running sums say how many false rows lie below each. Null without such pairs.
    """
    counts = scored.groupBy("probability").agg(F.count_if("label").alias("yes"), F.count_if(~F.col("label")).alias("no"))
    yes, no = F.sum("yes"), F.sum("no")
    right = F.sum(F.when(F.col("probability") >= cut, F.col("yes")).otherwise(F.col("no")))
    won = F.sum(F.col("yes") * (F.col("below") + F.col("no") / 2))
    return prefix_sums(counts, [], "probability", "no", "below").agg(
        F.coalesce(yes + no, F.lit(0)).alias("n"), F.try_divide(F.greatest(yes, no), yes + no).alias("majority_share"),
        F.try_divide(right, yes + no).alias("accuracy"), F.try_divide(won, yes.cast("double") * no).alias("auc"))
