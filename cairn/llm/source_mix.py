"""A training sample whose tokens follow target shares of source, language and topic at once."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm.tables import load, small_enough, stored

MARGINS = ("source", "lang", "topic")

#: Forms of text that count as topics, each with a pattern that marks it; the first that fits holds.
TOPICS = (("licensed", r"(?i)licen[cs]e"), ("contact", r"@\w[\w-]*\."), ("listing", r" \| "))

#: Share of all tokens to sample.
SAMPLE = 0.5

#: Exponent that flattens the shares found in the corpus into default targets: 1 keeps them, 0 makes them equal.
FLATTEN = 0.7

#: Weights count as settled once a cycle moves no more than this share of all tokens wanted.
SETTLED = 0.001


def topic(text: Column) -> Column:
    """The topic of a text by TOPICS; ``prose`` for all others."""
    return F.coalesce(*(F.when(text.rlike(pattern), name) for name, pattern in TOPICS), F.lit("prose"))


def described(documents: DataFrame, text_column: str) -> DataFrame:
    """``documents`` with a struct ``_cell`` of labels and the number of tokens."""
    text = F.col(text_column)
    labels = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in MARGINS[:2]]
    return documents.withColumn("_cell", F.struct(*labels, topic(text).alias("topic"))).withColumn(
        "n_tokens", F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint"))


def default_targets(cells: DataFrame, margin: str) -> DataFrame:
    """Flattened shares of tokens: one row per label with its ``target``, adding up to 1."""
    shares = cells.groupBy(margin).agg(F.pow(F.sum("tokens").cast("double"), F.lit(FLATTEN)).alias("target"))
    whole = shares.agg(F.sum("target")).first()[0]
    return shares.withColumn("target", F.col("target") / F.lit(whole))


def raked(cells: DataFrame, targets: dict[str, DataFrame], tokens: float) -> DataFrame:
    """``cells`` with the ``weight`` in tokens that each gives to the sample.

    Weights are scaled to the targets of one margin after the other, again and again, until they
    settle: until a round moves no more than SETTLED of all the tokens wanted. No cell gives more tokens than
    it has; the others then make up for it as far as they can. Where targets contradict each other, as when a
    source has one language only, the last margin's count most.
    """
    weights = cells.withColumn("weight", F.col("tokens").cast("double"))
    while True:
        scaled = weights.withColumn("before", F.col("weight"))
        for margin, target in targets.items():
            sums = scaled.groupBy(margin).agg(F.sum("weight").alias("whole"))
            scaled = scaled.join(sums.join(target, margin), margin).withColumn("weight", F.least(
                F.col("tokens").cast("double"), F.when(F.col("whole") > 0, F.col("weight") * F.col("target") * tokens / F.col("whole")).otherwise(0.0))).drop("whole", "target")
        scaled = stored(scaled, "mixture-weights")
        moved = scaled.agg(F.sum(F.abs(F.col("weight") - F.col("before")))).first()[0]
        weights = scaled.drop("before")
        if (moved or 0) <= SETTLED * tokens:
            return weights


def mixed(documents: DataFrame, targets: dict[str, dict[str, float]] | None = None, share: float = SAMPLE,
          id_column: str = "doc_id", text_column: str = "text", seed: int = 7) -> DataFrame:
    """A sample of ``documents`` whose expected token shares meet the targets.

    ``targets`` gives shares per label for any of MARGINS; labels left out get none. A margin without
    targets gets the corpus's own shares, flattened. Adds ``topic``, ``n_tokens`` and ``probability``,
    with which the document was drawn; existing columns of these names are replaced.

    Null languages and sources count as empty labels. Documents without tokens are never drawn. The
    draw depends on id, text and ``seed`` alone, so repeated rows are drawn together.
    """
    documents = described(documents.drop("topic", "n_tokens", "probability"), text_column)
    cells = documents.where("n_tokens > 0").groupBy("_cell").agg(F.sum("n_tokens").alias("tokens"))
    cells = stored(cells.select("_cell.*", "tokens"), "mixture-cells")
    whole = cells.agg(F.sum("tokens")).first()[0] or 0
    goals = {}
    for margin in MARGINS:
        if targets and margin in targets:
            given = targets[margin]
            rows = [(label, float(goal) / sum(given.values())) for label, goal in given.items()]
            goals[margin] = documents.sparkSession.createDataFrame(rows, f"{margin} string, target double")
        else:
            goals[margin] = stored(default_targets(cells, margin), "mixture-targets")
    weights = raked(cells, goals, share * whole)
    odds = weights.select(*(F.col(m).alias(f"_{m}") for m in MARGINS), (F.col("weight") / F.col("tokens")).alias("probability"))
    same = reduce(Column.__and__, (F.col(f"_cell.{m}") == F.col(f"_{m}") for m in MARGINS))
    draw = F.xxhash64(F.lit(seed), id_column, text_column).bitwiseAND((1 << 53) - 1) / float(1 << 53)
    return documents.join(small_enough(odds, width=120), same).where(
        (F.col("n_tokens") > 0) & (draw < F.col("probability"))).withColumn("topic", F.col("_cell.topic")).drop(
        "_cell", *(f"_{m}" for m in MARGINS))


def document_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents drawn for training, with the probability of each."""
    documents = load(spark, sf_dir, "documents").select("doc_id", "text", "lang", "source")
    return mixed(documents).select("doc_id", "source", "lang", "topic", "n_tokens", "probability")
