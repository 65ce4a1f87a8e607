"""Quality rules whose limits follow the corpus: quantile sketches per language and source set the thresholds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm.tables import load, small_enough, stored

#: What the adaptive rules look at, each with the least spread that counts as usual variation.
MEASURES = {"word_length": 1.0, "symbol_share": 0.02, "capital_share": 0.05, "loose_marks": 0.02, "repeat_share": 0.05}

#: A document fails when a measure lies further above the median than this many times the middle spread.
REACH = 8

#: Groups of fewer documents take the limits of their language, and languages of fewer those of the corpus.
LEAST_GROUP = 200

SPACE = r"[\x20\x09-\x0D]+"


#: Every three-word window as one number: its hash, with the low bits replaced by its position, so that equal
#: windows stand side by side once sorted. ``_room`` is a power of two above every position.
WINDOWS = """sort_array(transform(sequence(0, size(_words) - 3), i ->
    (xxhash64(_words[i], _words[i + 1], _words[i + 2]) & -_room) | cast(i as bigint)))"""

#: First words of the windows that the text holds twice or more, in order.
REPEATED = """sort_array(transform(filter(_windows, (x, i) ->
    coalesce((x ^ get(_windows, i + 1)) & -_room = 0, false) or coalesce((x ^ get(_windows, i - 1)) & -_room = 0, false)),
    x -> x & (_room - 1)))"""

#: Words that those windows cover together.
COVERED = """coalesce(aggregate(_repeated, struct(0L as n, -3L as last),
    (t, s) -> struct(t.n + least(3L, s - t.last) as n, s as last), t -> t.n), 0L)"""


def letters(text: Column, pattern: str) -> Column:
    """How many characters of ``text`` match a character class."""
    return F.regexp_count(text, F.lit(pattern)).cast("bigint")


def measured(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """``documents`` with a struct ``quality`` of counts and measures of the whole text; null has no words."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    words = documents.withColumn("_words", F.array_remove(F.split(text, SPACE, -1), "")).withColumn(
        "_room", F.expr("shiftleft(1L, cast(ceil(log2(size(_words) + 1)) as int))"))
    windows = words.withColumn("_windows", F.expr(f"if(size(_words) > 3, {WINDOWS}, null)")).withColumn(
        "_repeated", F.expr(REPEATED))
    counts = windows.withColumn("_counts", F.struct(
        F.size("_words").cast("bigint").alias("n_words"),
        F.char_length(F.array_join("_words", "")).cast("bigint").alias("word_chars"),
        letters(text, r"[#*$%&|<>]").alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("bigint").alias("n_dup_lines"),
        F.expr(COVERED).alias("n_repeat_words"),
        letters(text, r"\p{Lu}").alias("n_capitals"),
        letters(text, r"!!|[|]").alias("n_loose_marks"),
    )).drop("_words", "_room", "_windows", "_repeated")
    n = F.col("_counts")
    chars, size = F.greatest(n["word_chars"], F.lit(1)), F.greatest(n["n_words"], F.lit(1))
    return counts.withColumn("quality", F.struct(
        "_counts.*", (n["word_chars"] / size).alias("word_length"), (n["n_symbols"] / chars).alias("symbol_share"),
        (n["n_capitals"] / chars).alias("capital_share"), (n["n_loose_marks"] / size).alias("loose_marks"),
        (n["n_repeat_words"] / size).alias("repeat_share"))).drop("_counts")


def limits(scored: DataFrame) -> DataFrame:
    """The highest usual value of each measure per language and source.

    A sketch per group gives its quartiles. The sketches merge into one per language and one for the
    corpus, which stand in for groups too small to tell.
    """
    groups = scored.groupBy("lang", "source").agg(F.count("*").alias("n"), *(
        F.kll_sketch_agg_double(F.col(f"quality.{m}")).alias(m) for m in MEASURES))
    groups = stored(groups, "quality-sketches")

    def merged(*keys: str) -> DataFrame:
        return groups.groupBy(*keys).agg(F.sum("n").alias("n"), *(F.kll_merge_agg_double(m).alias(m) for m in MEASURES))

    def highest(sketch: Column, spread: float) -> Column:
        low, middle, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.5, 0.75))
        return middle + REACH * F.greatest(high - low, F.lit(spread))

    def wide(df: DataFrame, name: str) -> DataFrame:
        return df.select(*(c for c in ("lang", "source") if c in df.columns), F.when(
            F.col("n") >= LEAST_GROUP, F.struct(*(highest(F.col(m), s).alias(m) for m, s in MEASURES.items()))).alias(name))

    corpus = merged().select(*(F.when(F.col("n") > 0, highest(F.col(m), s)).alias(m) for m, s in MEASURES.items())).first()
    by_corpus = F.struct(*(F.lit(corpus[m]).cast("double").alias(m) for m in MEASURES))
    by_language = wide(merged("lang"), "by_language").withColumnRenamed("lang", "language")
    return wide(groups, "by_source").join(by_language, F.col("lang").eqNullSafe(F.col("language"))).select(
        "lang", "source", F.coalesce("by_source", "by_language", by_corpus).alias("limits"))


def judged(documents: DataFrame, text_column: str = "text", lang_column: str = "lang",
           source_column: str = "source") -> DataFrame:
    """``documents`` with ``quality`` (counts and measures), ``base_failed`` and ``kept``.

    A document fails the base rules with fewer than 50 words or when over half its words stand in
    repeated three-word windows. It also goes when one of MEASURES is far above what is usual in its
    language and source. Null texts have no words and fail. Null languages and sources form groups of
    their own. Existing columns named like the added ones are replaced; repeated rows are judged alike.
    """
    named = documents.withColumns({"_lang": F.col(lang_column), "_source": F.col(source_column)})
    scored = stored(measured(named, text_column), "quality-measures")
    usual = limits(scored.select(F.col("_lang").alias("lang"), F.col("_source").alias("source"), "quality"))
    usual = small_enough(stored(usual, "quality-limits"), width=200).toDF("_l", "_s", "_limits")
    q = F.col("quality")
    failed = (q["n_words"] < 50) | (100 * q["n_repeat_words"] > 50 * q["n_words"])
    outlying = [q[m] > F.col("_limits")[m] for m in MEASURES]
    verdict = scored.join(usual, F.col("_lang").eqNullSafe(F.col("_l")) & F.col("_source").eqNullSafe(F.col("_s")), "left")
    return verdict.withColumn("base_failed", failed).withColumn(
        "kept", ~failed & ~F.coalesce(F.greatest(*outlying), F.lit(False))).drop("_lang", "_source", "_l", "_s", "_limits")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    verdicts = judged(load(spark, sf_dir, "documents").select("doc_id", "text", "lang", "source"))
    return verdicts.select("doc_id", *(f"quality.{c}" for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")), "base_failed", "kept")
