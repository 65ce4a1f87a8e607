"""Spelling variants of words: neighbours one letter apart, found as equal pairs of trie nodes."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.llm.tables import stored
from cairn.llm.words import utf8
from cairn.sources.storage import materialize

#: Runs of Latin letters.
LETTERS = re.compile("[A-Za-zÀ-ÿ]+")

#: Different words that one task counts before it passes the counts on.
COUNTED = 500_000

#: A word as it is, without one letter, and without a letter that repeats the one before it.
WHOLE, SHORTER, REPEATED = 0, 1, 2


def letter_runs(text: bytes | None) -> list[str]:
    """The words of a text, with only A-Z in lower case."""
    return LETTERS.findall(text.lower().decode()) if text else []


def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turns batches of texts into words with partial counts."""
    counts = Counter()

    def counted() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])

    for batch in batches:
        for text in utf8(batch.column(0)):
            counts.update(letter_runs(text))
            if len(counts) >= COUNTED:
                yield counted()
                counts.clear()
    yield counted()


def word_counts(texts: DataFrame, text_column: str = "text") -> DataFrame:
    """Every ``word`` of the texts with ``n``, how often it occurs; null texts have none."""
    return texts.select(text_column).mapInArrow(count_batches, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def shared(a: str, b: str) -> int:
    """Length of the common beginning of two words."""
    for i, (x, y) in enumerate(zip(a, b)):
        if x != y:
            return i
    return min(len(a), len(b))


def node_batches(last: dict[int, str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Turns sorted words into the numbers of their trie nodes, one for each beginning, the empty one included.

    ``last`` names the last word of every partition. A beginning that it shares is numbered by the first
    partition whose last word has it and by its length; any other lies in one partition and is counted there.
    """

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, nodes, following = None, [], 0
        for batch in batches:
            rows = []
            for part, word in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if before is None:
                    earlier = [(p, shared(w, word)) for p, w in sorted(last.items()) if p < part]
                    following = len(last[part]) + 1
                    for p, length in earlier:
                        nodes += [(p << 40) + d for d in range(len(nodes), length + 1)]
                    before = word[:len(nodes) - 1] if nodes else ""
                    nodes = nodes or [part << 40]
                same, edge = shared(before, word), shared(last[part], word)
                del nodes[same + 1:]
                nodes += [(part << 40) + d for d in range(same + 1, edge + 1)]
                new = len(word) + 1 - len(nodes)
                nodes += [(part << 40) + following + i for i in range(new)]
                following, before = following + new, word
                rows.append(nodes.copy())
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(rows, pa.list_(pa.int64()))], ["text", "nodes"])

    return number


def trie_nodes(texts: DataFrame) -> DataFrame:
    """Each different ``text`` with the numbers of its trie nodes, from the root to its end.

    Sorted ranges of texts are numbered side by side; only their last texts, one for each partition, pass
    through the driver.
    """
    parts = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = materialize(texts.repartitionByRange(parts, "text").sortWithinPartitions("text").select(
        F.spark_partition_id().alias("part"), "text"))
    last = {r.part: r.text for r in ranged.groupBy("part").agg(F.max("text").alias("text")).collect()}
    return ranged.mapInArrow(node_batches(last), "text string, nodes array<bigint>")


def neighbours(words: DataFrame) -> DataFrame:
    """Pairs of words (``id``, ``other``) that differ by one inserted, deleted or replaced letter, in both directions.

    ``words`` has the columns ``id``, ``word`` and ``n``, each word once; pairs carry the other's ``n``.
    Every split of a word is a pair of integers: the trie node of what stands before and the node, in the
    trie of reversed words, of what follows. Leaving out the letter between them gives further pairs. Words
    with equal pairs are neighbours, without further tests. A pair fits one whole word and one more for
    each letter of the alphabet, which bounds every group.
    """
    prefixes = trie_nodes(words.select(F.col("word").alias("text"))).toDF("word", "before")
    suffixes = trie_nodes(words.select(F.reverse("word").alias("text"))).select(F.reverse("text").alias("word"), F.reverse("nodes").alias("after"))
    whole = F.transform(F.col("before"), lambda node, i: F.struct(
        node.alias("before"), F.get("after", i).alias("after"), F.lit(WHOLE).alias("kind")))
    shorter = F.transform(F.slice("before", 1, F.char_length("word")), lambda node, i: F.struct(
        node.alias("before"), F.get("after", i + 1).alias("after"),
        F.when((i > 0) & (F.substring("word", i + 1, F.lit(1)) == F.substring("word", i, F.lit(1))), REPEATED).otherwise(SHORTER).alias("kind")))
    splits = words.join(prefixes, "word").join(suffixes, "word").select("id", "n", F.inline(F.concat(whole, shorter)))
    others = splits.select(F.col("id").alias("other"), F.col("n").alias("other_n"), "before", "after", F.col("kind").alias("other_kind"))
    return splits.join(others, ["before", "after"]).where(
        "id <> other and not (least(kind, other_kind) = 0 and greatest(kind, other_kind) = 2)").select("id", "other", "other_n")


def followed(forms: DataFrame) -> DataFrame:
    """Where the links (``id``, ``form``) lead at last: ``id`` and ``root``. Links must not form a circle."""
    ways = stored(forms.select("id", F.col("form").alias("root")), "forms")
    while True:
        further = ways.select(F.col("id").alias("root"), F.col("root").alias("next"))
        joined = stored(ways.join(further, "root", "left"), "forms")
        ways = joined.select("id", F.coalesce("next", "root").alias("root"))
        if joined.where("next is not null").isEmpty():
            return ways


def spelling_variants(texts: DataFrame, text_column: str = "text", shortest: int = 5, rarest: int = 3, ratio: int = 2) -> DataFrame:
    """Words of the texts, each with the commoner word that it is probably a variant of.

    Words are runs of Latin letters, with A-Z in lower case, of at least ``shortest`` letters and ``rarest``
    occurrences in all. Two are near if one inserted, deleted or replaced letter turns one into the other. Returns
    one row per word: ``word``, ``form`` (its most frequent near word, the first in code-point order among
    equals, if at least ``ratio`` times as frequent, else null), ``root`` (where the forms lead at last; the
    word itself if it has none), ``n``, ``n_near`` (how many near words it has) and ``form_n``.

    Null and empty texts add nothing, repeated texts count each time, long texts and words count whole, and
    columns other than the text are ignored. Without words the result is empty. ``ratio`` must be over 1.
    """
    words = word_counts(texts, text_column).where((F.char_length("word") >= shortest) & (F.col("n") >= rarest))
    parts = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    words = stored(words.repartitionByRange(parts, "word").sortWithinPartitions("word").withColumn(
        "id", F.monotonically_increasing_id()), "words")
    near = neighbours(words).groupBy("id").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("less"), "other")).alias("most"))
    near = stored(words.join(near, "id", "left").select(
        "id", "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(-F.col("most.less") >= ratio * F.col("n"), F.col("most.other")).alias("form")), "near-words")
    roots = followed(near.where("form is not null"))
    named = words.select(F.col("id").alias("form"), F.col("word").alias("form_word"), F.col("n").alias("form_n"))
    last = words.select(F.col("id").alias("root"), F.col("word").alias("root_word"))
    return near.join(roots, "id", "left").join(named, "form", "left").join(last, "root", "left").select(
        "word", F.col("form_word").alias("form"), F.coalesce("root_word", "word").alias("root"), "n", "n_near", "form_n")
