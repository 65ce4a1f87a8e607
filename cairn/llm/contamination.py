"""Benchmark passages inside documents, found by winnowed fingerprints and confirmed window by window."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm.tables import load, stored
from cairn.llm.words import WordHashes, sequence_hashes, utf8, word_blocks, words_left

#: Words of a passage that count as a leak, and words of the grams that fingerprints are chosen from.
WINDOW, GRAM = 10, 5

#: Bits of the filter that holds the benchmark's fingerprints; it has 8 MB whatever the benchmark's size.
FILTER_BITS = 26

#: Keeps ASCII letters (in lower case), ASCII digits and everything beyond ASCII.
SEPARATED = bytes(ord(chr(c).lower()) if c < 128 and chr(c).isalnum() else c if c > 127 else 32 for c in range(256))


def letter_words(text: bytes) -> list[bytes]:
    """Words of letters and digits, with A-Z in lower case; all other ASCII characters part them."""
    return text.translate(SEPARATED).split()


def fingerprints(hashes: np.ndarray, left: np.ndarray, length: int) -> np.ndarray:
    """The fingerprint of the ``length``-word window from each position on: its smallest gram hash.

    Equal windows have equal fingerprints wherever they lie, so none is missed.
    """
    gram = min(length, GRAM)
    grams = np.concatenate([sequence_hashes(hashes, left, gram), np.zeros(length, np.uint64)])
    lowest = grams[:len(hashes)].copy()
    for j in range(1, length - gram + 1):
        np.minimum(lowest, grams[j:j + len(hashes)], out=lowest)
    return lowest


def window_batches(lengths: list[int] | None, seen: Callable[[], np.ndarray | None]) -> Callable[
        [Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Turns batches of id and text into id, number of words, and the windows of each text.

    Each window has its first word, its length, its hash and its fingerprint. With ``lengths``, windows
    have these lengths and only those stay whose fingerprint passes the filter ``seen``. Without, they
    have WINDOW words, or all words of a text that is shorter.
    """

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, bits = WordHashes(), seen()
        for batch in batches:
            for first, counts, hashes in word_blocks(utf8(batch.column(1)), letter_words, known):
                left, starts = words_left(counts), np.cumsum(counts) - counts
                text = np.repeat(np.arange(len(counts)), counts)
                found = []
                for length in lengths or range(1, WINDOW + 1):
                    whole = left >= length
                    if not lengths and length < WINDOW:
                        whole = np.repeat(counts == length, counts) & (left == length)
                    if not whole.any():
                        continue
                    marks = fingerprints(hashes, left, length)
                    if bits is not None:
                        slots = marks >> np.uint64(64 - FILTER_BITS)
                        whole &= (bits[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8)) & 1 == 1
                    at = np.flatnonzero(whole)
                    if len(at):
                        windows = sequence_hashes(hashes, left, length)[at]
                        found.append((text[at], at - starts[text[at]], np.full(len(at), length), windows, marks[at]))
                columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 5
                order = np.argsort(columns[0], kind="stable")
                ends = np.concatenate([[0], np.cumsum(np.bincount(columns[0], minlength=len(counts)))])
                lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(c[order].astype(np.uint64).view(np.int64)))
                         for c in columns[1:]]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(counts)), pa.array(counts, pa.int64()), *lists],
                    ["id", "n_words", "start", "length", "window", "mark"])

    return split


def split_windows(texts: DataFrame, lengths: list[int] | None, seen: Callable[[], np.ndarray | None]) -> DataFrame:
    kind = texts.schema["id"].dataType.simpleString()
    lists = ", ".join(f"{c} array<bigint>" for c in ("start", "length", "window", "mark"))
    return texts.select("id", "text").mapInArrow(window_batches(lengths, seen), f"id {kind}, n_words bigint, {lists}")


def fingerprint_filter(items: DataFrame) -> np.ndarray:
    """A bit for each fingerprint's leading bits: at most 2**FILTER_BITS, set by sums in Spark."""
    slot = F.shiftrightunsigned("mark", 64 - FILTER_BITS)
    octets = items.groupBy(F.shiftright(slot, 3).alias("octet")).agg(
        F.bit_or(F.expr(f"shiftleft(1, cast(shiftrightunsigned(mark, {64 - FILTER_BITS}) & 7 as int))")).alias("bits")).toArrow()
    bits = np.zeros(2 ** (FILTER_BITS - 3), np.uint8)
    bits[octets["octet"].to_numpy()] = octets["bits"].to_numpy()
    return bits


def benchmark_hits(documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """Every document with what it shares with benchmark items.

    A benchmark item occurs where ten of its consecutive words stand in a document; an item of fewer
    words must occur whole. Returns one row per document row: the id, ``n_words``, ``n_hit`` (words
    inside occurrences), ``items`` (ids found, as sorted strings) and ``contaminated``.

    Null texts have no words and share nothing; items without an id or words are ignored; repeated
    rows are judged one by one. Other columns are ignored.

    Documents are filtered by the benchmark's fingerprints inside the scan. Only windows that pass are
    shuffled and joined with the benchmark's windows.
    """
    items = benchmark.select(F.col(item_column).cast("string").alias("id"), F.col(item_text_column).alias("text"))
    items = split_windows(items.where("id is not null"), None, lambda: None)
    items = stored(items.select("id", F.inline(F.arrays_zip("length", "window", "mark"))).distinct(), "benchmark-windows")
    lengths = sorted(r.length for r in items.select("length").distinct().collect())
    bits = documents.sparkSession.sparkContext.broadcast(fingerprint_filter(items))

    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    split = split_windows(texts, lengths or [WINDOW], lambda: bits.value)
    split = stored(split.drop("mark").withColumn("row", F.monotonically_increasing_id()), "document-windows")
    candidates = split.select("row", F.inline(F.arrays_zip("start", "length", "window")))
    hits = candidates.join(items.select(F.col("id").alias("item"), "length", "window"), ["length", "window"]).groupBy("row").agg(
        F.collect_set("item").alias("items"), F.collect_set(F.struct("start", (F.col("start") + F.col("length")).alias("end"))).alias("spans"))
    covered = F.expr("""aggregate(array_sort(spans), struct(0L as n, 0L as upto),
        (t, s) -> struct(t.n + greatest(0L, s.end - greatest(t.upto, s.start)) as n, greatest(t.upto, s.end) as upto), t -> t.n)""")
    hits = hits.select("row", F.array_sort("items").alias("items"), covered.alias("n_hit"))
    return split.select("row", "id", "n_words").join(hits, "row", "left").select(
        F.col("id").alias(id_column), "n_words", F.coalesce("n_hit", F.lit(0).cast("bigint")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"), F.col("n_hit").isNotNull().alias("contaminated"))


def document_benchmark_hits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What each document shares with the benchmark, with the found item ids as a count and a digest."""
    hits = benchmark_hits(load(spark, sf_dir, "documents"), load(spark, sf_dir, "benchmark"))
    return hits.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                       F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
