"""A language model that mixes predictions of every bit by several contexts, and the scores it gives to texts."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cairn.llm.tables import load, stored
from cairn.llm.words import plain_words, utf8
from cairn.sources.storage import materialize

#: Words and texts that one chunk of the word index holds, unless a single text has more words.
CHUNK_WORDS, CHUNK_TEXTS = 1_000_000, 60_000

#: Bytes before the predicted one that the short contexts see; one more context sees all of the word so far.
ORDERS = (2, 4, 6)

#: Bits of the tables for short contexts.
SHORT_BITS = 18

#: Words that one task learns from or scores, in alphabetical order.
RANGE_WORDS = 100_000

#: Bits that a word shares with itself: more than any two words share.
ALL_BITS = 1 << 62

#: What a context counts as having seen of either bit before it has seen any.
PRIOR = 0.05

#: Weight sets: by how often the whole beginning and the longest short context were seen.
GATES = 48

#: Letters that one step of learning or scoring takes, and the step's size.
STEP_BYTES, RATE = 20_000, 0.02

ODD = np.uint64(0x9E3779B97F4A7C15)


def contexts(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Word number, byte and context hashes of every byte of ``words``, each ended by a space.

    The contexts are the last bytes of the word so far, for each of ORDERS.
    """
    text = np.frombuffer(b" ".join(words) + b" ", np.uint8)
    sizes = np.array([len(w) + 1 for w in words])
    starts = np.cumsum(sizes) - sizes
    number = np.repeat(np.arange(len(words)), sizes)
    place = np.arange(len(text)) - starts[number]
    found, recent = [], np.zeros(len(text), np.uint64)
    for back in range(1, max(ORDERS) + 1):
        earlier = np.zeros(len(text), np.uint64)
        earlier[back:] = text[:-back]
        recent = recent * np.uint64(257) + np.where(place >= back, earlier + np.uint64(1), np.uint64(0))
        if back in ORDERS:
            found.append(recent * ODD)
    return number, text, found


def slots(context: np.ndarray, node: np.ndarray, bits: int) -> np.ndarray:
    """Table places for a context and the bits of the byte already known (after a leading 1)."""
    mixed = (context + node.astype(np.uint64)) * np.uint64(0xD6E8FEB86659FD93)
    return ((mixed ^ (mixed >> np.uint64(32))) * ODD >> np.uint64(64 - bits)).astype(np.int64)


def count_bits(words: list[bytes], counts: np.ndarray, tables: np.ndarray) -> None:
    """Adds ``counts`` of words to the (zeros, ones) tables of the short contexts."""
    number, text, found = contexts(words)
    weight = counts[number]
    for shift in range(7, -1, -1):
        node, bit = (text >> (shift + 1)) | 1 << (7 - shift), text >> shift & 1
        for context, table in zip(found, tables):
            at = slots(context, node, SHORT_BITS)
            for value in (0, 1):
                table[value] += np.bincount(at[bit == value], weight[bit == value], 1 << SHORT_BITS)


def shared_bits(a: bytes, b: bytes) -> int:
    """How many first bits two different words share, each ended by a space."""
    size = min(len(a), len(b)) + 1
    return 8 * size - (int.from_bytes((a + b" ")[:size], "big") ^ int.from_bytes((b + b" ")[:size], "big")).bit_length()


def links_of(words: list[bytes]) -> np.ndarray:
    """Bits that each of the sorted ``words`` shares with the one before it; both ends are open."""
    return np.array([ALL_BITS, *map(shared_bits, words, words[1:]), ALL_BITS], np.int64)


def merged(bits: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``bits`` in order, with the sums of their counts."""
    bits, at = np.unique(bits, return_inverse=True)
    return bits, np.bincount(at, counts, len(bits))


def words_before(links: np.ndarray, counts: np.ndarray, cuts: list[int], bits: np.ndarray, sums: np.ndarray) -> Iterator[
        tuple[np.ndarray, np.ndarray]]:
    """For the word at each of ``cuts``: how often earlier words were learnt, by the bits they share with it.

    ``bits`` and ``sums`` say the same of the words before the first one.
    """
    start = 0
    for end in cuts:
        if end > start:
            shared = np.minimum.accumulate(links[end:start:-1])[::-1]
            bits, sums = merged(np.concatenate([np.minimum(bits, shared[0]), shared]), np.concatenate([sums, counts[start:end]]))
        yield bits, sums
        start = end


def beginnings(words: list[bytes], counts: np.ndarray, links: np.ndarray, before: tuple, after: tuple) -> tuple[np.ndarray, np.ndarray]:
    """How often words that begin like each word up to a bit were learnt, with that bit the same and with the other.

    All words that share a beginning stand next to each other, so their counts are sums over stretches.
    Both results have a row for each bit of a byte, and a column for each byte of the words.
    """
    sizes = 8 * np.array([len(w) + 1 for w in words])
    ends, first = np.cumsum(sizes), len(before[0])
    every = np.concatenate([before[1], counts, after[1][::-1]])
    links = np.concatenate([[-1], before[0], links[1:-1], after[0][::-1]])
    nearest = np.maximum(links, np.append(links[1:], -1))
    seen = np.repeat(counts, sizes)
    at, low = np.arange(len(every)), 0
    for high in np.unique(links[1:]).tolist():
        at = at[nearest[at] >= high]
        starts = np.flatnonzero(links[at] < high)
        sums = np.repeat(np.add.reduceat(every[at], starts), np.diff(starts, append=len(at)))
        own = slice(*np.searchsorted(at, [first, first + len(words)]))
        seen[(ends - sizes)[at[own] - first, None] + np.arange(low, high + 1)] = sums[own, None]
        low = high + 1
    same = np.append(seen[1:], 0)
    same[ends - 1] = counts
    return same.reshape(-1, 8).T.copy(), (seen - same).reshape(-1, 8).T.copy()


def in_steps(words: list[bytes]) -> Iterator[slice]:
    """Slices of ``words`` with about STEP_BYTES letters each."""
    first, size = 0, 0
    for i, word in enumerate(words):
        size += len(word) + 1
        if size >= STEP_BYTES or i == len(words) - 1:
            yield slice(first, i + 1)
            first, size = i + 1, 0


class Mixer:
    """Predicts each bit from all contexts, weighted by how well the contexts are known."""

    def __init__(self, tables: list[np.ndarray], weights: np.ndarray | None = None) -> None:
        self.tables = tables
        self.weights = np.full((GATES, len(tables) + 1), 0.3) if weights is None else weights
        self.seen = np.zeros(GATES)

    def run(self, words: list[bytes], begun: tuple[np.ndarray, np.ndarray], own: np.ndarray | None = None) -> np.ndarray:
        """log10 of the probability of each word, given what is known of its ``beginnings``.

        With ``own``, the counts of the words, it learns as well. One occurrence of the word is then taken
        out of what was seen first, so that the weights suit words that are new.
        """
        number, text, found = contexts(words)
        total = np.zeros(len(text))
        for shift in range(7, -1, -1):
            node, bit = (text >> (shift + 1)) | 1 << (7 - shift), (text >> shift & 1).astype(np.float64)
            same, other = (seen[7 - shift] for seen in begun)
            counts = [table[:, slots(context, node, SHORT_BITS)].astype(np.float64) for context, table in zip(found, self.tables)]
            counts.append(np.where(bit == 1, [other, same], [same, other]))
            inputs, known = np.empty((len(counts), len(text))), None
            for i, (zeros, ones) in enumerate(counts):
                if own is not None:
                    zeros, ones = np.maximum(zeros - (1 - bit), 0), np.maximum(ones - bit, 0)
                inputs[i] = np.log((ones + PRIOR) / (zeros + PRIOR))
                shorter, known = known, zeros + ones
            gate = np.minimum(np.log2(known + 1), 11).astype(np.int64) * 4 + np.minimum(np.log2(shorter + 1) / 3, 3).astype(np.int64)
            odds = np.clip(np.einsum("ij,ji->i", self.weights[gate], inputs), -20, 20)
            total -= np.log1p(np.exp(np.where(bit == 1, -odds, odds)))
            if own is not None:
                share = own[number]
                error = (bit - 1 / (1 + np.exp(-odds))) * share
                size = np.bincount(gate, share, GATES)
                for i, value in enumerate(inputs):
                    self.weights[:, i] += RATE * np.bincount(gate, error * value, GATES) / np.maximum(size, 1)
                self.seen += size
        return np.bincount(number, total, len(words)) / np.log(10)


def index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turns batches of id, held_out and text into an index of words, chunk by chunk.

    Each row is a word of a chunk with the place of the text for every occurrence. The end of texts is
    the empty word; its row also lists the chunk's ids, which are held out, and their lengths in bytes.
    """
    chunks = count(TaskContext.get().partitionId() << 32)

    def index(ids: list, held: list, texts: list[np.ndarray], known: dict[bytes, int]) -> pa.RecordBatch:
        codes, sizes = np.concatenate(texts), list(map(len, texts))
        place = np.repeat(np.arange(len(texts), dtype=np.uint16), sizes)
        order = np.argsort(codes, kind="stable")
        ends = np.concatenate([[0], np.cumsum(np.bincount(codes, minlength=len(known)))])
        places = pa.Array.from_buffers(pa.binary(), len(known), [
            None, pa.py_buffer((2 * ends).astype(np.int32)), pa.py_buffer(place[order])])
        learnt = np.bincount(codes, ~np.array(held, bool)[place], len(known)).astype(np.int64)
        lengths = np.bincount(place, np.array([len(w) + 1 for w in known])[codes]).astype(np.int64)
        rest = [None] * (len(known) - 1)
        return pa.RecordBatch.from_arrays([
            pa.array([next(chunks)] * len(known), pa.int64()), pa.array(list(known), pa.binary()), pa.array(learnt), places,
            pa.array([ids, *rest]), pa.array([held, *rest], pa.list_(pa.bool_())), pa.array([lengths, *rest], pa.list_(pa.int64()))],
            ["chunk", "word", "learnt", "places", "ids", "held", "lengths"])

    ids, held, texts, size = [], [], [], 0
    known: dict[bytes, int] = defaultdict(count(1).__next__, {b"": 0})
    for batch in batches:
        for name, out, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), utf8(batch.column(2))):
            words = [*plain_words(text or b""), b""]
            ids.append(name)
            held.append(out)
            texts.append(np.fromiter(map(known.__getitem__, words), np.int32, len(words)))
            size += len(words)
            if size >= CHUNK_WORDS or len(texts) == CHUNK_TEXTS:
                yield index(ids, held, texts, known)
                ids, held, texts, size = [], [], [], 0
                known = defaultdict(count(1).__next__, {b"": 0})
    if texts:
        yield index(ids, held, texts, known)


def short_context_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of both bits after every short context, summed over a task's words."""
    tables = np.zeros((len(ORDERS), 2, 1 << SHORT_BITS))
    for batch in batches:
        words, counts = batch.column(0).to_pylist(), batch.column(1).to_numpy()
        for part in in_steps(words):
            count_bits(words[part], counts[part], tables)
    for which, table in enumerate(tables):
        at = np.flatnonzero(table.any(axis=0))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(at), which)), pa.array(at), *(pa.array(table[v, at]) for v in (0, 1))],
            ["context", "slot", "zeros", "ones"])


def model_tables(short: pa.Table) -> list[np.ndarray]:
    """The count tables of the short contexts, of a size that doesn't depend on the corpus."""
    tables = [np.zeros((2, 1 << SHORT_BITS), np.float32) for _ in ORDERS]
    context, slot = short["context"].to_numpy(), short["slot"].to_numpy()
    for which, table in enumerate(tables):
        for value, name in enumerate(("zeros", "ones")):
            table[value, slot[context == which]] = short[name].to_numpy()[context == which]
    return tables


def words_of(batches: Iterator[pa.RecordBatch]) -> tuple[list[bytes], np.ndarray]:
    """The words and counts of a task's range."""
    words, counts = [], [np.zeros(0)]
    for batch in batches:
        words += batch.column(0).to_pylist()
        counts.append(batch.column(1).to_numpy().astype(np.float64))
    return words, np.concatenate(counts)


def range_ends(words: list[bytes], counts: np.ndarray) -> dict:
    """The ends of a range of words, and how often its words were learnt, by the bits shared with either end."""
    links, none = links_of(words), (np.zeros(0, np.int64), np.zeros(0))
    (first, first_counts), = words_before(links[::-1], counts[::-1], [len(words)], *none)
    (last, last_counts), = words_before(links, counts, [len(words)], *none)
    return {"first": words[0], "last": words[-1], "common": links.min(), "first_bits": first, "first_counts": first_counts,
            "last_bits": last, "last_counts": last_counts}


def range_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row with the number and the ``range_ends`` of a task's words."""
    words, counts = words_of(batches)
    if words:
        yield pa.RecordBatch.from_pylist([{"part": TaskContext.get().partitionId(), **range_ends(words, counts)}])


def outside_words(ranges: list[Row]) -> dict[int, list[tuple[np.ndarray, np.ndarray]]]:
    """For each range: how often words before and after it were learnt, by the bits shared with its first and last word."""
    found = {r.part: [] for r in ranges}
    for rows, near, far in ((ranges, "first", "last"), (ranges[::-1], "last", "first")):
        bits, counts, previous = np.zeros(0, np.int64), np.zeros(0), None
        for row in rows:
            if previous is not None:
                bits, counts = merged(np.minimum(bits, shared_bits(previous, row[near])), counts)
            found[row.part].append((bits, counts))
            bits = np.concatenate([np.minimum(bits, row.common), row[f"{far}_bits"]])
            counts, previous = np.concatenate([counts, row[f"{far}_counts"]]), row[far]
    return found


def with_beginnings(words: list[bytes], counts: np.ndarray, outside: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[
        tuple[slice, tuple[np.ndarray, np.ndarray]]]:
    """Steps through a range of words, with what is known of their beginnings from all words."""
    links, steps, (before, after) = links_of(words), list(in_steps(words)), outside
    later = list(words_before(links[::-1], counts[::-1], [len(words) - step.stop for step in reversed(steps)], *after))
    for step, earlier in zip(steps, words_before(links, counts, [step.start for step in steps], *before)):
        yield step, beginnings(words[step], counts[step], links[step.start:step.stop + 1], earlier, later.pop())


def learning_batches(shared: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, counts = words_of(batches)
        if words:
            short, outside = shared.value
            mixer = Mixer(model_tables(short))
            for step, begun in with_beginnings(words, counts, outside[TaskContext.get().partitionId()]):
                mixer.run(words[step], begun, counts[step])
            gate, context = np.indices(mixer.weights.shape).reshape(2, -1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(gate), pa.array(context), pa.array(mixer.weights.ravel()), pa.array(mixer.seen[gate])],
                ["gate", "context", "weight", "seen"])

    return learn


def scoring_batches(shared: Broadcast, weights: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, counts = words_of(batches)
        if words:
            short, outside = shared.value
            mixer = Mixer(model_tables(short), weights)
            for step, begun in with_beginnings(words, counts, outside[TaskContext.get().partitionId()]):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(words[step]), pa.array(counts[step].astype(np.int64)), pa.array(mixer.run(words[step], begun))],
                    ["word", "count", "score"])

    return score


def text_sums(tokens: int, distinct: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Sums over the words of each text of a chunk: tokens, known tokens, base score and score."""

    def sums(words: pa.Table, texts: pa.Table) -> pa.Table:
        places, counts = words["places"].to_pylist(), words["count"].to_numpy()
        occurrences, place = [len(p) // 2 for p in places], np.frombuffer(b"".join(places), np.uint16)
        ids, held, lengths = (texts[name].combine_chunks().flatten() for name in ("ids", "held", "lengths"))

        def summed(values: np.ndarray) -> np.ndarray:
            return np.bincount(place, np.repeat(values, occurrences), len(held))

        return pa.table({
            "id": ids, "held_out": held, "n_tokens": np.bincount(place, minlength=len(held)), "n_known": summed(counts > 0).astype(np.int64),
            "base_score": summed(np.log10((counts + 0.1) / (tokens + 0.1 * (distinct + 1)))), "score": summed(words["score"].to_numpy()),
            "n_bytes": lengths})

    return sums


def held_out(id_column: Column) -> Column:
    """One id in ten, chosen by its digits; rows without an id are learnt from."""
    return F.coalesce(F.crc32(id_column.cast("string").cast("binary")) % 10 == 0, F.lit(False))


def scored(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every document with the log10 probability of its text, learnt from all documents not held out.

    Tokens are the words between white space, with A-Z in lower case, and one end per text. Returns
    the id, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in learning), ``train_tokens``,
    ``base_score`` (smoothed word frequencies), ``score`` (the mixing model) and ``bits_per_byte``.

    The model spells each word bit by bit. Several contexts predict a bit, the longest being the whole
    beginning of the word, as counted in all words learnt; gated weights, learnt on the go by every task
    and averaged, mix them. Words are independent, so each distinct word is scored once, and the scores
    travel back to the texts through an index of words. Null texts are empty; repeated rows are scored
    one by one; other columns are ignored.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col(id_column).alias("id"), held_out(F.col(id_column)).alias("held"), F.col(text_column).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    index = stored(texts.mapInArrow(index_batches, f"chunk bigint, word binary, learnt bigint, places binary, ids array<{kind}>, "
                                    "held array<boolean>, lengths array<bigint>"), "word-index")
    counts = stored(index.groupBy("word").agg(F.sum("learnt").alias("count")), "word-counts")
    learnt = counts.where("count > 0")
    tokens, distinct = learnt.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()

    short = learnt.mapInArrow(short_context_batches, "context bigint, slot bigint, zeros double, ones double").groupBy(
        "context", "slot").agg(F.sum("zeros").cast("float").alias("zeros"), F.sum("ones").cast("float").alias("ones"))
    short = short.select(F.col("context").cast("tinyint"), F.col("slot").cast("int"), "zeros", "ones").toArrow()
    # A word ends with a space, which stands after some control characters.
    ended = F.concat("word", F.lit(b" "))
    ranges = materialize(counts.repartitionByRange(counts.count() // RANGE_WORDS + 1, ended).sortWithinPartitions(ended))
    ends = ranges.mapInArrow(range_batches, "part bigint, first binary, last binary, common bigint, first_bits array<bigint>, "
                             "first_counts array<double>, last_bits array<bigint>, last_counts array<double>").collect()
    shared = spark.sparkContext.broadcast((short, outside_words(sorted(ends, key=lambda r: r.part))))

    weights = np.full((GATES, len(ORDERS) + 1), 0.3)
    average = F.sum(F.col("weight") * F.col("seen")) / F.sum("seen")
    for row in ranges.mapInArrow(learning_batches(shared), "gate bigint, context bigint, weight double, seen double").where(
            "seen > 0").groupBy("gate", "context").agg(average.alias("weight")).collect():
        weights[row.gate, row.context] = row.weight

    words = stored(ranges.mapInArrow(scoring_batches(shared, weights), "word binary, count bigint, score double"), "word-scores")
    occurrences = stored(index.select("chunk", "word", "places").join(words, "word").select("chunk", "places", "count", "score"), "word-places")
    chunks = index.where("ids is not null").select(F.col("chunk").alias("number"), "ids", "held", "lengths")
    sums = occurrences.groupBy("chunk").cogroup(chunks.groupBy("number")).applyInArrow(
        text_sums(tokens, distinct),
        f"id {kind}, held_out boolean, n_tokens bigint, n_known bigint, base_score double, score double, n_bytes bigint")
    return sums.select(F.col("id").alias(id_column), "held_out", "n_tokens", "n_known", F.lit(tokens).cast("bigint").alias("train_tokens"),
                       "base_score", "score", (-F.col("score") * F.lit(np.log2(10).item()) / F.col("n_bytes")).alias("bits_per_byte"))


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language-model scores of all documents."""
    return scored(load(spark, sf_dir, "documents"))
