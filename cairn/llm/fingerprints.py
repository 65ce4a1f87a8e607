"""Documents whose SimHash fingerprints differ in few bits, found in a hierarchical index over Gray order."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm.components import connected_groups
from cairn.llm.near_duplicates import cells
from cairn.llm.tables import joined_with_common, load, stored
from cairn.llm.words import plain_words, utf8

#: Seed of the shingle hashes.
SEED = 42

#: Shingles whose bits are counted at a time, so that a long text needs no more memory than a short one.
COUNTED = 1 << 16

#: Children of a node of the index.
CHILDREN = 8

#: Fingerprints that one block of a group holds; a cell has two blocks.
CELL = 500_000

#: Fingerprints that a task gathers before it indexes them, unless one group alone is larger.
GATHERED = 1_000_000

#: Nodes that a search may look at together, unless one fingerprint alone needs more.
FRONTIER = 2_000_000


def simhash(text: bytes | None, length: int) -> int:
    """The fingerprint of a text's ``length``-word shingles, repeats included: each bit that over half of their hashes have."""
    words = plain_words(text) if text else []
    if not words:
        return 0
    line = b" ".join(words)
    ends = [end - 1 for end in accumulate(len(w) + 1 for w in words)]
    starts = [0, *(end + 1 for end in ends)]
    ends = ends[length - 1:] or ends[-1:]
    hashes = np.fromiter((xxhash.xxh64_intdigest(line[a:b], SEED) for a, b in zip(starts, ends)), np.uint64, len(ends))
    counts = sum(np.unpackbits(hashes[i:i + COUNTED].view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
                 for i in range(0, len(hashes), COUNTED))
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprint_batches(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Turns batches of id and text into id and fingerprint."""

    def fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = pa.array([simhash(text, length) for text in utf8(batch.column(1))], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), prints], ["id", "bits"])

    return fingerprint


def gray_rank(bits: Column) -> Column:
    """Place of a 64-bit pattern in Gray order, where neighbours differ in one bit."""
    for shift in (1, 2, 4, 8, 16, 32):
        bits = bits.bitwiseXOR(F.shiftrightunsigned(bits, shift))
    return bits


class GrayIndex:
    """A tree over fingerprints in Gray order, whose nodes keep the bits that everything below them shares.

    ``found[level]`` holds what a node shares beyond its parent, as a mask and a pattern, so that the
    differences met on the way down add up to the distance.
    """

    def __init__(self, prints: np.ndarray):
        self.levels, both, either = [], prints, prints
        while True:
            self.levels.append((~(both ^ either), both))
            if len(both) <= CHILDREN:
                break
            starts = np.arange(0, len(both), CHILDREN)
            both, either = np.bitwise_and.reduceat(both, starts), np.bitwise_or.reduceat(either, starts)
        self.beyond = [mask & ~np.repeat(above, CHILDREN)[:len(mask)] for (mask, _), (above, _) in zip(self.levels, self.levels[1:])]


def regions(groups: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Least and greatest group label below each node of each level."""
    found = [(groups, groups)]
    while len(found[-1][0]) > CHILDREN:
        starts = np.arange(0, len(found[-1][0]), CHILDREN)
        found.append((np.minimum.reduceat(found[-1][0], starts), np.maximum.reduceat(found[-1][1], starts)))
    return found


def merge(groups: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give linked items the same label: the number of one item of their group."""
    while True:
        low, high = np.minimum(groups[a], groups[b]), np.maximum(groups[a], groups[b])
        apart = low < high
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(groups, high[apart], low[apart])
        while not np.array_equal(groups, up := groups[groups]):
            groups[:] = up


def search(index: GrayIndex, prints: np.ndarray, ends: np.ndarray, items: np.ndarray, most: int,
           known: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray] | None:
    """Links from ``items`` to later fingerprints before their ``ends``, or None if too many nodes are open.

    A node is left out with everything below it once the differences exceed ``most``, or if all of it is
    already in the item's group.
    """
    groups, top = known[0][0], len(index.levels) - 1
    level = np.minimum(np.log2(np.maximum(ends[items] - items, 1)).astype(np.int64) // 3, top)
    queries, nodes, apart = items[:0], items[:0], items[:0]
    for depth in range(top, -1, -1):
        size = CHILDREN**depth
        if depth < top and len(nodes):
            queries, apart = np.repeat(queries, CHILDREN), np.repeat(apart, CHILDREN)
            nodes = (nodes[:, None] * CHILDREN + np.arange(CHILDREN)).ravel()
            inside = nodes < len(index.levels[depth][0])
            queries, nodes, apart = queries[inside], nodes[inside], apart[inside]
            apart = apart + np.bitwise_count((prints[queries] ^ index.levels[depth][1][nodes]) & index.beyond[depth][nodes])
        new = items[level == depth]
        first, last = (new + 1) // size, (ends[new] - 1) // size
        count = np.maximum(last - first + 1, 0)
        begun = np.repeat(new, count)
        opened = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
        mask, pattern = index.levels[depth]
        queries, nodes = np.concatenate([queries, begun]), np.concatenate([nodes, opened])
        apart = np.concatenate([apart, np.bitwise_count((prints[begun] ^ pattern[opened]) & mask[opened])])
        low, high = known[depth]
        near = (apart <= most) & ((nodes + 1) * size > queries + 1) & (nodes * size < ends[queries])
        near &= (low[nodes] != groups[queries]) | (high[nodes] != groups[queries])
        queries, nodes, apart = queries[near], nodes[near], apart[near]
        if len(nodes) * CHILDREN > FRONTIER and len(items) > 1:
            return None
    return queries, nodes


def linked(prints: np.ndarray, cell: np.ndarray, most: int) -> np.ndarray:
    """A label for each fingerprint: those that links within their cells connect have the same one."""
    borders = np.append(np.flatnonzero(cell[1:] != cell[:-1]) + 1, len(cell))
    ends = np.repeat(borders, np.diff(borders, prepend=0))
    groups = np.arange(len(prints))
    beside = np.flatnonzero((cell[1:] == cell[:-1]) & (np.bitwise_count(prints[1:] ^ prints[:-1]) <= most))
    merge(groups, beside, beside + 1)
    index, known, start, width = GrayIndex(prints), regions(groups), 0, 1 << 14
    while start < len(prints):
        links = search(index, prints, ends, np.arange(start, min(start + width, len(prints))), most, known)
        if links is None:
            width = max(width // 4, 1)
            continue
        if len(links[0]):
            merge(groups, *links)
            known = regions(groups)
        start, width = start + width, min(width * 2, 1 << 16)
    return groups


def link_batches(most: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Turns batches of cell, Gray rank and id, sorted by both, into links between ids."""

    def links(rows: pa.Table) -> pa.RecordBatch:
        ranks = rows["rank"].to_numpy().view(np.uint64)
        groups = linked(ranks ^ (ranks >> np.uint64(1)), rows["cell"].to_numpy(), most)
        moved = np.flatnonzero(groups != np.arange(len(groups)))
        ids = rows["id"].combine_chunks()
        return pa.RecordBatch.from_arrays([ids.take(pa.array(moved)), ids.take(pa.array(groups[moved]))], ["a", "b"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            if not len(batch):
                continue
            cell = batch.column(0).to_numpy()
            if size >= GATHERED and (held[-1].column(0)[-1].as_py() != cell[0] or cell[0] != cell[-1]):
                cut = int(np.argmax(cell != held[-1].column(0)[-1].as_py()))
                yield links(pa.Table.from_batches([*held, batch.slice(0, cut)]))
                held, size, batch = [], 0, batch.slice(cut)
            held.append(batch)
            size += len(batch)
        if held:
            yield links(pa.Table.from_batches(held))

    return link


def similar_fingerprints(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                         length: int = 5, most: int = 4) -> DataFrame:
    """Every document with its fingerprint and its group of similar documents.

    Two documents are linked if their 64-bit SimHash fingerprints over ``length``-word shingles differ in
    at most ``most`` bits. Returns one row per input row: the id, ``fingerprint`` (16 hex digits) and
    ``component_id`` (the smallest id that links lead to, its own included).

    A text with fewer words counts as one shingle; null or wordless texts have fingerprint zero and are
    linked like any other. Rows without an id join the group of an equal fingerprint that has one, else
    they have no group. Rows that repeat an id count as one document. Other columns are ignored. Long
    texts are hashed whole, with bounded memory beside the text.

    Equal fingerprints fold first. Similar ones agree in at least one of ``most`` + 1 stretches of bits,
    which say where they meet; there, a tree over Gray order finds all that are near. Large groups are
    dealt into cells, where every two members meet, and cells return only as many links as connect them.
    """
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    prints = stored(texts.mapInArrow(fingerprint_batches(length), f"id {id_type}, bits bigint"), "fingerprints")
    classes = stored(prints.groupBy("bits").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "fingerprint-classes")

    cuts = [64 * i // (most + 1) for i in range(most + 2)]
    stretches = [F.struct(F.lit(i).alias("stretch"), F.shiftrightunsigned(F.shiftleft("bits", 64 - high), 64 - high + low).alias("value"))
                 for i, (low, high) in enumerate(zip(cuts, cuts[1:]))]
    members = classes.where("id is not null").select("id", gray_rank(F.col("bits")).alias("rank"), F.inline(F.array(*stretches)))
    spread = cells(members, ["stretch", "value"], F.lit(1), CELL).select(
        F.xxhash64("stretch", "value", "i", "j").alias("cell"), "rank", "id")
    tasks = max(int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")), classes.count() * len(stretches) // GATHERED)
    links = spread.repartition(tasks, "cell").sortWithinPartitions("cell", "rank").mapInArrow(
        link_batches(most), f"a {id_type}, b {id_type}")
    groups = connected_groups(links)
    names = stored(classes.join(groups.withColumnRenamed("node", "id"), "id", "left").select(
        "bits", "copies", F.coalesce("root", "id").alias("component_id")), "fingerprint-groups")
    return joined_with_common(prints, names, "bits").select(
        F.col("id").alias(id_column), F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of all documents by SimHash, on four-word shingles."""
    return similar_fingerprints(load(spark, sf_dir, "documents"), length=4)
