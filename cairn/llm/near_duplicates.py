"""Groups of documents whose texts are nearly the same, by HyperMinHash signatures and exact comparison."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm.components import connected_groups
from cairn.llm.tables import load, stored
from cairn.llm.words import WordHashes, plain_words, shingle_hashes, utf8, word_blocks

#: Buckets of a signature, four of 16 bits to a band. Texts of similarity 0.8 share a band but for 3 pairs in a million.
BUCKETS = 96

#: Odd multipliers, one for each bucket.
MULTIPLIERS = np.random.default_rng(20).integers(0, 2**63, BUCKETS, np.uint64) * np.uint64(2) + np.uint64(1)

#: Mantissa bits kept beside the six bits of the leading-zero count.
MANTISSA = 10

#: Two different minima share a bucket's 16 bits about this often (for sets of like size).
COLLISION = 0.18 / 2**MANTISSA

#: Signatures and shingles that one block of a group holds; a cell has two blocks.
MEMBERS, SHINGLES = 1_000, 1_000_000


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """The bands of each non-empty set: BUCKETS / 4 rows of 64 bits.

    Each bucket has a hash function of its own, so that short texts fill all buckets as well. It keeps
    the smallest hash as a floating-point number would: the count of leading zeros and the bits next
    to the first one.
    """
    members = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    buckets = np.empty((len(sets), BUCKETS), np.uint16)
    for i, factor in enumerate(MULTIPLIERS):
        smallest = np.minimum.reduceat(members * factor, starts).astype(np.float64)
        bits = (smallest + 1).view(np.uint64) >> np.uint64(52 - MANTISSA)
        buckets[:, i] = (bits - np.uint64(1023 << MANTISSA)).astype(np.uint16)
    return buckets.view(np.int64)


def sketch_batches(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Turns batches of id and text into id, size of the shingle set, digest of the set, and bands."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in batches:
            for first, counts, hashes in word_blocks(utf8(batch.column(1)), plain_words, known):
                sets = shingle_hashes(hashes, counts, length)
                filled = [s for s in sets if len(s)]
                rows = iter(signatures(filled).tolist() if filled else [])
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, len(counts)),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([xxhash.xxh3_128_digest(s) if len(s) else None for s in sets], pa.binary()),
                    pa.array([next(rows) if len(s) else None for s in sets], pa.list_(pa.int64())),
                ], ["id", "n_shingles", "digest", "bands"])

    return sketch


def spanning_links(similar: Callable[[int, np.ndarray], np.ndarray], count: int) -> tuple[list[int], list[int]]:
    """Pairs that connect all items which links can connect, at most one fewer than there are items.

    ``similar(i, others)`` says which of the numbered ``others`` are linked with item ``i``.
    """
    alone, ends = np.ones(count, bool), ([], [])
    for start in range(count):
        if not alone[start]:
            continue
        alone[start] = False
        waiting = [start]
        while waiting and alone.any():
            item = waiting.pop()
            others = np.flatnonzero(alone)
            found = others[similar(item, others)].tolist()
            alone[found] = False
            waiting += found
            ends[0].extend([item] * len(found))
            ends[1].extend(found)
    return ends


def link_table(ids: pa.ChunkedArray, ends: tuple[list[int], list[int]]) -> pa.Table:
    return pa.table({"a": ids.take(pa.array(ends[0], pa.int64())), "b": ids.take(pa.array(ends[1], pa.int64()))})


def likely_links(least: float) -> Callable[[pa.Table], pa.Table]:
    """Links members (id, bands) whose signatures have at least ``least`` equal buckets."""

    def link(cell: pa.Table) -> pa.Table:
        buckets = np.array(cell["bands"].to_pylist(), np.int64).view(np.uint16)
        return link_table(cell["id"], spanning_links(
            lambda i, others: np.count_nonzero(buckets[others] == buckets[i], axis=1) >= least, len(buckets)))

    return link


def exact_links(length: int, percent: int) -> Callable[[pa.Table], pa.Table]:
    """Links members (id, text) whose whole shingle sets are similar enough."""

    def link(cell: pa.Table) -> pa.Table:
        known = WordHashes()
        sets = [s for _, counts, hashes in word_blocks(utf8(cell["text"]), plain_words, known)
                for s in shingle_hashes(hashes, counts, length)]
        sizes = np.array(list(map(len, sets)))
        starts = np.cumsum(sizes) - sizes
        values, codes = np.unique(np.concatenate(sets), return_inverse=True)
        marked = np.zeros(len(values), bool)

        def similar(i: int, others: np.ndarray) -> np.ndarray:
            own = codes[starts[i]:starts[i] + sizes[i]]
            marked[own] = True
            shared = np.add.reduceat(marked[codes], starts, dtype=np.int64)
            marked[own] = False
            return (100 * shared >= percent * (sizes[i] + sizes - shared))[others]

        return link_table(cell["id"], spanning_links(similar, len(sets)))

    return link


def cells(members: DataFrame, keys: list[str], weight: Column, limit: int) -> DataFrame:
    """Members of each group dealt into cells (``i``, ``j``) of bounded weight, where every two of them meet."""
    return dealt(members.join(members.groupBy(keys).agg(F.ceil(F.sum(weight) / limit).cast("int").alias("blocks")), keys))


def dealt(members: DataFrame) -> DataFrame:
    """Members in the cells of their group, which has as many blocks as their column ``blocks`` says."""
    own = F.pmod(F.xxhash64("id"), "blocks").cast("int")
    return members.withColumn("own", own).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).withColumns(
        {"i": F.least("own", "other"), "j": F.greatest("own", "other")})


def equal_buckets(x: Column, y: Column) -> Column:
    """How many 16-bit buckets of two signatures are equal."""
    def equal(band: Column) -> Column:
        return sum(F.when(F.shiftrightunsigned(band, 16 * i).bitwiseAND(65535) == 0, 1).otherwise(0) for i in range(4))

    return F.aggregate(F.zip_with(x, y, lambda p, q: equal(p.bitwiseXOR(q))), F.lit(0), lambda n, k: n + k)


def least_equal(percent: int) -> float:
    """Equal buckets below which a pair is ruled out.

    Their share, corrected for chance collisions, estimates the similarity; the limit is six standard
    deviations below the threshold.
    """
    wanted = percent / 100
    estimate = wanted - 6 * (wanted * (1 - wanted) / BUCKETS) ** 0.5
    return BUCKETS * (estimate * (1 - COLLISION) + COLLISION)


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    length: int = 5, percent: int = 80) -> DataFrame:
    """Every document with its group of near duplicates.

    Two documents are linked if their sets of ``length``-word shingles share at least ``percent`` of
    their union. Returns one row per input row: the id, ``n_shingles``, ``component_id`` (the smallest
    id that links lead to, its own included) and ``kept`` (whether it is that document).

    A text with fewer words counts as one shingle; null or wordless texts are linked with nothing.
    Rows without an id join the group of an equal text that has one, else they stand alone and are
    kept. Rows that repeat an id count as one document. Other columns are ignored.

    Equal sets fold into one class first. Classes that share a band and whose signatures allow the
    similarity form a family; a large family is compared in cells, so that every two of its members
    meet in one, and each cell returns only as many links as connect its members.
    """
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    sketches = stored(texts.mapInArrow(
        sketch_batches(length), f"id {id_type}, n_shingles bigint, digest binary, bands array<bigint>"), "sketches")
    classes = stored(
        sketches.where("n_shingles > 0").groupBy("digest")
        .agg(F.min("id").alias("id"), F.first("bands").alias("bands"), F.first("n_shingles").alias("n_shingles"))
        .where("id is not null"), "classes")

    least, side = least_equal(percent), classes.select("id", "bands")
    members = classes.select("id", F.posexplode("bands").alias("band", "value"))
    shared = members.groupBy("band", "value").agg(F.min("id").alias("hub"), F.max("id").alias("top")).where("hub < top")
    members = stored(members.join(shared.drop("top"), ["band", "value"]).where("id > hub"), "band-members")
    pairs = members.select(F.col("id").alias("a"), F.col("hub").alias("b")).distinct()
    likely = stored(
        pairs.join(side.toDF("a", "bands_a"), "a").join(side.toDF("b", "bands_b"), "b")
        .where(equal_buckets(F.col("bands_a"), F.col("bands_b")) >= least).select("a", "b"), "likely-links")
    families = connected_groups(likely).withColumnRenamed("node", "id")
    placed = members.join(families, "id", "left").withColumn("root", F.coalesce("root", "id"))
    apart = placed.groupBy("band", "value").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    apart = members.join(apart, ["band", "value"], "left_semi").join(side, "id")
    links = f"a {id_type}, b {id_type}"
    more = cells(apart, ["band", "value"], F.lit(1), MEMBERS).select("band", "value", "i", "j", "id", "bands").groupBy(
        "band", "value", "i", "j").applyInArrow(likely_links(least), links)
    families = connected_groups(likely.union(more))

    families = families.union(families.select("root", "root").distinct()).toDF("id", "family")
    relatives = cells(families.join(classes.select("id", "n_shingles"), "id"), ["family"], F.col("n_shingles"), SHINGLES)
    confirmed = relatives.select("family", "i", "j", "id").join(texts, "id").groupBy("family", "i", "j").applyInArrow(
        exact_links(length, percent), links)
    groups = connected_groups(confirmed)

    names = classes.join(groups.withColumnRenamed("node", "id"), "id", "left").select(
        "digest", F.coalesce("root", "id").alias("root"))
    return sketches.join(names, "digest", "left").select(
        F.col("id").alias(id_column), "n_shingles", F.coalesce("root", "id").alias("component_id"),
        F.coalesce("root", "id").eqNullSafe(F.col("id")).alias("kept"))


def document_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, on four-word shingles."""
    return near_duplicates(load(spark, sf_dir, "documents"), length=4)
