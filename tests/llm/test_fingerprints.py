"""SimHash groups of small made-up tables, held against a comparison of all pairs."""

import random
import re

import numpy as np
import pytest
import xxhash

from cairn.llm import fingerprints


def plain_simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]).encode(), 42) for i in range(max(1, len(words) - 3))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, most):
    root = {i: i for i in prints}
    for _ in prints:
        before = dict(root)
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= most:
                    root[a] = root[b] = min(root[a], root[b])
        if root == before:
            return root


def test_groups_match_all_pairs(spark):
    pick = random.Random(3)
    words = [f"{a}{b}" for a in "abcdéX" for b in range(50)]
    texts = [" ".join(pick.choices(words, k=pick.choice([30, 300]))) for _ in range(20)]
    for text in texts[:12]:
        changed = text.split()
        changed[pick.randrange(30)] = "changed"
        texts += ["\n".join(changed), text.upper().replace("É", "é")]
    texts += [None, "", " \t\n", "one", "one two", "ONE two", " ".join(pick.choices(words, k=200_000))]
    rows = dict(enumerate(texts, 1))
    table = spark.createDataFrame([(i, t, "x", 5) for i, t in rows.items()] + [(None, "one", "x", 5), (None, "no id", "x", 5), (1, texts[0], "x", 5)],
                                  "doc_id bigint, text string, bits string, id int").repartition(3)
    found = fingerprints.similar_fingerprints(table, length=4).collect()
    prints = {i: plain_simhash(t) for i, t in rows.items()}
    groups = plain_groups(prints, 4)
    assert sorted(tuple(r) for r in found if r.doc_id) == sorted((i, f"{prints[i]:016x}", groups[i]) for i in [1, *rows])
    assert {r.component_id for r in found if r.doc_id is None} == {groups[texts.index("one") + 1], None}
    assert len(set(groups.values())) < len(rows) - 12
    assert fingerprints.similar_fingerprints(table.where("false")).collect() == []


@pytest.mark.parametrize("frontier", [fingerprints.FRONTIER, 50])
def test_index_finds_every_link(monkeypatch, frontier):
    monkeypatch.setattr(fingerprints, "FRONTIER", frontier)
    pick = np.random.default_rng(1)
    centres = pick.integers(0, 2**63, 60, np.uint64)
    prints = np.repeat(centres, 20)
    for _ in range(5):
        prints = prints ^ (np.uint64(1) << pick.integers(0, 64, len(prints), np.uint64)) * pick.integers(0, 2, len(prints), np.uint64)
    ranks = prints.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        ranks ^= ranks >> np.uint64(shift)
    cell = np.sort(pick.integers(0, 4, len(prints)))
    order = np.lexsort([ranks, cell])
    prints = prints[order]
    groups = fingerprints.linked(prints, cell, 4)
    near = (np.bitwise_count(prints[:, None] ^ prints) <= 4) & (cell[:, None] == cell)
    expected = np.arange(len(prints))
    while not np.array_equal(expected, lower := np.where(near, expected, len(prints)).min(axis=1)):
        expected = lower
    assert len(set(zip(groups, expected))) == len(set(groups)) == len(set(expected))
