"""Merkle proofs of small made-up tables, held against a tree built in plain Python."""

import hashlib

import pytest
from pyspark.sql import functions as F

from cairn.llm.manifest import folded_root, membership_proofs, path_digest, row_digest


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes, fanout):
    """The top of ``nodes`` and, for each of them, the siblings (before, after) on its way up."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            start = place - place % fanout
            paths[i].append(("".join(nodes[start:place]), "".join(nodes[place + 1:start + fanout])))
            at[i] = place // fanout
        nodes = [digest(*nodes[i:i + fanout]) for i in range(0, len(nodes), fanout)]
    return nodes[0], paths


ROWS = [(i, ["en", "de", None, "é"][i % 4 if i % 3 else 0], None if i % 5 == 0 else f"tëxt {i}" * (i % 4)) for i in range(1, 38)] + [
    (3, "en", "repeated id"), (3, "en", "repeated id"), (None, "en", "no id"), (99, "fr", "x" * 500_000), (98, None, None)]


@pytest.fixture(scope="module")
def rows(spark):
    table = spark.createDataFrame(ROWS, "doc_id bigint, lang string, text string")
    return table.withColumns({"leaf": row_digest(F.col("doc_id"), F.col("lang"), F.col("text")),
                              "tree": F.lit("own"), "root": F.lit("old"), "place": F.lit(1)}).repartition(3)


@pytest.mark.parametrize("fanout", [2, 3])
def test_proofs_match_a_plain_tree(rows, fanout):
    def field(value):
        return "-" if value is None else f"{len(str(value).encode())}:{value}"

    groups = {}
    for row in ROWS:
        groups.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, digest(*map(field, row))))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    built = {g: tree([leaf for _, _, leaf in sorted(groups[g])], fanout) for g in names}
    root, above = tree([built[g][0] for g in names], fanout)
    expected = sorted(
        (leaf, built[g][0], root, digest(*[side for level in path + up for side in level]))
        for g, up in zip(names, above) for (_, _, leaf), path in zip(sorted(groups[g]), built[g][1]))

    proofs = membership_proofs(rows, fanout=fanout)
    assert set(proofs.columns) == {*rows.columns, "subroot", "path"}
    found = proofs.select("leaf", "subroot", "root", path_digest(F.col("path")), folded_root(F.col("leaf"), F.col("path")),
                          folded_root(F.sha2(F.lit("other"), 256), F.col("path")), "tree").collect()
    assert sorted(tuple(r)[:4] for r in found) == expected
    assert all(r[4] == root != r[5] and r[6] == "own" for r in found)


def test_one_row_is_its_own_root_and_no_rows_give_none(rows):
    only = membership_proofs(rows.where("doc_id = 99")).first()
    assert only.leaf == only.subroot == only.root and only.path == []
    assert membership_proofs(rows.where("doc_id = -1")).collect() == []
