"""Allow and block lists for web addresses, matched by a trie with the longest rule winning."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm.tables import load

#: Rules of the page query: verdict, then host and path.
PAGE_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)

#: Characters of rules that a trie may hold; every task keeps it in memory (about 1 GB at this size).
TRIE_CHARACTERS = 100_000_000

ADDRESS = re.compile(r"://([^/?#]*)([^?#]*)", re.DOTALL)
CAPITALS = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


class Node:
    """One host label or path segment, with what may follow it and the rule that ends here."""

    __slots__ = ("labels", "segments", "beginnings", "rule")

    def __init__(self) -> None:
        self.labels: dict[str, Node] = {}
        self.segments: dict[str, Node] = {}
        self.beginnings: dict[str, tuple[str, str]] = {}
        self.rule: tuple[str, str] | None = None


def pieces(path: str) -> list[str]:
    """Path segments, each with the slash that ends it; the last may have none."""
    return re.findall(r"[^/]*/|[^/]+", path)


def trie(rules: Iterable[tuple[str, str]]) -> Node:
    """A trie of (verdict, host/path) rules: host labels from the right, then path segments.

    Of two rules with the same host and path, the block rule holds.
    """
    root = Node()
    for verdict, rule in sorted(rules):
        host, _, path = rule.partition("/")
        node = root
        for label in reversed(host.translate(CAPITALS).split(".")):
            node = node.labels.setdefault(label, Node())
        parts = pieces("/" + path)
        for segment in parts if parts[-1].endswith("/") else parts[:-1]:
            node = node.segments.setdefault(segment, Node())
        if parts[-1].endswith("/"):
            node.rule = (rule, verdict)
        else:
            node.beginnings[parts[-1]] = (rule, verdict)
    return root


def split_address(url: str | None) -> tuple[str, str]:
    """Host in lower case and path of an address; both empty without ``://``."""
    found = ADDRESS.search(url or "")
    return (found[1].translate(CAPITALS), found[2]) if found else ("", "")


def judge(root: Node, host: str, path: str) -> tuple[str, str] | None:
    """The rule that fits, and its verdict: first by most host labels, then by longest path."""
    hosts, node = [], root
    for label in reversed(host.split(".")):
        node = node.labels.get(label)
        if node is None:
            break
        hosts.append(node)
    parts = pieces(path)
    for node in reversed(hosts):
        best = None
        for part in parts:
            for end in range(1, len(part) + 1) if node.beginnings else ():
                best = node.beginnings.get(part[:end], best)
            node = node.segments.get(part)
            if node is None:
                break
            best = node.rule or best
        if best:
            return best
    return None


def judge_batches(tree: Callable[[], Node], default: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        root = tree()
        for batch in batches:
            parts = [split_address(url) for url in batch.column(1).to_pylist()]
            found = [judge(root, *p) or (None, default) for p in parts]
            hosts, paths = zip(*parts) if parts else ((), ())
            rules, verdicts = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, pa.string()) for c in (hosts, paths, rules, verdicts))],
                ["id", "host", "path", "rule", "verdict"])

    return run


def filter_urls(pages: DataFrame, rules: Iterable[tuple[str, str]], id_column: str = "page_id", url_column: str = "url",
                default: str = "allow") -> DataFrame:
    """Every page with the host and path of its address, the rule that fits best, and the verdict.

    ``rules`` are pairs of verdict (``allow`` or ``block``) and ``host/path``. A rule fits its host and
    all subdomains if the path starts with the rule's. The rule with the longest host wins, then the
    one with the longest path. Addresses without a rule, null ones too, get ``default``. Repeated rows
    are judged alike; other columns are ignored.

    The trie goes to every task, so lists are limited to TRIE_CHARACTERS. Apply a longer list in parts
    by host: pages and rules that share no top-level domain never meet.
    """
    rules = list(rules)
    size = sum(len(rule) for _, rule in rules)
    if size > TRIE_CHARACTERS:
        raise ValueError(f"rules have {size} characters; a trie holds {TRIE_CHARACTERS}")
    tree = pages.sparkSession.sparkContext.broadcast(rules)
    kind = pages.schema[id_column].dataType.simpleString()
    judged = pages.select(F.col(id_column).alias("id"), F.col(url_column).cast("string").alias("url")).mapInArrow(
        judge_batches(lambda: trie(tree.value), default), f"id {kind}, host string, path string, rule string, verdict string")
    return judged.withColumnRenamed("id", id_column)


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The verdict of PAGE_RULES on the address of every page."""
    return filter_urls(load(spark, sf_dir, "pages"), PAGE_RULES)
