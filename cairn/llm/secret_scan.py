"""Secrets in every version of a text, found once per distinct content and rule version."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm.tables import load, stored


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its pattern, the group to measure, and the least length of that group.

    ``clue`` is a cheaper pattern that every match contains. Raise ``version`` when a rule changes.
    """

    kind: str
    pattern: str
    least: int
    group: int = 0
    clue: str = ""
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


#: Rules in the order in which findings at one place are listed.
RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2,
         r"(?i)passw|secret|token|api_?key"),
    Rule("access", r"AKIA[A-Z0-9]+", 20, clue="AKIA"),
    Rule("hex", r"[0-9a-f]+", 24, clue="[0-9a-f]{24}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 27, clue="PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 40, clue=r"\.eyJ"),
)
BASE = ("assign", "access", "hex")


def spans(text: Column, rule: Rule) -> Column:
    """Start and end of each match of ``rule`` in code points; null if there is none.

    Matches and the pieces between them alternate, so their lengths add up to the positions.
    """
    found = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    sized = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group))
    places = F.zip_with(F.split(text, rule.pattern, -1), F.arrays_zip(found.alias("whole"), sized.alias("part")), lambda gap, match: F.struct(
        F.char_length(gap).alias("gap"), F.char_length(match["whole"]).alias("whole"), F.char_length(match["part"]).alias("part")))
    start = F.struct(F.lit(0).alias("upto"), F.array().cast("array<struct<start:int,end:int>>").alias("found"))

    def step(state: Column, match: Column) -> Column:
        begin = state["upto"] + match["gap"]
        end = begin + F.coalesce(match["whole"], F.lit(0))
        span = F.array(F.struct(begin.alias("start"), end.alias("end")))
        return F.struct(end.alias("upto"), F.when(match["part"] >= rule.least, F.concat(state["found"], span))
                        .otherwise(state["found"]).alias("found"))

    return F.when(text.rlike(rule.clue or rule.pattern), F.aggregate(places, start, step, lambda state: state["found"]))


def named(places: Column, rule: Rule) -> Column:
    """Places of matches with the key of their rule."""
    return F.transform(places, lambda s: F.struct(F.lit(rule.key).alias("rule"), s["start"].alias("start"), s["end"].alias("end")))


def scan(versions: DataFrame, ledger: DataFrame | None = None, text_column: str = "text",
         rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The ledger with what it lacks: one row per distinct text, named by the SHA-256 of its bytes.

    ``versions`` holds every text in every version; a null text counts as empty. ``ledger`` is the
    result of an earlier scan. Only texts and rule versions that it doesn't list together are scanned.
    Columns: ``blob``, ``scanned`` (keys of rules) and ``findings`` (key, start and end of each).
    Findings of rule versions no longer in use stay in the ledger.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    blobs = versions.select(F.sha2(text, 256).alias("blob"), text.alias("text"))
    keys = F.array(*(F.lit(rule.key) for rule in rules))
    empty = F.array().cast("array<struct<rule:string,start:int,end:int>>")
    if ledger is None:
        blobs = blobs.select("*", F.array().cast("array<string>").alias("scanned"), empty.alias("findings"))
    else:
        blobs = blobs.join(ledger.select("blob", "scanned", "findings"), "blob", "left").where(
            F.col("scanned").isNull() | (F.size(F.array_except(keys, "scanned")) > 0)).select(
            "blob", "text", F.coalesce("scanned", F.array().cast("array<string>")).alias("scanned"),
            F.coalesce("findings", empty).alias("findings"))
    fresh = blobs.dropDuplicates(["blob"])
    found = [F.when(~F.array_contains("scanned", rule.key), named(spans(F.col("text"), rule), rule)) for rule in rules]
    fresh = fresh.select("blob", F.array_union("scanned", keys).alias("scanned"),
                         F.concat("findings", *(F.coalesce(f, empty) for f in found)).alias("findings"))
    if ledger is not None:
        fresh = fresh.union(ledger.select("blob", "scanned", "findings").join(fresh.select("blob"), "blob", "left_anti"))
    return stored(fresh, "secret-ledger")


def findings(versions: DataFrame, ledger: DataFrame, path_column: str = "doc_id", text_column: str = "text",
             rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Every version with its secrets: the path column and ``secrets``, an array of kind, start and end.

    Secrets are ordered by start, then by the order of ``rules``; positions count code points and the
    end is exclusive. Repeated rows each get their secrets. Texts missing from the ledger have none.
    """
    paths = versions.select(path_column, F.sha2(F.coalesce(F.col(text_column), F.lit("")), 256).alias("blob"))
    order = F.create_map(*(F.lit(x) for i, rule in enumerate(rules) for x in (rule.key, i)))
    kinds = F.array(*(F.lit(rule.kind) for rule in rules))
    current = F.filter("findings", lambda f: F.array_contains(F.array(*(F.lit(r.key) for r in rules)), f["rule"]))
    ranked = F.array_sort(F.transform(current, lambda f: F.struct(
        f["start"].alias("start"), order[f["rule"]].alias("rank"), f["end"].alias("end"))))
    secrets = F.transform(ranked, lambda f: F.struct(kinds[f["rank"]].alias("kind"), f["start"].alias("start"), f["end"].alias("end")))
    hits = ledger.where(F.size("findings") > 0).select("blob", secrets.alias("secrets"))
    return paths.join(hits, "blob", "left").select(
        path_column, F.coalesce("secrets", F.array().cast("array<struct<kind:string,start:int,end:int>>")).alias("secrets"))


def listed(secrets: Column) -> Column:
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def of_kinds(secrets: str, *kinds: str) -> Column:
    return F.filter(secrets, lambda s: s["kind"].isin(*kinds))


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets of every document: counts of the base kinds, a digest of their places, and all places."""
    documents = load(spark, sf_dir, "documents").select("doc_id", "text")
    found = findings(documents, scan(documents))
    counts = [F.size(of_kinds("secrets", kind)).cast("bigint").alias(f"n_{kind}") for kind in BASE]
    return found.select("doc_id", *counts, F.sha2(listed(of_kinds("secrets", *BASE)), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
