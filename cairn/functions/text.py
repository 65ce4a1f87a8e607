"""Text helpers for short posts: tag lists, mentions, whitespace and case handling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A mention: '@' at the start or after a non-word character, then ASCII letters, digits or underscores.
MENTION_PATTERN = r"(?<![\p{L}\p{N}_])@([A-Za-z0-9_]+)"


def strip_whitespace(c: Column) -> Column:
    """Remove leading and trailing white space of any kind (spaces, tabs, newlines)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def hashtag_list(c: Column) -> Column:
    """Tags from a field holding one tag or a list written c("a", "b"): lower case, each once, in order."""
    body = F.regexp_replace(F.regexp_replace(c, r"^\s*c\(", ""), r"\)\s*$", "")
    pieces = F.transform(F.split(body, ","), lambda p: F.lower(F.regexp_replace(p, r'^[\s"]+|[\s"]+$', "")))
    return F.array_distinct(F.filter(pieces, lambda p: p != ""))


def mentions(c: Column) -> Column:
    """Distinct mentioned account names in a text, case kept, in order of appearance."""
    return F.array_distinct(F.regexp_extract_all(c, F.lit(MENTION_PATTERN), 1))


def folded_contains(text: Column, needle: str) -> Column:
    """Literal, case-insensitive containment (both sides upper- then lower-cased; accents kept)."""
    return F.contains(F.lower(F.upper(text)), F.lower(F.upper(F.lit(needle))))
