"""The main text of web pages, without what a site repeats around it."""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm.tables import load, small_enough, stored

MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>""", re.DOTALL)
NAMES = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

#: Elements that start and end a block of text.
BLOCKS = frozenset("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html li main menu nav ol p pre section summary table tbody tfoot
    thead tr ul""".split())

#: Elements whose content is not text, up to their end tag.
RAW = frozenset("script style noscript template iframe svg textarea select title object canvas annotation annotation-xml".split())

#: Elements that never belong to the main text.
ASIDE = frozenset("head nav aside footer form menu dialog button".split())

#: Words in class, id or role names that mark parts around the main text.
AROUND = frozenset("""ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments
    consent contentinfo cookie cookies disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice
    notices pagination popup promo promotion related replies respond share sharing sidebar signup skip social sponsor
    sponsored subscribe toolbar widget""".split())

#: Elements that hold the main text, whose names tell what else the page has.
HOLDERS = frozenset("html body main article".split())

#: Elements of running text, whose ids are often made from their own words.
WORDED = frozenset("h1 h2 h3 h4 h5 h6 p li dt dd pre blockquote figure table".split())

#: An open element of the first kind ends when one of the second starts.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "tbody", "tfoot"}}

#: Parts with at least this many different pages behind them are judged, and go below this importance.
LEAST_PAGES, LEAST_IMPORTANCE = 10, 0.3


@dataclass
class Part:
    """An element of the page: a hash of its path of tags and names, and whether it lies in the article or around it."""

    tag: str
    path: str
    article: bool
    around: bool
    plain: bool
    children: list[str] = field(default_factory=list)


def blocks(page: str) -> Iterator[tuple[Part, str]]:
    """Every block of text with the element that holds it, in page order."""
    open_parts = [Part("", "", False, False, False)]
    text: list[str] = []
    place = 0

    def block() -> Iterator[tuple[Part, str]]:
        words = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if words:
            yield open_parts[-1], words

    while True:
        mark = MARKUP.search(page, place)
        text.append(page[place:mark.start() if mark else len(page)])
        if not mark:
            break
        place, tag = mark.end(), (mark[2] or "").lower()
        if tag in RAW and not mark[1]:
            if not mark[3].endswith("/"):
                end = re.compile(rf"</{tag}\b[^>]*>", re.IGNORECASE).search(page, place)
                place = end.end() if end else len(page)
            continue
        if tag in ("br", "td", "th"):
            text.append(" ")
        if tag not in BLOCKS and tag != "button":
            continue
        yield from block()
        if mark[1]:
            if any(part.tag == tag for part in open_parts):
                while open_parts.pop().tag != tag:
                    pass
            continue
        if tag == "hr":
            continue
        if open_parts[-1].tag == "p" or tag in ENDED_BY.get(open_parts[-1].tag, ()):
            open_parts.pop()
        above = open_parts[-1]
        names = sorted({word for kind, *found in NAMES.findall(mark[3]) if kind.lower() != "id" or tag not in WORDED
                        for word in re.findall(r"[a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", "".join(found)).lower())})
        label = ".".join([tag, *names])
        article = above.article or tag in ("article", "main")
        named = tag not in HOLDERS and not AROUND.isdisjoint(names)
        around = above.around or tag in ASIDE or named or tag == "header" and not above.article
        above.children.append(label)
        path = xxhash.xxh3_64_hexdigest(f"{above.path}/{label}".encode("utf-8", "replace"))
        open_parts.append(Part(tag, path, article, around, not names and above.article))
    yield from block()


def part_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turns host and html into one row per text-bearing part of each page.

    ``body`` names the page by its longest part, ``content`` the part's text, and ``style`` the order
    of elements in it.
    """
    for batch in batches:
        rows: list[tuple[str, int, str, int, int]] = []
        for host, page in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            parts: dict[str, tuple[list[str], list[str]]] = {}
            for part, text in blocks(page or ""):
                texts, style = parts.setdefault(part.path, ([], []))
                texts.append(text)
                style += part.children
            joined = {path: "\n".join(texts) for path, (texts, _) in parts.items()}
            body = digest(max(joined.values(), key=len, default=""))
            rows += [(host, body, path, digest(text), digest(" ".join(parts[path][1]))) for path, text in joined.items()]
        columns = list(zip(*rows)) or [()] * 5
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64()))],
            ["host", "body", "path", "content", "style"])


def digest(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode("utf-8", "replace")) - (1 << 63)


def repeated_parts(pages: DataFrame) -> DataFrame:
    """For each host, the paths whose content and style hardly change from page to page.

    All pages of a host are laid over each other. The importance of a part is the entropy of its
    contents or of its styles, whichever is larger, where 1 means different on every page and 0 the
    same on all. Pages with the same body count once, so copies of an article don't make it repeat.
    """
    parts = pages.select("host", "html").mapInArrow(
        part_batches, "host string, body bigint, path string, content bigint, style bigint").dropDuplicates(["host", "body", "path"])
    views = parts.select("host", "path", F.posexplode(F.array("content", "style")).alias("view", "value"))
    counts = views.groupBy("host", "path", "view", "value").agg(F.count("*").alias("n"))
    n = F.sum("n")
    entropy = counts.groupBy("host", "path", "view").agg(
        n.alias("pages"), (1 - F.sum(F.col("n") * F.log("n")) / (n * F.log(n))).alias("importance")).where(f"pages >= {LEAST_PAGES}")
    weak = entropy.groupBy("host", "path").agg(F.max("importance").alias("importance")).where(f"importance < {LEAST_IMPORTANCE}")
    return weak.groupBy("host").agg(F.collect_list("path").alias("repeated"))


def main_text(page: str | None, repeated: set[str]) -> str:
    """The article of a page, block by block; all that is not around it if no article is marked."""
    found = [(part, text) for part, text in blocks(page or "") if not part.around]
    if any(part.article for part, _ in found):
        found = [(part, text) for part, text in found if part.article]
    own = [text for part, text in found if part.plain or part.path not in repeated]
    return "\n".join(own or [text for _, text in found])


def text_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(page, set(repeated or ())) for page, repeated in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(texts, pa.string())], ["id", "url", "text"])


def extracted(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """Every page with its main text: id, url, ``text`` and ``n_chars``.

    Blocks are joined by line breaks, white space inside a block is one space, and character references
    are decoded. Menus, headers, footers, sidebars, notices, adverts, forms and comments go by their
    elements and names, other parts when the host repeats them (see ``repeated_parts``). Plain
    paragraphs and headings of an article always stay.

    Null or empty pages have an empty text. Pages without a host are laid over each other as one site.
    Repeated rows are kept; other columns are ignored.
    """
    host = F.coalesce(F.lower(F.regexp_extract(F.col(url_column), "://([^/?#]*)", 1)), F.lit(""))
    pages = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"), F.col(html_column).alias("html"), host.alias("host"))
    repeated = small_enough(stored(repeated_parts(pages), "repeated-parts"), width=2_000)
    kind = pages.schema["id"].dataType.simpleString()
    return pages.join(repeated, "host", "left").select("id", "url", "html", "repeated").mapInArrow(
        text_batches, f"id {kind}, url string, text string").select(
        F.col("id").alias(id_column), F.col("url").alias(url_column), "text", F.char_length("text").cast("bigint").alias("n_chars"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page."""
    return extracted(load(spark, sf_dir, "pages"))
