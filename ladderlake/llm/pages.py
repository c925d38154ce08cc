"""Main text of web pages, with each host's page template deduced from its own pages.

A token is an element with its place in the page, or a piece of text with the place it stands in.
Its occurrence vector says how often each page of the host has it. Tokens with equal vectors form an
equivalence class. A text that shares the class of the element around it comes with that element on
every page: it belongs to the template, nested where the element is. What stands elsewhere are the
slots. Vectors are compared by fingerprints that add up over pages, so no host, however large, is
gathered in one place.

The main text is all that stands in `article` or `main` where a page has them, repeated or not: pages
of a host may be copies of one article. Otherwise it is the slots in the element that holds most text
on the host. Menus, headers, footers, sidebars, notices, adverts,
forms, comments and scripts are told by element and class names.

A tag whose quotes are never closed ends at the next '>', and one that is never closed at the end of
the page. Null and empty pages have an empty text. Repeated rows are treated alike. A page without a host is
read without a template. Other columns are kept; `text` and `n_chars` are replaced.
"""

import html
import re
from collections import Counter, defaultdict
from functools import lru_cache

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F, types as T

from .frames import map_batches, set_apart, settled
from .lists import HOST

# Texts count as parts of a template when the host has at least this many pages with their element.
LEAST_PAGES = 10

SKIPPED = r"<!--.*?(?:-->|\Z)|<(script|style|title|textarea|noscript|template|svg|iframe|object|select)\b.*?(?:</\1\s*>|\Z)"
REST = r"<(?:[!?]|/(?![a-zA-Z]))[^>]*(?:>|\Z)|([^<]+|<(?![a-zA-Z/]))"
TOKEN = re.compile(SKIPPED + r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']|"[^"]*"|'[^']*')*+)>|""" + REST + "|(?P<open><)", re.S | re.I)
# For what follows a tag whose quotes are never closed: tags end at the next '>'.
UNQUOTED = re.compile(SKIPPED + r"|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)(?:>|\Z)|" + REST, re.S | re.I)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
LEFT_OUT = set("nav footer aside form button head menu dialog".split())
# Elements nested deeper than this share the place of the one around them.
DEEPEST = 64
# In an article, a class, id or role tells of another part if it has one of these words and no others than these and the next.
PART_NAMES = set("""ad ads advert adverts advertisement advertorial sponsor sponsored banner promo promotion popup modal nav navbar navigation
    menu breadcrumb breadcrumbs sidebar footer cookie cookies consent notice notices alert newsletter subscribe subscription share sharing social
    related recommended comment comments commentlist replies respond disqus login search pagination pager skip""".split())
PART_WORDS = set("""a area article articles bar block body bottom box button buttons container content entry form group icons inline inner item items
    left link links list main media news page post posts right section signup site slot stories story text thread to top unit user widget wrap wrapper""".split())
WORDS = re.compile(r"[^\W\d_]+")
# Words in a class, id or role that name a part of the page other than its main text.
NAMED = re.compile(r"(?:^|[-_\s])(?:ads?|adverts?|advertisement|sponsor(?:ed)?|banner|promo|popup|modal|nav|navbar|navigation|menu|breadcrumbs?|sidebar|footer|cookies?|consent|notice|alert|newsletter|subscribe|share|sharing|social|related|recommended|comments?|commentlist|replies|respond|disqus|login|search|pagination|pager|skip)(?:$|[-_\s\d])", re.I)
# Words that do so around an article only; inside it they name its title or its building blocks.
NAMED_OUTSIDE = re.compile(r"(?:^|[-_\s])(?:side|widget|masthead|header)(?:$|[-_\s\d])", re.I)
# Names such as has-sidebar tell how a part is laid out, not what it is.
LAYOUT = re.compile(r"(?:^|(?<=\s))(?:has|no|with|without)[-_]\S+", re.I)
# Whole names of comment lists and of adverts and teasers: articles in them are not the page's own.
PARTS = r"(?:[-_](?:list|area|section|thread|body|content|text|item|box|form|inner|wrap(?:per)?|container|slot|unit|posts?|articles?|stories|\d+))*(?=\s|$)"
COMMENTS = re.compile(r"(?:^|\s)(?:(?:[a-z]+[-_])?(?:comments|replies)|comment|commentlist|reply|disqus)" + PARTS, re.I)
ADVERTS = re.compile(r"(?:^|\s)(?:ads?|adverts?|advertisement|sponsored|promo|related|recommended|sidebar)" + PARTS, re.I)
# A form that holds such elements is a frame around the page.
FORM_END = re.compile(r"</?form\b", re.I)
PAGE_PARTS = re.compile(r"<(?:article|main|nav|header|footer|h1)\b", re.I)


def frames_page(page: str, start: int) -> bool:
    """Whether the form whose content starts here stands around parts of the page."""
    end = FORM_END.search(page, start)
    return PAGE_PARTS.search(page, start, end.start() if end else len(page)) is not None


def tokens_of(page: str):
    """Matches for the tags and texts of a page in order, in time that grows with its length alone."""
    for m in TOKEN.finditer(page):
        if m["open"]:
            yield from UNQUOTED.finditer(page, m.start())
            return
        yield m


@lru_cache(4096)
def names_part(called: str) -> bool:
    """Whether a class or id consists of words that name a part other than main text, as related-links does, unlike related-work."""
    words = [set(WORDS.findall(x)) for x in called.lower().split()]
    return any(x & PART_NAMES and x <= PART_NAMES | PART_WORDS for x in words)


def text_blocks(page: str) -> tuple[list[tuple[str, bool, str]], Counter]:
    """The blocks (place, in article, text) outside left-out parts, and how often each place opens."""
    blocks, places, parts = [], Counter(), []
    # Name, left out, in a part whose articles are left out too, in article, place.
    open_: list[tuple[str, bool, bool, bool, str]] = [("", False, False, False, "")]

    def close() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text and not open_[-1][1]:
            blocks.append((open_[-1][4], open_[-1][3], text))

    for m in tokens_of(page):
        _, end, name, attributes, text = m.groups()[:5]
        if text is not None:
            parts.append(text)
            continue
        if name is None:
            continue
        name = name.lower()
        if name in INLINE:
            continue
        close()
        if end:
            if any(x[0] == name for x in open_):
                while open_.pop()[0] != name:
                    pass
            continue
        if name in VOID:
            continue
        if name in ("p", "li", "td", "th", "tr", "dt", "dd", "option") and open_[-1][0] == name:
            open_.pop()
        _, out, beside, within, place = open_[-1]
        called = " ".join(a or b or c for a, b, c in NAMES.findall(attributes))
        main = name in ("article", "main")
        named = LAYOUT.sub("", called) if called else ""
        if main:
            # An article starts afresh, whatever the layout around it is called.
            out = beside = beside or bool(COMMENTS.search(named))
        elif name not in ("html", "body"):
            if (name in LEFT_OUT and not (name == "form" and frames_page(page, m.end())) or (name == "header" and not within)
                    or named and (names_part(named) if within or name == "p" else NAMED.search(named) or NAMED_OUTSIDE.search(named))):
                out = True
                beside = beside or name == "aside" or bool(COMMENTS.search(named) or ADVERTS.search(named))
        if name != "p" and len(open_) < DEEPEST:
            place = f"{place}>{name}.{called}" if called else f"{place}>{name}"
            places[place] += 1
        open_.append((name, out, beside, within or main, place))
    close()
    return blocks, places


def _number(*parts) -> int:
    return xxhash.xxh3_64_intdigest("\0".join(map(str, parts)).encode("utf-8", "replace")) >> 2


def deduce_templates(pages: DataFrame) -> DataFrame:
    """(host, fixed, richest): hashes of the texts in a host's template, and its richest place.

    `pages` has host, page_id and html.
    """
    def tokens(batches):
        for batch in batches:
            # For each host and token: pages, and two sums that make up the vector's fingerprint.
            seen = defaultdict(lambda: [0, 0, 0, 0])
            for host, page_id, page in zip(*(batch.column(c).to_pylist() for c in ("host", "page_id", "html"))):
                blocks, places = text_blocks(page)
                texts, size = Counter((place, text) for place, _, text in blocks), Counter()
                for (place, text), n in texts.items():
                    size[place] += n * len(text)
                for key, n, chars in [*((("", p), n, size[p]) for p, n in places.items()), *(((p, _number(p, t)), n, 0) for (p, t), n in texts.items())]:
                    x, mark = seen[host, *key], _number(page_id, n)
                    x[0] += 1
                    x[1] += mark & 0xFFFFFFFF
                    x[2] ^= mark
                    x[3] += chars
            rows = [(host, place or None, str(token), *x) for (host, place, token), x in seen.items()]
            columns = list(zip(*rows)) or [[]] * 7
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, [pa.string()] * 3 + [pa.int64()] * 4)], names=["host", "place", "token", "n", "a", "b", "chars"])

    vectors = (pages.filter("host IS NOT NULL AND html IS NOT NULL").select("host", "page_id", "html")
               .mapInArrow(tokens, "host string, place string, token string, n long, a long, b long, chars long")
               .groupBy("host", "place", "token").agg(F.sum("n").alias("n"), F.sum("a").alias("a"), F.bit_xor("b").alias("b"), F.sum("chars").alias("chars"))
               .filter((F.col("n") >= LEAST_PAGES) | F.col("place").isNull()))
    vectors = settled(vectors)
    elements = vectors.filter("place IS NULL").select("host", F.col("token").alias("place"), "n", "a", "b", "chars")
    fixed = (vectors.filter("place IS NOT NULL").select("host", "place", "token", "n", "a", "b")
             .join(elements.drop("chars"), ["host", "place", "n", "a", "b"])
             .groupBy("host").agg(F.collect_set(F.col("token").cast("long")).alias("fixed")))
    richest = elements.groupBy("host").agg(F.max_by("place", F.struct("chars", "place")).alias("richest"))
    return richest.join(fixed, "host", "left")


def main_text(page: str | None, fixed: set[int], richest: str | None) -> str:
    """The page's article, or else the slots that hold its content, joined by spaces."""
    blocks, _ = text_blocks(page or "")
    article = [text for _, within, text in blocks if within]
    if article:
        return " ".join(article)
    held = [x for x in blocks if richest and x[0].startswith(richest)] or blocks
    # A page that is all template, such as one of a host's many copies of a page, keeps its text.
    slots = [x for x in held if _number(x[0], x[2]) not in fixed] if fixed else held
    return " ".join(text for _, _, text in slots or held)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """`pages` (page_id, url, html) with `text` and its length in code points; html is left out."""
    pages, given = set_apart(pages, ["page_id", "url", "html"], ["html", "text", "n_chars"])
    pages = pages.withColumn("host", F.lower(F.nullif(F.regexp_extract("url", HOST, 1), F.lit(""))))
    # Settled, so that Spark knows its size: it is broadcast if small, and joined by host otherwise.
    joined = pages.join(settled(deduce_templates(pages)), "host", "left")

    def build():
        def work(batch):
            texts = [main_text(page, set(fixed or ()), richest) for page, fixed, richest in zip(*(batch.column(c).to_pylist() for c in ("html", "fixed", "richest")))]
            return [pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]

        return work

    return map_batches(joined, [T.StructField("text", T.StringType()), T.StructField("n_chars", T.LongType())], build, replace=["html", "fixed", "richest", "host"]).select(*given, "text", "n_chars")
