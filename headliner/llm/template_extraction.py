"""Main text of web pages, found through the template that a host's pages share.

The elements of a page are its tokens, told apart by their path.  Tokens that
occur equally often on every page of a host share an occurrence vector and
form an equivalence class.  Classes that are large, frequent and lie inside one
another make up the host's template; what pages put between its elements fills
its slots.  The slot with the most running text is the article.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headliner.llm.tables import read_corpus, small_side
from headliner.session import checkpoint_dir

MIN_CLASS = 3  # elements that must share an occurrence vector
MIN_SUPPORT = 0.5  # share of the host's pages on which a class must occur
MAX_HOSTS_SENT = 20_000  # templates, a short path each, that may go to every task

# Elements that never hold an article's text.
ASIDE_TAGS = frozenset("head script style noscript template nav footer aside form button select textarea iframe object "
                       "svg canvas audio video dialog menu".split())
# Words in an element's class, id or role that name menus, notices, adverts or reader comments.
ASIDE_WORDS = frozenset("ad ads advert adverts advertisement sponsor sponsored promo banner cookie cookies consent notice "
                        "popup modal newsletter subscribe social share sharing related recommended sidebar menu nav navbar "
                        "navigation breadcrumb breadcrumbs pagination comment comments disqus replies footer header "
                        "masthead login signup search widget toolbar copyright contentinfo complementary".split())
# In a class name with one of these words, others tell of the page's layout: "has-sidebar", "no-comments".
LAYOUT_WORDS = frozenset("has no with without".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCK_TAGS = frozenset("address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure "
                       "footer form h1 h2 h3 h4 h5 h6 header hr li main nav ol p pre section summary table tbody "
                       "tfoot thead tr ul".split())
SPACING_TAGS = frozenset(["br", "td", "th"])
# What a start tag closes when it is still open, and the elements at which the search for it ends.
CLOSES = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
          "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr"}), "th": ({"td", "th"}, {"tr"}),
          "option": ({"option"}, {"select"})}

_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|iframe|svg)\b.*?(?:</\1\s*>|\Z)
                         |<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+|[^>]*)>|<[!?/][^>]*>""",
                     re.VERBOSE | re.DOTALL | re.IGNORECASE)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
_WORD = re.compile(r"[a-z]+")
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none""", re.IGNORECASE)


class _Element:
    __slots__ = ("tag", "parent", "path", "outside", "named_aside", "aside", "link", "chars")

    def __init__(self, tag: str, attributes: str, parent: _Element | None):
        names = " ".join(m.strip("\"'") for m in _NAMES.findall(attributes)).lower() if attributes else ""
        words = _WORD.findall(names)
        label = ".".join([tag, *words])
        self.tag, self.parent, self.path, self.chars = tag, parent, f"{parent.path}>{label}" if parent else label, 0
        # a header inside an article holds its title
        page_header = tag == "header" and not (parent and re.search(r"(^|>)(article|main)\b", parent.path))
        self.outside = bool((parent and parent.outside) or tag in ASIDE_TAGS or page_header
                            or (attributes and _HIDDEN.search(attributes)))
        self.named_aside = tag != "body" and any(
            not ASIDE_WORDS.isdisjoint(own) and LAYOUT_WORDS.isdisjoint(own) for own in map(_WORD.findall, names.split()))
        self.link = tag == "a" or bool(parent and parent.link)


def _keep_wrappers(events: list[tuple[str, _Element | None, str]]) -> None:
    """Names such as "content-sidebar-wrap" don't set aside what holds the page's article.

    That is an element around the first ``article`` or ``main`` that has at
    least half of the page's running text.
    """
    first = next((e for kind, e, _ in events if kind == "open" and e.tag in ("article", "main") and not e.outside), None)
    around, above = [], first and first.parent
    while above:
        around.append(above)
        above = above.parent
    if first is None or first.named_aside or not any(e.named_aside for e in around):
        return
    total = 0
    for kind, element, run in events:
        if kind == "text" and element and not element.outside and not element.link:
            element.chars += len(run.strip())
            total += len(run.strip())
    for kind, element, _ in reversed(events):  # what is inside an element opens after it
        if kind == "open" and element.parent:
            element.parent.chars += element.chars
    for element in around:
        if 2 * element.chars >= total > 0:
            element.named_aside = False


def walk(page: str) -> list[tuple[str, _Element | None, str]]:
    """A page as events: ("open", element, ""), ("text", element, run) and ("break" or "space", None, "")."""
    events = list(_events(page))
    _keep_wrappers(events)
    for kind, element, _ in events:
        if kind == "open":
            element.aside = element.outside or element.named_aside or bool(element.parent and element.parent.aside)
    return events


def _events(page: str) -> Iterator[tuple[str, _Element | None, str]]:
    stack: list[_Element] = []
    at = 0

    def close(targets: set[str], stops: set[str]) -> None:
        for i in range(len(stack) - 1, -1, -1):
            if stack[i].tag in targets:
                del stack[i:]
                return
            if stack[i].tag in stops:
                return

    for m in _MARKUP.finditer(page):
        if m.start() > at:
            yield "text", stack[-1] if stack else None, page[at:m.start()]
        at = m.end()
        if not (tag := (m[3] or "").lower()):
            continue
        if tag in BLOCK_TAGS:
            yield "break", None, ""
        elif tag in SPACING_TAGS:
            yield "space", None, ""
        if m[2]:
            close({tag}, set() if tag in BLOCK_TAGS else {"table", "article", "body"})
        else:
            if tag in BLOCK_TAGS:
                close({"p"}, {"table", "button", "article", "body"})
            if tag in CLOSES:
                close(*CLOSES[tag])
            element = _Element(tag, m[4], stack[-1] if stack else None)
            yield "open", element, ""
            if tag not in VOID_TAGS:
                stack.append(element)
    if at < len(page):
        yield "text", stack[-1] if stack else None, page[at:]


def _inside(path: str, region: str) -> bool:
    return path == region or path.startswith(region + ">")


def extract(page: str | None, region: str | None) -> str:
    """The text of the page's elements at the path ``region``, blocks joined by empty lines.

    A page without text there, as its layout is another, gives the text of
    its ``article`` or ``main`` element, else of the whole body.
    """
    if not page:
        return ""
    found: dict[str, list[list[str]]] = {"region": [[]], "article": [[]], "all": [[]]}
    for kind, element, run in walk(page):
        if kind == "text" and not (element and element.aside):
            path, run = element.path if element else "", html.unescape(run)
            found["all"][-1].append(run)
            if re.search(r"(^|>)(article|main)\b", path):
                found["article"][-1].append(run)
            if region and _inside(path, region):
                found["region"][-1].append(run)
        elif kind in ("break", "space"):
            for blocks in found.values():
                blocks.append([]) if kind == "break" and blocks[-1] else blocks[-1].append(" ")
    for blocks in found.values():
        if text := "\n\n".join(t for b in blocks if (t := " ".join("".join(b).split()))):
            return text
    return ""


PATH_FIELDS = "host string, path string, vector_a long, vector_b long, pages long, occurrences long, chars long"


def _mix(page: int, count: int, seed: int) -> int:
    x = (page * 0x9E3779B97F4A7C15 + count * 0xC2B2AE3D27D4EB4F + seed) & (1 << 64) - 1
    x = (x ^ x >> 31) * 0xD6E8FEB86659FD93 & (1 << 64) - 1
    return x >> 34


def _count_paths(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up each path's occurrence vector, as two sums of hashed (page, count), and its own running text."""
    total: dict[tuple[str, str], list[int]] = {}

    def flush() -> pa.RecordBatch:
        rows = [(*key, *values) for key, values in total.items()]
        total.clear()
        names = [f.split()[0] for f in PATH_FIELDS.split(", ")]
        kinds = [pa.string()] * 2 + [pa.int64()] * 5
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], names)

    for batch in batches:
        for host, key, page in zip(*(batch.column(c).to_pylist() for c in ("host", "key", "html"))):
            own: dict[str, list[int]] = {"": [1, 0]}
            for kind, element, run in walk(page):
                if kind == "open":
                    own.setdefault(element.path, [0, 0])[0] += 1
                elif kind == "text" and element and not element.aside and not element.link:
                    own[element.path][1] += len(run.strip())
            for path, (count, chars) in own.items():
                sums = total.setdefault((host, path), [0] * 5)
                for i, x in enumerate((_mix(key, count, 1), _mix(key, count, 2), 1, count, chars)):
                    sums[i] += x
        if len(total) > 200_000:
            yield flush()
    yield flush()


def _container(slot: str) -> str:
    """The element that holds a slot's whole article: its ``article`` or ``main``, else what is around its paragraphs."""
    parts = slot.split(">")
    tags = [p.split(".")[0] for p in parts]
    for i in range(len(tags) - 1, -1, -1):
        if tags[i] in ("article", "main"):
            return ">".join(parts[:i + 1])
    while len(parts) > 1 and tags[len(parts) - 1] not in ("div", "section", "td", "body"):
        parts.pop()
    return ">".join(parts)


def _deduce(paths: pd.DataFrame) -> pd.DataFrame:
    """Nest a host's valid classes into a template and name the slot with the most running text."""
    pages = int(paths.loc[paths["path"] == "", "pages"].max())
    paths = paths[paths["path"] != ""]
    once = paths[(paths["occurrences"] == paths["pages"]) & (paths["pages"] >= MIN_SUPPORT * pages)]
    size = once.groupby(["vector_a", "vector_b"])["path"].transform("size")
    template: set[str] = set()
    for path in sorted(once.loc[size >= MIN_CLASS, "path"], key=lambda p: p.count(">")):
        parent = path.rpartition(">")[0]
        if not parent or parent in template:
            template.add(path)
    slots: dict[str, int] = {}
    for path, chars in zip(paths["path"], paths["chars"]):
        while path and path not in template:
            path = path.rpartition(">")[0]
        slots[path] = slots.get(path, 0) + int(chars)
    region = _container(max(slots, key=lambda p: (slots[p], p), default=""))
    return pd.DataFrame({"host": [paths["host"].iloc[0]], "region": [region or None]}) if len(paths) else pd.DataFrame(
        {"host": pd.Series(dtype=str), "region": pd.Series(dtype=str)})


def article_regions(pages: DataFrame) -> DataFrame:
    """The path of the article in each host's template, from columns host, key (a number per page) and html."""
    counted = pages.where("html IS NOT NULL").mapInArrow(_count_paths, PATH_FIELDS)
    sums = [F.sum(c).alias(c) for c in ("vector_a", "vector_b", "pages", "occurrences", "chars")]
    frequent = counted.groupBy("host", "path").agg(*sums)
    return frequent.groupBy("host").applyInPandas(_deduce, "host string, region string")


def extract_articles(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
                     html_col: str = "html") -> DataFrame:
    """The main text of every page.

    A null page, or one without text, gives an empty text.  Pages without a
    host share one template.  Repeated rows stay; other columns are ignored.
    Returns page_id, url, text and n_chars.
    """
    checkpoint_dir(pages.sparkSession)
    host = F.coalesce(F.lower(F.regexp_extract(url_col, r"^\w+://([^/?#:]+)", 1)), F.lit(""))
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"),
                        host.alias("host"))
    regions = article_regions(rows.select("host", F.shiftrightunsigned(F.xxhash64("page_id"), 1).alias("key"), "html"))
    placed = rows.join(small_side(regions.checkpoint(), MAX_HOSTS_SENT), "host", "left")

    @F.pandas_udf("string")
    def text_of(htmls: pd.Series, regions: pd.Series) -> pd.Series:
        return pd.Series([extract(h if isinstance(h, str) else None, r if isinstance(r, str) else None)
                          for h, r in zip(htmls, regions)], dtype=object)

    return placed.select("page_id", "url", text_of("html", "region").alias("text")).withColumn(
        "n_chars", F.length("text").cast("long"))


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every page."""
    return extract_articles(read_corpus(spark, data_dir, "pages"))
