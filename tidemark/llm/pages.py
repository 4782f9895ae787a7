"""Main text of web pages by wrapper induction.

Pages of one host share a template. A few pages of each host are aligned by simple tree matching:
aligned nodes with equal text are template, and what varies fills its slots. The innermost container
that holds all of the varying text is the host's content slot. On every page of the host, the text in
that slot is taken, apart from parts that never belong to an article, such as menus or adverts.
Everything else in the slot stays, also what other pages repeat.
"""

from __future__ import annotations

import html
import json
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.batches import text_slices, texts_of

#: Pages of a host that are aligned.
SAMPLE_PAGES = 4

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|iframe|svg|title)\b.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*+(?:"[^"]*"|'[^']*')|[^>])*+)>|<[!?][^>]*>|[^<]+|<""",
    re.S | re.I,
)
ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements that start a new block of text.
BLOCKS = set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody tfoot thead tr ul".split()
)
CONTAINERS = set("article body div main section table tbody td".split())
# A start tag on the left ends an open element on the right.
ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "td": ("td", "th"), "th": ("td", "th")}
# What an article never includes, by element, and by words in its class, id or role.
NOISE_TAGS = set("nav footer aside form button select menu dialog".split())
NOISE_NAMES = set(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments cookie cookies disqus footer "
    "masthead menu nav navbar navigation newsletter notice notices pagination popup promo promoted related replies "
    "share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
# Elements whose names tell about the page or the article, such as "has-sidebar" or "no-comments", not about what they are.
NEVER_NOISE = set("html body main article h1 h2 h3 h4 h5 h6".split())
WORDS = re.compile(r"[a-z]+")
# Words that turn a name round, as in "ad-free".
NEGATIONS = set("free has no non with without".split())
# Where an article starts. What is open there wraps it, so a form or a name around it doesn't make it noise.
ARTICLE_TAGS = set("article main h1".split())
# Elements are compared down to this depth; deeper ones count as part of the last.
DEEPEST = 48


def is_noise_name(tag: str, names: str) -> bool:
    """Whether a class, id or role names a part that no article has. A paragraph must bear just that name."""
    for name in names.split():
        words = WORDS.findall(name)
        if NOISE_NAMES.intersection(words if tag != "p" else [name]) and not NEGATIONS.intersection(words):
            return True
    return False


def read_blocks(page: str) -> Iterator[tuple[tuple[str, ...], bool, str]]:
    """(path, noise, text) for each block of text, in page order.

    The path names the elements around a block from the outside in, each with its class.
    """
    path: list[tuple[str, str, bool]] = []
    text: list[str] = []
    started = False

    def flush():
        words = " ".join("".join(text).split())
        text.clear()
        if words:
            yield tuple(n for _, n, _ in path), bool(path) and path[-1][2], words

    for token in TOKEN.finditer(page):
        close, tag, rest = token[2], token[3], token[4]
        if tag is None:
            if token[0][0] != "<" or token[0] == "<":
                text.append(html.unescape(token[0]))
            continue
        tag = tag.lower()
        if tag == "br" or tag in ("td", "th"):
            text.append(" ")
        if tag in BLOCKS:
            yield from flush()
        if close:
            open_tags = [t for t, _, _ in path]
            if tag in open_tags:
                del path[len(open_tags) - 1 - open_tags[::-1].index(tag) :]
            continue
        if tag in VOID or (tag not in BLOCKS and tag not in CONTAINERS and not ATTRIBUTE.search(rest)):
            continue
        ended = ("p", *ENDS.get(tag, ())) if tag in BLOCKS else ENDS.get(tag, ())
        for n in range(len(path) - 1, -1, -1):
            if path[n][0] in ended:
                yield from flush()
                del path[n:]
                break
            if path[n][0] in CONTAINERS or path[n][0] in ("ul", "ol", "dl"):
                break
        names = {k.lower(): html.unescape(v.strip("\"'")).lower() for k, v in ATTRIBUTE.findall(rest)}
        # A header belongs to an article only inside it.
        outside = tag == "header" and not any(t in ("article", "main") for t, _, _ in path)
        named = tag not in NEVER_NOISE and any(is_noise_name(tag, v) for v in names.values())
        noise = outside or tag in NOISE_TAGS or named
        if tag in ARTICLE_TAGS and not started and not any(t in NOISE_TAGS - {"form"} or t == "header" for t, _, _ in path):
            started, path = True, [(t, n, False) for t, n, _ in path]
        # Numbers tell one article's element from the next one's.
        kind = re.sub(r"\d+", "0", names.get("class", ""))
        path.append((tag, f"{tag}.{kind}", noise or (bool(path) and path[-1][2])))
    yield from flush()


def tree_of(page: str) -> list:
    """A page as nested [name, digest and length of its text, children]; noise is left out."""
    root = ["", [], []]
    for path, noise, text in read_blocks(page):
        node = root
        if noise:
            continue
        for name in path[:DEEPEST]:
            if not node[2] or node[2][-1][0] != name or name.split(".")[0] not in CONTAINERS | {"html"}:
                node[2].append([name, [], []])
            node = node[2][-1]
        node[1].append([zlib.crc32(text.encode()), len(text)])
    return root


def align(a: list, b: list) -> tuple[int, list[tuple[list, list]]]:
    """Simple tree matching: the largest number of nodes matched in order, and the matched pairs."""
    if a[0] != b[0]:
        return 0, []
    best = [[(0, [])] * (len(b[2]) + 1)]
    for x in a[2]:
        row = [(0, [])]
        for j, y in enumerate(b[2]):
            count, pairs = align(x, y)
            options = [best[-1][j + 1], row[j]]
            if count:
                options.append((best[-1][j][0] + count, [best[-1][j][1], pairs]))
            row.append(max(options, key=lambda o: o[0]))
        best.append(row)
    count, pairs = best[-1][-1]
    return count + 1, [(a, b), pairs]


def content_slot(trees: list[list]) -> list[str]:
    """The path of the innermost container with all of the text that varies."""
    first, constant = trees[0], {}
    for other in trees[1:]:
        stack = [align(first, other)[1]]
        while stack:
            x = stack.pop()
            if isinstance(x, tuple):
                if x[0][1] and x[0][1] == x[1][1]:
                    constant[id(x[0])] = constant.get(id(x[0]), 0) + 1
            else:
                stack += x

    def varying(node: list) -> int:
        own = 0 if len(trees) > 1 and constant.get(id(node)) == len(trees) - 1 else sum(n for _, n in node[1])
        return own + sum(map(varying, node[2]))

    node, path, whole = first, [], varying(first)
    while True:
        inner = [x for x in node[2] if x[0].split(".")[0] in CONTAINERS | {"html"} and varying(x) >= max(whole, 1)]
        if not inner:
            return path
        node = inner[0]
        path.append(node[0])


def host_templates(pages: DataFrame) -> DataFrame:
    """(host, slot): the content slot of every host, learned from the pages of lowest digest."""

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chosen: dict[str, list[tuple[int, str]]] = {}
        for batch in batches:
            for host, page in zip(batch.column("host").to_pylist(), texts_of(batch, "html")):
                mine = chosen.setdefault(host, [])
                digest = zlib.crc32(page.encode())
                if len(mine) < SAMPLE_PAGES or digest < mine[-1][0]:
                    mine.append((digest, json.dumps(tree_of(page))))
                    mine.sort()
                    del mine[SAMPLE_PAGES:]
        rows = [(host, *x) for host, mine in chosen.items() for x in mine]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["host", "digest", "tree"])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = [json.dumps(content_slot([json.loads(t) for t in trees])) for trees in batch.column("trees").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("host"), pa.array(slots, pa.string())], ["host", "slot"])

    # Each task passes on at most SAMPLE_PAGES pages of a host, so a group stays small.
    found = pages.select("host", "html").mapInArrow(sample, "host string, digest long, tree string").groupBy("host").agg(
        F.slice(F.array_sort(F.collect_set(F.struct("digest", "tree"))), 1, SAMPLE_PAGES).alias("trees")
    )
    return found.select("host", F.col("trees.tree").alias("trees")).mapInArrow(learn, "host string, slot string")


def article_text(page: str, slot: list[str]) -> str:
    """The text of a page's content slot, or of the whole page if it has no such slot."""
    blocks = [(path, text) for path, noise, text in read_blocks(page) if not noise]
    inside = [text for path, text in blocks if list(path[: len(slot)]) == slot]
    return "\n\n".join(inside or [text for _, text in blocks])


def extract_articles(pages: DataFrame, key: str = "page_id", url: str = "url", markup: str = "html") -> DataFrame:
    """The main text of every page: page_id, url, text, with its blocks parted by an empty line.

    A null or empty page has an empty text. Pages without a host form a group of their own. Repeated rows get the
    same text, a null key stays null, and other columns are left out.
    """
    host = F.coalesce(F.lower(F.regexp_extract(F.col(url), r"^[a-zA-Z]+://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))
    pages = pages.select(F.col(key).alias("page_id"), F.col(url).alias("url"), F.col(markup).alias("html"), host.alias("host"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "html"):
            slots = [json.loads(s or "[]") for s in batch.column("slot").to_pylist()]
            texts = [article_text(p, s) for p, s in zip(texts_of(batch, "html"), slots)]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return pages.join(host_templates(pages), "host", "left").select("page_id", "url", "html", "slot").mapInArrow(
        run, "page_id long, url string, text string"
    )


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The article of every web page, with its length."""
    return extract_articles(spark.read.parquet(f"{tables}/pages.parquet")).withColumn("n_chars", F.length("text").cast("long"))
