"""Main text of web pages with a site style tree.

Pages of one host share templates. Their element trees are merged into one
style tree: a node is a path of tags, classes and places among like siblings.
Names with digits, and those of the elements around the whole text,
often belong to one page and are left out.
For each node, two entropies over all texts of the host tell how much it
varies: that of its presentation (the sequence of child tags) and that of its
content (the text). A page that lacks the node counts as one that differs.
A branch that looks and reads the same on nearly every page is template, not
text, and is cut from the pages where it reads so. So is one that looks the same
and whose text comes from a stock, like adverts in turn: it may differ from page to
page, but nearly always recurs on others.

Copies of one text count once, or a story that fills many pages of a host would
pass for its template. Pages carry the same text if their longest block agrees.
Blocks that most pages share are left out of this, unless a page has little
else: then they are its text.

All blocks of a page are in the tree, menus and footers too. A list of links
counts as the same wherever it is about as long, since its words may change.
Names are a prior: an element that declares a template role by tag, class or ARIA
role (navigation, adverts, forms, reader comments and so on) is cut even where the
tree is unsure, as on hosts with few pages. ``names=False`` leaves all to the tree.
What ``article`` or ``main`` encloses is text by declaration, which doubles its
importance: a branch in there must be the same on more pages to be cut. Text
outside of them stays too if it is important, as a page may enclose only a teaser.
In there, names are weaker signs, since ids are often made from headings: a block
that is named like template is cut if the tree shows that blocks of this name and
place recur on the host. If the tree knows too little, only whole names count.

Character references are decoded, white space inside a block becomes one
blank, and blocks are joined by two line feeds. Defined results: null, empty
and text-free pages give an empty text; a page without a readable host shares
its tree with the others of that kind; on a host with one or two different texts
nothing counts as template; an empty table gives an empty result.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from hashlib import blake2b
from html import unescape
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldflow.llm.storage import stored
from fieldflow.sources.tables import read_table

IMPORTANCE = 0.3
TEXT_ROOT_WEIGHT = 2
# Fewer different texts do not tell what a host repeats.
LEAST_TEXTS = 3
# Named blocks recur if they are on two texts and on this share of a host's texts, other contents if on SEVERAL.
RECURS, SEVERAL = 0.01, 3
# A page with a smaller share of text of its own is a copy.
OWN_SHARE = 1 / 3
# What makes a branch a list of links: their number and share of the text.
MANY_LINKS, LINK_SHARE = 3, 0.9
# A block's number is its length, then so many bits of its digest: the largest number is the longest block.
DIGEST_BITS = 43
TREE_SCHEMA = "host string, page long, blocks array<long>, named array<long>, " \
              "nodes array<struct<path:long,in_text:boolean,look:long,content:long>>"

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title noscript template iframe".split())
# Tags that begin and end a block of text.
BLOCKS = frozenset("""address article aside blockquote body dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody tfoot thead tr
    ul""".split())
BRANCHES = frozenset("""div section table ul ol dl p header h1 h2 h3 h4 h5 h6 span center td nav footer aside form
    dialog""".split())
UNSEEN = frozenset("head svg object canvas".split())
TEXT_ROOTS = frozenset("article main".split())
WHOLE_PAGE = TEXT_ROOTS | {"html", "body"}
TEMPLATE_TAGS = frozenset("nav footer aside form button select dialog menu".split())
# Words in class names, ids and roles that declare a template role.
TEMPLATE_WORDS = frozenset("""ad ads advert adverts advertisement sponsored promo banner cookie cookies consent notice
    notices popup modal newsletter subscribe comment comments disqus respond sidebar menu nav navbar navigation
    breadcrumb breadcrumbs footer masthead share sharing social related widget toolbar pagination pager login signup
    contentinfo complementary search dialog alert""".split())
# Words that make such a name mean something else, as in "with-sidebar".
NEUTRAL_WORDS = frozenset("with has no without content main page body wrapper container layout".split())

# A tag with quoted values, which may hold ">", and one whose quotes do not match.
_QUOTED = r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*"|'[^']*')*+)>"""
_LOOSE = r"""<(/?)([a-zA-Z][^\s/>]*)([^>]*)>|<[!?/][^>]*>"""
_TOKEN = re.compile(f"<!--.*?(?:-->|\\Z)|{_QUOTED}|{_LOOSE}", re.S)
_LOOSE_TOKEN = re.compile(f"<!--.*?(?:-->|\\Z)|(?!)()()()|{_LOOSE}", re.S)
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_HIDDEN = re.compile(r"""\shidden(?=[\s=/]|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.I)


@dataclass
class Node:
    tag: str
    path: int
    first_block: int
    unseen: bool = False
    template: bool = False
    text_root: bool = False
    link: bool = False
    named_template: str = ""
    children: list[str] = field(default_factory=list)
    named: dict[str, int] = field(default_factory=dict)


@dataclass
class Branch:
    """A part of the tree that holds the blocks from ``first`` to before ``end``."""

    path: int
    in_text: bool
    look: str
    first: int
    end: int


@dataclass
class Page:
    """Text blocks in order, with the characters and number of links in each, and
    the branches that hold them. ``declared`` are the ranges of blocks in elements
    that declare a template role; ``named`` are blocks of text that are named like
    template: (path, "whole" or "word", first block, end block)."""

    blocks: list[str] = field(default_factory=list)
    links: list[tuple[int, int]] = field(default_factory=list)
    branches: list[Branch] = field(default_factory=list)
    declared: list[tuple[int, int]] = field(default_factory=list)
    named: list[tuple[int, str, int, int]] = field(default_factory=list)


def names_of(attributes: str) -> list[tuple[str, str]]:
    """All classes, ids and roles, each with its attribute."""
    return [(kind.lower(), name) for kind, *values in _NAMES.findall(attributes) for name in "".join(values).split()]


def has_template_word(name: str) -> bool:
    words = set(re.split(r"[-_:]+", re.sub(r"(?<=[a-z])(?=[A-Z])", "-", name).lower()))
    return bool(words & TEMPLATE_WORDS and not words & NEUTRAL_WORDS)


def named_template(tag: str, attributes: str) -> str:
    """How an element inside a text is named like template: by a "whole" name,
    by a "word" of a class, or not at all. Of ids only those of a div count."""
    names = names_of(attributes)
    if any(name.lower() in TEMPLATE_WORDS and (kind != "id" or tag == "div") for kind, name in names):
        return "whole"
    return "word" if any(kind == "class" and has_template_word(name) for kind, name in names) else ""


def declares_template(tag: str, attributes: str, in_text: bool) -> bool:
    if tag in TEMPLATE_TAGS or (tag == "header" and not in_text):
        return True
    if not attributes or tag in ("html", "body", "main"):
        return False
    if in_text:
        named = tag not in BLOCKS and named_template(tag, attributes) == "whole"
    else:
        named = any(has_template_word(name) for _, name in names_of(attributes))
    return named


def digest(value: str | bytes) -> int:
    data = value if isinstance(value, bytes) else value.encode(errors="replace")
    return int.from_bytes(blake2b(data, digest_size=8).digest(), "big", signed=True)


@functools.lru_cache(maxsize=1 << 15)
def child_path(parent: int, name: str, place: int) -> int:
    """A number for a place in the tree; the pages of a host have most in common."""
    return digest(f"{parent}/{name}:{place}")


def parse(html: str, names: bool = True) -> Page:
    """Read a page leniently: unclosed elements end with their parents. Work and
    memory grow with the length of the page, whatever its nesting. ``names``
    tells whether tags and names mark template and text."""
    page, open_nodes, text = Page(), [Node("", 0, 0)], []
    seen_links = [0, 0]

    def end_block() -> None:
        joined = " ".join("".join(text).split())
        text.clear()
        if joined:
            page.blocks.append(joined)
            page.links.append(tuple(seen_links))
            seen_links[:] = 0, 0

    def add(raw: str) -> None:
        node = open_nodes[-1]
        # Inside an inline element that declares template, there is no block to cut later.
        if not node.unseen:
            text.append(unescape(raw))
            if node.link:
                seen_links[0] += len(raw.strip())

    def close(count: int) -> None:
        for _ in range(count):
            if open_nodes[-1].tag in BRANCHES or open_nodes[-1].named_template:
                end_block()
            node = open_nodes.pop()
            span = node.first_block, len(page.blocks)
            if node.unseen or span[0] == span[1]:
                continue
            if node.named_template:
                page.named.append((node.path, node.named_template, *span))
            if node.template and not open_nodes[-1].template:
                page.declared.append(span)
            if node.tag in BRANCHES:
                page.branches.append(Branch(node.path, node.text_root, " ".join(node.children), *span))

    at, last, tokens = 0, html.rfind(">") + 1, _TOKEN
    while at < last and (token := tokens.search(html, at, last)):
        if token.start() > at:
            add(html[at:token.start()])
        at = token.end()
        if html.startswith("<!--", token.start()) and not token.group().endswith("-->"):
            at = len(html)
        if token.group(5):
            # Quotes that do not match here would be looked for again at every tag.
            tokens = _LOOSE_TOKEN
        closing, tag, attributes = token.group(1, 2, 3) if token.group(2) else token.group(4, 5, 6)
        if not tag:
            continue
        tag = tag.lower()
        if tag in BLOCKS:
            end_block()
        if tag == "br" or tag in ("td", "th"):
            text.append(" ")
        if closing:
            for depth in range(len(open_nodes) - 1, 0, -1):
                if open_nodes[depth].tag == tag:
                    close(len(open_nodes) - depth)
                    break
            continue
        if tag in RAW:
            end = re.compile(f"</{re.escape(tag)}[^>]*>", re.I).search(html, at)
            at = end.end() if end else len(html)
            continue
        if tag in VOID:
            continue
        if tag in ("p", "li", "tr", "td", "dt", "dd", "option") and open_nodes[-1].tag == tag:
            close(1)
        parent = open_nodes[-1]
        parent.children.append(tag)
        name = tag
        if attributes and tag not in WHOLE_PAGE:
            style = [name for _, name in names_of(attributes) if not re.search(r"\d", name)]
            name = f"{tag}[{' '.join(style)}]" if style else tag
        place = parent.named[name] = parent.named.get(name, 0) + 1
        node = Node(tag, child_path(parent.path, name, place), len(page.blocks), parent.unseen, parent.template,
                    parent.text_root or names and tag in TEXT_ROOTS, parent.link or tag == "a")
        seen_links[1] += tag == "a"
        declared = names and declares_template(tag, attributes, node.text_root)
        node.unseen |= tag in UNSEEN or declared and tag not in BLOCKS or bool(
            attributes and tag not in WHOLE_PAGE and _HIDDEN.search(attributes))
        node.template |= declared
        if names and attributes and node.text_root and not node.template and not node.unseen and tag in BLOCKS and tag not in WHOLE_PAGE:
            node.named_template = named_template(tag, attributes)
        open_nodes.append(node)
    add(html[at:])
    end_block()
    close(len(open_nodes) - 1)
    return page


def contents(page: Page) -> list[int]:
    """For each branch of the page, a digest of its path and text. For a list of
    links it is one of path and rough length."""
    base, size = 0x9E3779B97F4A7C15, 1 << 64
    # Digests of ranges follow from those of all beginnings, so nested branches cost no more than others.
    sums, powers, chars, link_chars, links = [0], [1], [0], [0], [0]
    for block, (linked, count) in zip(page.blocks, page.links):
        sums.append((sums[-1] * base + digest(block)) % size)
        powers.append(powers[-1] * base % size)
        chars.append(chars[-1] + len(block))
        link_chars.append(link_chars[-1] + linked)
        links.append(links[-1] + count)
    found = []
    for branch in page.branches:
        first, end = branch.first, branch.end
        total = chars[end] - chars[first]
        if links[end] - links[first] >= MANY_LINKS and link_chars[end] - link_chars[first] >= LINK_SHARE * total:
            text = f"links {total.bit_length()}"
        else:
            text = str((sums[end] - sums[first] * powers[end - first]) % size)
        found.append(digest(f"{branch.path}\n{text}"))
    return found


def covered(spans: Iterable[tuple[int, int]], count: int) -> list[bool]:
    """Which of ``count`` blocks lie in any of the spans."""
    change = [0] * (count + 1)
    for first, end in spans:
        change[first] += 1
        change[end] -= 1
    return [depth > 0 for depth in accumulate(change)][:count]


def main_text(html: str, template: set[int] | None, names: bool = True) -> str:
    """The page's text without the branches that its host's tree rules out,
    given by their ``contents`` or, if they are named like template, by their
    path, and without declared template. None stands for a host with too few texts."""
    page = parse(html, names)
    spans = page.declared + [(first, end) for path, how, first, end in page.named
                             if (how == "whole" if template is None else path in template)]
    if template:
        spans += [(branch.first, branch.end) for branch, content in zip(page.branches, contents(page)) if content in template]
    return "\n\n".join(block for block, cut in zip(page.blocks, covered(spans, len(page.blocks))) if not cut)


def page_trees(pages: DataFrame, names: bool = True) -> DataFrame:
    """The blocks and branches of each distinct page of ``pages`` (host, html)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for host, html in zip(batch["host"], batch["html"]):
                page = parse(html.as_py() or "", names)
                if page.blocks:
                    aside = covered([*page.declared, *(named[2:] for named in page.named)], len(page.blocks))
                    texts = [block for block, out in zip(page.blocks, aside) if not out] or page.blocks
                    blocks = {min(len(block), (1 << 63 - DIGEST_BITS) - 1) << DIGEST_BITS
                              | digest(block) & (1 << DIGEST_BITS) - 1 for block in texts}
                    nodes = {branch.path: {"path": branch.path, "in_text": branch.in_text, "look": digest(branch.look),
                                           "content": content} for branch, content in zip(page.branches, contents(page))}
                    rows.append({"host": host.as_py(), "page": digest(html.as_py()), "blocks": list(blocks),
                                 "named": [path for path, *_ in page.named], "nodes": list(nodes.values())})
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([
                ("host", pa.string()), ("page", pa.int64()), ("blocks", pa.list_(pa.int64())),
                ("named", pa.list_(pa.int64())),
                ("nodes", pa.list_(pa.struct([
                    ("path", pa.int64()), ("in_text", pa.bool_()), ("look", pa.int64()), ("content", pa.int64())])))]))

    return pages.select("host", "html").mapInArrow(run, TREE_SCHEMA).dropDuplicates(["host", "page"])


def different_texts(trees: DataFrame) -> DataFrame:
    """host, nodes and named blocks of one page for each text that a host has."""
    def chars(blocks: str) -> Column:
        return F.aggregate(blocks, F.lit(0).cast("long"), lambda total, block: total + F.shiftright(block, DIGEST_BITS))

    pages = trees.groupBy("host").agg(F.count("*").alias("pages"))
    shared = (trees.select("host", F.explode("blocks").alias("block")).groupBy("host", "block").agg(F.count("*").alias("n"))
              .join(pages, "host").filter(F.col("n") * 2 > F.col("pages"))
              .groupBy("host").agg(F.collect_list("block").alias("shared")))
    # Stored, so that Spark knows how small it is and need not move the trees of a host into one task.
    shared = stored(shared, "shared-blocks")
    own = F.array_except("blocks", F.coalesce("shared", F.array().cast("array<long>")))
    text = F.when(chars("own") >= OWN_SHARE * chars("blocks"), F.array_max("own")).otherwise(F.array_max("blocks"))
    return (trees.join(shared, "host", "left").withColumn("own", own).groupBy("host", text.alias("text"))
            .agg(F.min_by(F.struct("nodes", "named"), "page").alias("tree")).select("host", "tree.*"))


def template_branches(pages: DataFrame, names: bool = True) -> DataFrame:
    """host and what ``main_text`` cuts from its pages, from ``pages`` (host, html).
    Hosts with too few texts are left out."""
    texts = stored(different_texts(stored(page_trees(pages, names), "page-trees")), "page-texts")
    nodes = texts.select("host", F.inline("nodes"))
    hosts = texts.groupBy("host").agg(F.count("*").alias("texts")).filter(F.col("texts") >= LEAST_TEXTS)
    named = (texts.select("host", F.explode("named").alias("cut")).groupBy("host", "cut").agg(F.count("*").alias("n"))
             .join(hosts, "host").filter((F.col("n") > 1) & (F.col("n") >= RECURS * F.col("texts"))))
    node = ["host", "path", "in_text"]
    recurs = F.col("n") >= F.greatest(F.lit(SEVERAL), RECURS * F.col("texts"))
    weight = F.when(F.col("in_text"), TEXT_ROOT_WEIGHT).otherwise(1)

    def counted(kind: str) -> DataFrame:
        return nodes.groupBy(*node, F.col(kind).alias("value")).agg(F.count("*").alias("n")).join(hosts, "host")

    def variety(counts: DataFrame) -> DataFrame:
        """For nodes on most texts: the entropy of their values, the share of
        ``fresh`` values, which hardly recur, and the ``usual`` one, if most texts
        have it. A text without the node is one of a kind and adds 1 * log(1)."""
        same = F.sum(F.col("n") * F.log("n")) / F.first(F.col("texts") * F.log("texts"))
        usual = F.when(F.max("n") * 2 > F.first("texts"), F.max_by("value", "n"))
        return counts.groupBy(*node).agg(
            (1 - same).alias("entropy"), (F.sum(F.when(recurs, 0).otherwise(F.col("n"))) / F.sum("n")).alias("fresh"),
            usual.alias("usual"), (F.sum("n") * 2 > F.first("texts")).alias("common")).filter("common")

    steady = (F.col("entropy") * weight < IMPORTANCE) & F.col("usual").isNotNull()
    contents_of = counted("content")
    known = variety(contents_of).join(variety(counted("look")).filter(steady).select(*node), node)
    repeated = known.filter(steady).select("host", F.col("usual").alias("cut"))
    # Texts from a stock, such as adverts: each is on few pages, but hardly any is on one page only.
    stock = contents_of.filter(recurs).join(known.filter(F.col("fresh") * weight < IMPORTANCE).select(*node), node)
    cuts = repeated.union(named.select("host", "cut")).union(stock.select("host", "value"))
    # Nulls are not collected: a host without anything to cut gets an empty set.
    return cuts.union(hosts.select("host", F.lit(None).cast("long"))).groupBy("host").agg(F.collect_set("cut").alias("template"))


def extract_text(pages: DataFrame, url_col: str = "url", html_col: str = "html", out_col: str = "main_text",
                 names: bool = True) -> DataFrame:
    """``pages`` with the main text of each page. Without ``names``, tags and
    class names play no part and the style trees alone decide."""
    host = F.coalesce(F.lower(F.regexp_extract(url_col, r"^[^/]*//(?:[^/@]*@)?([^/:?#]+)", 1)), F.lit(""))
    hosted = pages.drop(out_col).select(F.struct("*").alias("row"), host.alias("host"), F.col(html_col).alias("html"))
    # Stored, so that Spark knows how small it is and need not move the pages to their hosts.
    branches = stored(template_branches(hosted, names), "template-branches")
    marked = hosted.select("row", "host").join(branches, "host", "left") \
                   .select("row.*", F.col("template").alias(out_col))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py() or "", set(template.as_py()) if template.is_valid else None, names)
                     for html, template in zip(batch[html_col], batch[out_col])]
            kept = [column for column, name in zip(batch.columns, batch.schema.names) if name != out_col]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(texts, pa.string())], names=batch.schema.names)

    schema = T.StructType([*pages.drop(out_col).schema, T.StructField(out_col, T.StringType())])
    return marked.mapInArrow(run, schema)


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """Main text of every page and its length in code points."""
    pages = read_table(spark, base, "pages", ["page_id", "url", "html"])
    return extract_text(pages).select("page_id", "url", F.col("main_text").alias("text"),
                                      F.length("main_text").cast("long").alias("n_chars"))
