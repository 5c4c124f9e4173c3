"""The main text of web pages, found by agreement between the pages of a host.

Pages of one host share a template, so the element that holds the article has
the same path of tags and classes on most of them. Each page scores its
containers by the running text in them and names its best one; the paths are
voted on per host, weighted by score, and every page is read again with its
host's winning path. A page without that path uses its own best container.

Navigation, headers, footers, sidebars, notices, adverts, forms, reader comments and
scripts are never part of the text, inside the winning container or outside.
What looks like one of these but holds the article, such as a form around the
whole page or a wrapper called ``has-sidebar``, is read like any other element.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardmill.session import materialize, work_dir

#: Elements whose content isn't markup.
RAW = "script|style|noscript|template|textarea|iframe|svg|title|xmp|object"
#: Every tag that begins also ends, at the latest with the page, so each character is read once.
_TOKEN = re.compile(
    rf"<(?:!--.*?(?:-->|\Z)|({RAW})\b[^>]*+(?:>.*?(?:</\1\s*>|\Z)|\Z)|[!?][^>]*+(?:>|\Z)"
    r"""|(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)["']?[^>]*+(?:>|\Z))""", re.S | re.I)
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby rt rp s samp small
    span strike strong sub sup time tt u var""".split())
#: Elements that hold one block of text and no containers.
TEXT_BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd td th pre blockquote figcaption caption address".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that a new element of the same kind ends.
SINGLE = frozenset("li dt dd td th tr option".split())
BOILERPLATE = frozenset("head nav header footer aside form button select menu dialog".split())
#: Words in a class, id or role that mark an element as no part of the article.
BOILERPLATE_WORDS = frozenset("""ad ads adv advert adverts advertisement advertising sponsor sponsored promo promotion banner menu nav
    navbar navigation breadcrumb breadcrumbs header masthead footer sidebar aside widget widgets notice notices alert cookie cookies consent gdpr popup modal
    overlay newsletter subscribe signup login share sharing social related recommended comment comments disqus replies pagination pager toolbar
    search complementary contentinfo""".split())
#: Words of reader comments, which can be longer than the article.
READER_WORDS = frozenset("comment comments disqus replies".split())
MAIN = frozenset(("article", "main"))
#: How much a character counts in the search for the article, by the nearest of these elements around it.
WORTH = {"article": 4, "main": 2}
#: The same for text in boilerplate that hardly ever holds the article: reader comments and all boilerplate elements but forms.
DOUBTFUL = 0.05
#: Running text of so many characters beside a container is a label or a date, not a part of the article.
FEW = 25
#: Elements inside each other; any that go deeper lie beside the last one, as in browsers.
DEEPEST = 512


@dataclass
class Node:
    """An element; ``score`` is the running text below it, ``blocks`` whether text blocks are its direct children.

    ``texts``, ``headings`` and ``articles`` count all blocks below it, the headings and those of <article> and <main>.
    ``mark`` is the innermost element around it, or itself, that looks like boilerplate, ``main`` the same for
    <article> and <main>; ``doubtful`` tells whether any such mark hardly ever holds an article.
    """

    tag: str
    path: str
    parent: Node | None
    mark: Node | None = None
    main: Node | None = None
    doubtful: bool = False
    shown: bool = False
    score: float = 0.0
    blocks: int = 0
    texts: int = 0
    headings: int = 0
    articles: int = 0
    children: list[Node] = field(default_factory=list)


def _names(attributes: str) -> tuple[str, bool, bool]:
    """The generalised classes of an element, whether a name marks it as boilerplate, and whether as reader comments."""
    classes, skip, readers = "", False, False
    for kind, *values in _NAMES.findall(attributes) if "=" in attributes else ():
        value = next(filter(None, values), "")
        words = re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", value).lower())
        skip |= not BOILERPLATE_WORDS.isdisjoint(words)
        readers |= not READER_WORDS.isdisjoint(words)
        if kind.lower() == "class":
            classes = "." + ".".join(sorted(set(re.sub(r"\d+", "#", value.lower()).split())))
    return classes, skip, readers


def _show_article(found: list[tuple[Node, str, int]]) -> None:
    """Show the boilerplate elements around the article: around the largest text with the same marks and <article>."""
    sizes: dict[tuple[int, int], float] = {}
    best, largest = None, 0.0
    for node, _, running in found:
        key = id(node.mark), id(node.main)
        worth = WORTH[node.main.tag] if node.main else 1
        sizes[key] = size = sizes.get(key, 0) + running * worth * (DOUBTFUL if node.doubtful else 1)
        if size > largest:
            best, largest = node, size
    mark = best and best.mark
    while mark:
        mark.shown = True
        mark = mark.parent.mark


def read_blocks(html: str) -> tuple[Node, list[tuple[Node, str]]]:
    """The tree of elements and the visible blocks of text in page order, each with its container."""
    root = now = Node("", "", None)
    stack: list[Node] = [root]
    found: list[tuple[Node, str, int]] = []
    text: list[str] = []
    linked = links = 0

    def end_block() -> None:
        nonlocal linked
        if text:
            words = " ".join(unescape("".join(text)).split())
            if words:
                found.append((now, words, max(0, len(words) - linked)))
            text.clear()
        linked = 0

    at = 0
    for token in _TOKEN.finditer(html):
        if token.start() > at:
            part = html[at:token.start()]
            text.append(part)
            linked += len(part) if links else 0
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            continue
        if tag in VOID:
            if tag == "hr":
                end_block()
            text.append(" ")
            continue
        if token[2]:
            if tag in INLINE:
                links -= tag == "a" and links > 0
                if stack[-1].tag == tag:
                    end_block()
                    stack.pop()
            elif any(n.tag == tag for n in stack):
                end_block()
                while stack.pop().tag != tag:
                    pass
            now = stack[-1]
            continue
        classes, skip, readers = _names(token[4])
        skip = skip and tag not in ("html", "body", *MAIN) or tag in BOILERPLATE
        if tag in INLINE:
            # Only an inline element that hides its text needs a place in the tree.
            links += tag == "a"
            if not skip:
                continue
            end_block()
        else:
            end_block()
            links = 0
            # A paragraph ends where any block begins; list items and cells end where the next one begins.
            for i in range(len(stack) - 1, 0, -1):
                if stack[i].tag == "p" or stack[i].tag == tag and tag in SINGLE:
                    del stack[i:]
                    break
                if stack[i].tag not in INLINE:
                    break
        del stack[DEEPEST:]
        above = stack[-1]
        now = Node(tag, f"{above.path}/{tag}{classes}", above, above.mark, above.main, above.doubtful)
        if skip:
            now.mark = now
            now.doubtful |= readers or tag in BOILERPLATE and tag != "form"
        if tag in MAIN:
            now.main = now
        above.children.append(now)
        stack.append(now)
    text.append(html[at:])
    end_block()
    _show_article(found)
    out = []
    for node, words, running in found:
        if node.mark and not node.mark.shown:
            continue
        owner, heading = node, False
        while owner.tag in TEXT_BLOCKS or owner.tag in INLINE:
            heading |= owner.tag in HEADINGS
            owner = owner.parent
        owner.blocks += node is not owner
        out.append((owner, words))
        while owner:
            owner.score += running
            owner.texts += 1
            owner.headings += heading
            owner.articles += node.main is not None
            owner = owner.parent
    return root, out


def best_container(root: Node) -> Node:
    """The <article> or <main> with over half of the running text, unless there is another beside it.

    Without them, an element with no heading and next to no running text beside it. Of elements with
    the same text it is the outermost, as other pages of the host can have more parts in there.
    """
    now = best = root
    while now.tag not in MAIN and not now.blocks:
        inner = max((c for c in now.children if c.tag not in TEXT_BLOCKS), key=lambda c: c.score, default=None)
        if inner is None or inner.score <= 0.5 * now.score:
            break
        if now.articles:
            whole = inner.articles == now.articles
        else:
            whole = inner.headings == now.headings and now.score - inner.score <= FEW
        if not whole:
            break
        if now.articles or inner.texts < now.texts:
            best = inner
        now = inner
    return best


def extract(html: str | None, path: str | None = None) -> str:
    """The blocks inside the elements at ``path``, or inside the page's own best container, joined by blank lines."""
    if not html:
        return ""
    root, blocks = read_blocks(html)
    chosen = []
    if path:
        chosen = [words for owner, words in blocks if (owner.path + "/").startswith(path + "/")]
    if not chosen:
        best = best_container(root).path
        chosen = [words for owner, words in blocks if (owner.path + "/").startswith(best + "/")]
    return "\n\n".join(chosen)


def host_column(url: Column) -> Column:
    """The lower-cased host of an address; empty if there is none."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))


def winning_paths(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(host, path): the container path with the most running text over all pages of a host."""

    def of(texts: pa.Array) -> pa.Array:
        best = [best_container(read_blocks(t.as_py() or "")[0]) for t in texts]
        return pa.StructArray.from_arrays([pa.array([b.path for b in best], pa.string()), pa.array([b.score for b in best], pa.float64())],
                                          ["path", "score"])

    vote = F.arrow_udf(of, "path string, score double").asNondeterministic()(F.col(html_col))
    votes = pages.select(host_column(F.col(url_col)).alias("host"), vote.alias("vote")).where("vote.score > 0")
    # Scores are whole numbers, so their sums don't depend on the order of pages.
    sums = votes.groupBy("host", "vote.path").agg(F.sum("vote.score").alias("score"))
    return sums.groupBy("host").agg(F.max(F.struct("score", "path")).alias("best")).select("host", "best.path")


def main_texts(pages: DataFrame, url_col: str = "url", html_col: str = "html", text_col: str = "text") -> DataFrame:
    """``pages`` with the main text in ``text_col``, which replaces a column of that name.

    A null page has an empty text. Pages without a host vote together.
    """
    paths = materialize(winning_paths(pages, url_col, html_col), work_dir(pages.sparkSession, "paths"))
    paths = paths.withColumnsRenamed({"host": "_host", "path": "_path"})

    def of(texts: pa.Array, chosen: pa.Array) -> pa.Array:
        return pa.array([extract(t.as_py(), p.as_py()) for t, p in zip(texts, chosen, strict=True)], pa.string())

    joined = pages.join(paths, host_column(F.col(url_col)) == F.col("_host"), "left")
    text = F.arrow_udf(of, "string").asNondeterministic()(F.col(html_col), F.col("_path"))
    return joined.withColumn(text_col, text).drop("_host", "_path")
