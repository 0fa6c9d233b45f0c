"""Main text of web pages by minimum-cut labelling of their blocks.

A page is cut into text blocks. Calling a block content or boilerplate has a
cost each, from a classifier and from the elements around it; blocks that
follow one another or share a parent element are joined by smoothness edges,
whose weight falls with their distance in the element tree. The cheapest
labelling of all blocks is a minimum cut between the two labels, found by
maximum flow.
"""

from __future__ import annotations

import re
from collections import deque
from dataclasses import dataclass
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_warehouse.llm.text import chunks

#: Elements that end the block before them.
BLOCKS = set("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer
form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is never text of the page.
HIDDEN = set("button canvas iframe noscript object option script select style svg template textarea title".split())
RAW = re.compile(r"</(script|style|textarea|title)\b[^>]*>?", re.I)
#: Elements and words of class or id attributes that mark boilerplate, and elements that mark content.
BOILERPLATE = set("nav header footer aside form menu dialog".split())
BOILERPLATE_WORDS = set("""ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies
disqus footer header login masthead menu modal nav navbar navigation newsletter notice notices overlay pagination popup promo
related replies respond share sharing sidebar signup social sponsor sponsored subscribe toolbar widget""".split())
CONTENT = {"article", "main", "h1"}

#: What the elements around a block add to its costs, what a mere word of their class or id adds, and the most
#: a smoothness edge weighs. The classifier says up to ``CLEAR`` either way: more than a word, less than an element.
EVIDENCE, HINT, SMOOTHNESS, CLEAR = 6.0, 2.0, 1.0, 3.0
#: Pages that the classifier is fitted on, at most.
SAMPLE = 1_000
#: Without pages to learn from: weights of (1, log letters, share in links, sentence marks per word).
USUAL_WEIGHTS = (-3.0, 0.8, -5.0, 2.0)

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][\w:-]*)((?>[^>"']|"[^"]*"|'[^']*')*)>|<(/?)([a-zA-Z][\w:-]*)([^>]*)>""", re.S)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass
class Block:
    """A block's text, the letters of it in links, its open elements and what they say about it."""

    text: str
    linked: int
    path: tuple[int, ...]
    evidence: float

    def features(self) -> tuple[float, float, float, float]:
        words = self.text.count(" ") + 1
        marks = sum(self.text.count(c) for c in ".,;:!?")
        return 1.0, float(np.log(len(self.text))), min(1.0, self.linked / len(self.text)), min(1.0, marks / words)


def _evidence(name: str, attributes: str, around: float) -> float:
    """What an element says for content (above 0) or boilerplate (below), else what holds around it.

    A boilerplate element holds for all inside. A class or id is only a hint:
    wrappers are also named after what they have beside the content, so an
    article or main element in one counts unless its own name speaks against it.
    """
    if around <= -EVIDENCE:
        return around
    if name in BOILERPLATE and not (name == "header" and around > 0):
        return -EVIDENCE
    if name in CONTENT and around >= 0:
        return EVIDENCE
    if attributes and name not in ("body", "html"):
        for found in _NAMED.findall(attributes):
            if any(w.lower() in BOILERPLATE_WORDS for w in _WORDS.findall("".join(found))):
                return -HINT
    return EVIDENCE if name in ("article", "main") else around


def blocks(html: str) -> list[Block]:
    """The text blocks of a page in order; elements left open or closed out of order do no harm."""
    out: list[Block] = []
    open_: list[tuple[str, int, float]] = [("", 0, 0.0)]  # name, number, evidence
    parts: list[str] = []
    linked, number, hidden, links, at, end = 0, 0, 0, 0, 0, len(html)

    def flush():
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        if text:
            out.append(Block(text, linked, tuple(n for name, n, _ in open_ if name in BLOCKS), open_[-1][2]))
        parts.clear()
        linked = 0

    def close(depth: int):
        nonlocal hidden, links
        for name, _, _ in open_[depth:]:
            hidden -= name in HIDDEN
            links -= name == "a"
        del open_[depth:]

    while at < end:
        token = _TOKEN.search(html, at)
        text = html[at:token.start()] if token else html[at:]
        if text and not hidden:
            parts.append(text)
            linked += len(text) if links else 0
        if not token:
            break
        at = token.end()
        name = (token[2] or token[5] or "").lower()
        if not name:
            continue
        if name in BLOCKS:
            flush()
        elif name == "br":
            parts.append(" ")
        if token[1] or token[4]:
            depth = next((i for i in range(len(open_) - 1, 0, -1) if open_[i][0] == name), 0)
            if depth:
                close(depth)
            continue
        if name in VOID:
            continue
        if name in ("p", "li") and (depth := next((i for i in range(len(open_) - 1, 0, -1) if open_[i][0] in BLOCKS), 0)):
            if open_[depth][0] == name:  # a new one ends the last
                close(depth)
        number += 1
        open_.append((name, number, _evidence(name, token[3] or token[6] or "", open_[-1][2])))
        hidden += name in HIDDEN
        links += name == "a"
        if name in ("script", "style", "textarea", "title"):
            while (stop := RAW.search(html, at)) and stop[1].lower() != name:
                at = stop.end()
            at = stop.end() if stop else end
            close(len(open_) - 1)
    flush()
    return out


def minimum_cut(content: list[float], boilerplate: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes are content in the cheapest labelling.

    A node costs ``content`` or ``boilerplate`` by its label, an edge its
    weight if its ends differ. Ties go to boilerplate.
    """
    n = len(content)
    surplus = [b - c for b, c in zip(boilerplate, content)]  # what is left of the terminal edges: > 0 from the source
    flow: list[dict[int, float]] = [{} for _ in range(n)]
    for a, b, weight in edges:
        flow[a][b] = flow[a].get(b, 0.0) + weight
        flow[b][a] = flow[b].get(a, 0.0) + weight
    while True:
        before = {i: i for i in range(n) if surplus[i] > 1e-9}
        queue, last = deque(before), -1
        while queue and last < 0:
            a = queue.popleft()
            for b, free in flow[a].items():
                if free > 1e-9 and b not in before:
                    before[b] = a
                    if surplus[b] < -1e-9:
                        last = b
                        break
                    queue.append(b)
        if last < 0:
            return [i in before for i in range(n)]
        path = [last]
        while before[path[-1]] != path[-1]:
            path.append(before[path[-1]])
        most = min(surplus[path[-1]], -surplus[last], *(flow[a][b] for b, a in zip(path, path[1:])))
        surplus[path[-1]] -= most
        surplus[last] += most
        for b, a in zip(path, path[1:]):
            flow[a][b] -= most
            flow[b][a] += most


def main_text(html: str | None, weights: tuple[float, ...] = USUAL_WEIGHTS) -> str:
    """The page's main text, its blocks joined by line feeds; empty if there is none."""
    page = blocks(html or "")
    if not page:
        return ""
    logits = np.clip(np.array([b.features() for b in page]) @ np.array(weights), -CLEAR, CLEAR)
    logits += np.array([b.evidence for b in page])
    cost = np.logaddexp(0, -logits).tolist(), np.logaddexp(0, logits).tolist()
    edges, latest = [], {}
    for i, b in enumerate(page):
        for j in {i - 1, latest.get(b.path[:-1], -1)} - {-1}:
            other = page[j].path
            shared = next((k for k, (x, y) in enumerate(zip(b.path, other)) if x != y), min(len(b.path), len(other)))
            edges.append((j, i, SMOOTHNESS / max(1, len(b.path) + len(other) - 2 * shared - 1)))
        latest[b.path[:-1]] = i
    return "\n".join(b.text for b, keep in zip(page, minimum_cut(*cost, edges)) if keep)


def fit_blocks(pages: DataFrame, html_col: str = "html", sample: int = SAMPLE) -> tuple[float, ...]:
    """Classifier weights learned from up to ``sample`` pages.

    Blocks inside elements that say what they hold (an article, a menu)
    teach the classifier how content and boilerplate read elsewhere; those
    with a mere hint teach it less.
    """
    def seen(batches):
        for batch in batches:
            rows = [(*b.features(), b.evidence) for html in batch.column(0).to_pylist()
                    for b in blocks(html or "")[:500] if b.evidence]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.float64()) for i in range(5)], list("abcde"))

    chosen = pages.select(F.col(html_col).alias("html")).where(F.octet_length("html") < 1 << 20)
    data = np.array([tuple(r) for r in chosen.orderBy(F.xxhash64("html")).limit(sample).mapInArrow(
        seen, "a double, b double, c double, d double, e double").collect()]).reshape(-1, 5)
    x, y, trust = data[:, :4], data[:, 4] > 0, np.abs(data[:, 4]) / EVIDENCE
    if not 0 < y.sum() < len(y):
        return USUAL_WEIGHTS
    w, usual = np.array(USUAL_WEIGHTS), np.array(USUAL_WEIGHTS)
    for _ in range(30):  # Newton's method, held near the usual weights
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w = w + np.clip(np.linalg.solve(x.T @ (x * (trust * p * (1 - p))[:, None]) + np.eye(4), x.T @ (trust * (y - p)) - (w - usual)), -1, 1)
    return tuple(w.tolist())


def extract_text(pages: DataFrame, html_col: str = "html", sample: int = SAMPLE) -> DataFrame:
    """The pages with ``text``, their main text, in place of the markup.

    A null or empty page has an empty text. Other columns stay; one named
    ``text`` is replaced.
    """
    weights = fit_blocks(pages, html_col, sample)
    rest = [c for c in pages.columns if c not in (html_col, "text")]

    def run(batches):
        for batch in batches:
            for lo, hi in chunks(batch.column(len(rest))):
                part = batch.slice(lo, hi - lo)
                texts = [main_text(html, weights) for html in part.column(len(rest)).to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(texts, pa.string())], [*rest, "text"])

    source = pages.select(*rest, F.col(html_col).alias("html"))
    return source.mapInArrow(run, source.drop("html").withColumn("text", F.lit("")).schema)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page, with its length in code points."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
