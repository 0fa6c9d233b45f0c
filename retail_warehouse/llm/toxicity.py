"""Toxicity scores from misspelling-tolerant term matches and their context.

Abusive terms are learned from labelled documents and kept in a trie. A
Levenshtein automaton runs over the trie, so one pass over a word's letters
finds every term within one edit. Each match is then read in a window of
words around it: inside quotation marks or next to a reporting verb it counts
as quotation, otherwise as abuse. A logistic model turns the counts into a
score.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_warehouse.llm.text import chunks

#: Most labelled documents that terms and weights are learned from.
MAX_LABELLED = 8_000
#: A term occurs in this many unlike abusive documents at least, and this
#: share of the documents holding it is abusive.
LEAST_DOCUMENTS, LEAST_SHARE = 4, 0.9
STEM_LENGTHS = (4, 5, 6, 7, 8)
#: Words of this length or more also match with one letter changed, missing or added.
LEAST_FUZZY = 5
WINDOW = 12
#: Words whose result a task remembers at a time.
CACHED_WORDS = 300_000

#: Verbs of saying and writing, in the corpus languages, that introduce a quotation.
REPORTING = {
    "said", "says", "wrote", "writes", "called", "quoted",
    "sagte", "sagt", "schrieb", "schreibt",
    "dit", "disait", "écrit", "écrivait",
    "dijo", "dice", "escribió", "escribe",
}
QUOTES = "\"“”„«»"
_EDGES = re.compile(r"^[\W_]+|[\W_]+$")


@dataclass
class TermTrie:
    """Terms in a trie, matched with a Levenshtein automaton of one edit.

    A term ending in ``*`` is a stem: it matches any word that starts with
    it, letter by letter. The automaton's states are sets of (trie node,
    edits so far); they are made when a word first needs them and kept.
    """

    terms: list[str]
    nodes: list[dict[str, int]] = field(default_factory=lambda: [{}])
    ends: dict[int, bool] = field(default_factory=dict)

    def __post_init__(self):
        self.stems: set[int] = set()
        for term in self.terms:
            node = 0
            for letter in term.rstrip("*"):
                if letter not in self.nodes[node]:
                    self.nodes[node][letter] = len(self.nodes)
                    self.nodes.append({})
                node = self.nodes[node][letter]
            if term.endswith("*"):
                self.stems.add(node)
            else:
                self.ends[node] = len(term) >= LEAST_FUZZY
        self.states: dict[frozenset, int] = {}
        self.steps: list[dict[str, int]] = []
        self.results: list[int | None] = []
        self.sets: list[frozenset] = []
        self.start = self._state({(0, 0)})

    def _state(self, items: set[tuple[int, int]]) -> int:
        """The number of a state, -1 for the dead one; adds what a missing letter reaches."""
        items = items | {(child, 1) for node, edits in items if edits == 0 for child in self.nodes[node].values()}
        key = frozenset(items)
        if not key:
            return -1
        if key not in self.states:
            self.states[key] = len(self.steps)
            self.steps.append({})
            self.sets.append(key)
            exact = any(edits == 0 and (node in self.ends or node in self.stems) for node, edits in key)
            near = any(edits == 1 and self.ends.get(node) for node, edits in key)
            self.results.append(0 if exact else 1 if near else None)
        return self.states[key]

    def _step(self, state: int, letter: str) -> int:
        after = set()
        for node, edits in self.sets[state]:
            if edits == 0 and node in self.stems:
                after.add((node, 0))
            if letter in self.nodes[node]:
                after.add((self.nodes[node][letter], edits))
            if edits == 0:
                after.add((node, 1))
                after.update((child, 1) for child in self.nodes[node].values())
        self.steps[state][letter] = made = self._state(after)
        return made

    def edits(self, word: str) -> int | None:
        """Edits between the word and the nearest term (0 or 1), None if no term is that near."""
        state = self.start
        for letter in word:
            following = self.steps[state].get(letter)
            state = self._step(state, letter) if following is None else following
            if state < 0:
                return None
        return self.results[state]


def _bare(token: str) -> str:
    return _EDGES.sub("", token)


def _quoted(words: list[str], at: int) -> bool:
    """Whether a quotation is open at the word, or a reporting verb comes shortly before it."""
    before = words[max(0, at - WINDOW):at]
    after = words[at:at + WINDOW]
    opened = sum(w.count(q) for w in before for q in QUOTES) + sum(words[at][:1].count(q) for q in QUOTES)
    closed = any(q in w for w in after for q in QUOTES)
    return (opened % 2 == 1 and closed) or any(_bare(w) in REPORTING for w in before[-3:])


def _features(trie: TermTrie, texts: pa.Array) -> Iterator[list[float]]:
    """Of each text: 1, then log counts of exact, near and quoted matches, and abuse per 100 words."""
    clean: set[str] = set()
    for lo, hi in chunks(texts):
        for text in texts.slice(lo, hi - lo).to_pylist():
            words = (text or "").lower().split()
            found = {}
            for token in set(words) - clean:
                edits = trie.edits(_bare(token))
                if edits is None:
                    clean.add(token)
                else:
                    found[token] = edits
            counts = [0, 0, 0]
            if found:
                for i, w in enumerate(words):
                    if w in found:
                        counts[2 if _quoted(words, i) else found[w]] += 1
            yield [1.0, *np.log1p(counts), 100 * counts[0] / max(1, len(words))]
            if len(clean) > CACHED_WORDS:
                clean.clear()


def _terms_of(batches):
    """Rows (term, word, toxic, like) of each labelled text; ``like`` is equal for near copies."""
    for batch in batches:
        for text, toxic in zip(batch.column("text"), batch.column("toxic").to_pylist()):
            words = {b for w in set((text.as_py() or "").lower().split()) if len(b := _bare(w)) >= min(STEM_LENGTHS)}
            if not words:
                continue
            like = min(words, key=lambda w: (hash_word(w), w))
            rows = [(w, w) for w in words] + [(w[:n] + "*", w) for w in words for n in STEM_LENGTHS if len(w) >= n]
            yield pa.RecordBatch.from_arrays([
                pa.array([r[0] for r in rows]), pa.array([r[1] for r in rows]),
                pa.array([toxic] * len(rows), pa.int32()), pa.array([like] * len(rows))], ["term", "word", "toxic", "like"])


def hash_word(word: str) -> int:
    """A number that orders words the same way in every process."""
    h = 0
    for letter in word[:16]:
        h = (h * 1000003 ^ ord(letter)) & 0xFFFFFFFF
    return h * 2654435761 & 0xFFFFFFFF


@dataclass
class ToxicityModel:
    """Terms and weights; ``score`` applies them to documents."""

    terms: list[str]
    weights: list[float]

    def score(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """The documents with ``score`` (0 to 1, higher is more abusive) as an added or replaced column.

        A null or empty text scores what the model gives to a text without matches.
        """
        model = self
        rest = [c for c in docs.columns if c != "score"]

        def run(batches):
            trie, weights = TermTrie(model.terms), np.array(model.weights)
            for batch in batches:
                logits = np.array(list(_features(trie, batch.column(text_at)))).reshape(-1, len(weights)) @ weights
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(1 / (1 + np.exp(-logits)))], [*batch.schema.names, "score"])

        source = docs.select(*rest)
        text_at = rest.index(text_col)
        shape = source.withColumn("score", F.lit(0.0)).schema
        return source.mapInArrow(run, shape)


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic", max_labelled: int = MAX_LABELLED) -> ToxicityModel:
    """Learn terms and weights from at most ``max_labelled`` labelled documents.

    Labels other than 0 and 1 are left out. Copies and near copies of one
    text count once as evidence for a term. Without abusive examples there
    are no terms, and every document gets the share of abusive labels.
    """
    chosen = (labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
              .select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic"))
              .orderBy(F.xxhash64("id"), "toxic").limit(max_labelled).dropDuplicates(["id"]))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(
        F.broadcast(chosen), "id").select("text", "toxic")
    found = (
        rows.mapInArrow(_terms_of, "term string, word string, toxic int, like string")
        .groupBy("term", F.when(F.col("toxic") == 1, F.col("like")).alias("like"))
        .agg(F.count(F.lit(1)).alias("n"), F.min("word").alias("low"), F.max("word").alias("high"))
        .groupBy("term").agg(
            F.count("like").alias("unlike"), F.min("low").alias("low"), F.max("high").alias("high"),
            F.sum(F.when(F.col("like").isNotNull(), F.col("n"))).alias("toxic"), F.sum("n").alias("n"))
        .where((F.col("unlike") >= LEAST_DOCUMENTS) & (F.col("toxic") >= LEAST_SHARE * F.col("n")))
        .where("NOT endswith(term, '*') OR low <> high")
        .orderBy(F.desc("unlike"), "term").limit(5_000).select("term").collect()
    )
    terms = {r["term"] for r in found}
    # A stem covers longer stems; whole words stay beside it, as only they match misspelled.
    terms = sorted(t for t in terms if not (t.endswith("*") and any(t[:n] + "*" in terms for n in STEM_LENGTHS if n < len(t) - 1)))

    def featured(batches):
        trie = TermTrie(terms)
        for batch in batches:
            made = np.array(list(_features(trie, batch.column("text")))).reshape(-1, 5)
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(made[:, i]) for i in range(5)), batch.column("toxic").cast(pa.float64())],
                ["a", "b", "c", "d", "e", "y"])

    data = np.array([tuple(r) for r in rows.mapInArrow(
        featured, "a double, b double, c double, d double, e double, y double").collect()]).reshape(-1, 6)
    return ToxicityModel(terms, _logistic(data[:, :5], data[:, 5]).tolist())


def _logistic(x: np.ndarray, y: np.ndarray, penalty: float = 0.05, steps: int = 50) -> np.ndarray:
    """Weights of a penalised logistic regression, by Newton's method."""
    w = np.zeros(x.shape[1])
    w[0] = np.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5)) if len(y) else -3.0
    hold = np.eye(x.shape[1]) * penalty
    for _ in range(steps if len(y) else 0):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        change = np.linalg.solve(x.T @ (x * (p * (1 - p) + 1e-9)[:, None]) + hold, x.T @ (y - p) - hold @ w)
        w += np.clip(change, -2, 2)
        if np.abs(change).max() < 1e-6:
            break
    return w


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a document's label is kept for measuring the model: a fixed quarter of the ids."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2


def toxicity_model(spark: SparkSession, tables_dir: str) -> ToxicityModel:
    """The model learned from the labelled documents outside the held-out quarter."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return fit_toxicity(docs, labels.where(~held_out()))


#: Documents that score this much or more are taken for abusive.
ABUSIVE = 0.3


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, and whether it is taken for abusive."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return toxicity_model(spark, tables_dir).score(docs).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= ABUSIVE).cast("int").alias("predicted"))
