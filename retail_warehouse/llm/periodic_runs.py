"""Passages that a text repeats over and over, found through a grammar of its words.

A grammar is built bottom up by recompression. Two steps take turns: each
block of one repeated symbol becomes a symbol, then all symbols are dealt
into two sides and each neighbouring (left, right) pair becomes a symbol. What
is chosen depends on the symbols alone, so equal stretches shrink alike
wherever they stand. Two places can thus be compared by climbing from level to
level while they read the same and descending once they differ, one symbol a
level.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_warehouse.llm.text import chunks, mix64

#: A run has at least this many words and shows its passage this many times.
LEAST_WORDS = 24
LEAST_REPEATS = 3
#: Texts searched at a time, in bytes; a longer text is searched alone.
GROUP_BYTES = 1 << 20

RUNS = "array<struct<start:long,length:long,period:long>>"


class Grammar:
    """Recompression of a sequence of symbols below 2**31; upper levels are made when first needed.

    The first and last symbol must occur nowhere else. A place in a level is
    the number of symbols before it.
    """

    def __init__(self, symbols: np.ndarray):
        self.symbols = [symbols]
        self.names = int(symbols.max(initial=0)) + 1
        self.begins: list[np.ndarray] = []  # whether a symbol of the next level begins at a place
        self.above: list[np.ndarray] = []  # that symbol's place
        self.below: list[np.ndarray] = []  # and back

    def _grow(self) -> None:
        level = len(self.above)
        s = self.symbols[level]
        joins = np.zeros(len(s) + 1, bool)
        if level % 2 == 0:
            joins[1:-1] = s[1:] == s[:-1]
        else:
            left = (mix64(s.view(np.uint64) + np.uint64(level << 32)) & np.uint64(1)) == 0
            joins[1:-1] = left[:-1] & ~left[1:]
        begins = ~joins
        below = np.flatnonzero(begins)
        size = np.diff(below)
        made = s[below[:-1]]
        wide = np.flatnonzero(size > 1)
        if len(wide):
            second = size[wide] if level % 2 == 0 else s[below[wide] + 1]
            rules, name = np.unique((made[wide] << 32) | second, return_inverse=True)
            made[wide] = self.names + name
            self.names += len(rules)
        self.symbols.append(made)
        self.begins.append(begins)
        self.above.append(np.cumsum(begins) - 1)
        self.below.append(below)

    def _step(self, level: int, x: np.ndarray, y: np.ndarray, back: int) -> tuple[np.ndarray, np.ndarray]:
        """Move both places over the next symbol, or the common part of two blocks, if it is the same."""
        s = self.symbols[level]
        n = (s[x - back] == s[y - back]).astype(np.int64)
        if level % 2 == 0:
            above, below = self.above[level], self.below[level]
            rests = [p - below[above[p - 1]] if back else below[above[p] + 1] - p for p in (x, y)]
            n *= np.minimum(*rests)
        return (x - n, y - n) if back else (x + n, y + n)

    def alike(self, x: np.ndarray, y: np.ndarray, back: bool = False) -> np.ndarray:
        """How many symbols read the same from places x and y, forwards or backwards; x is never y."""
        back, origin, x, y = int(back), x, x.copy(), y.copy()
        which, differ, level = np.arange(len(x)), [], 0
        while len(which):
            if level == len(self.above):
                self._grow()
            s, begins = self.symbols[level], self.begins[level]
            same = s[x - back] == s[y - back]
            inside = np.flatnonzero(same & ~(begins[x] & begins[y]))
            if len(inside):
                x[inside], y[inside] = px, py = self._step(level, x[inside], y[inside], back)
                same[inside] = begins[px] & begins[py]
            differ.append((which[~same], x[~same], y[~same]))
            which, x, y = which[same], self.above[level][x[same]], self.above[level][y[same]]
            level += 1
        which = x = y = np.zeros(0, np.int64)
        for level in range(len(differ) - 1, -1, -1):
            if len(which):
                x, y = self._step(level, self.below[level][x], self.below[level][y], back)
            which, x, y = (np.concatenate(c) for c in zip((which, x, y), differ[level]))
        out = np.empty(len(origin), np.int64)
        out[which] = abs(x - origin[which])
        return out


def find_runs(texts: list[np.ndarray], least: int, repeats: int) -> list[np.ndarray]:
    """(start, length, period) of all runs of each text, by start, then period.

    A run of period p has more than g = max(least - p, (repeats - 1) * p)
    places that equal the place p further on, so it holds a multiple of g:
    testing these grids for all p takes n log n comparisons. The grammar then
    tells how far each hit extends.
    """
    order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
    sizes = np.array([len(texts[i]) for i in order], np.int64)
    marks = np.concatenate(([0], np.cumsum(sizes + 1)))  # a unique symbol stands before and after each text
    words = np.empty(marks[-1] + 1, np.int64)
    fence = max((int(t.max()) + 1 for t in texts if len(t)), default=0)
    words[marks] = fence + np.arange(len(marks))
    for i, at in zip(order, marks):
        words[at + 1:at + 1 + len(texts[i])] = texts[i]
    grammar = Grammar(words)
    run_end, run_period = np.zeros(len(words), np.int64), np.ones(len(words), np.int64)
    found = [np.zeros((0, 3), np.int64)]
    longest = int(sizes[0]) // repeats if len(sizes) and sizes[0] >= least else 0
    low = 1
    while low <= longest:  # a period's multiples come in later turns
        high = min(2 * low, longest + 1)
        ends = marks[np.searchsorted(-sizes, -np.maximum(least, repeats * np.arange(low, high)), "right")]
        hits, periods = [], []
        for p, end in zip(range(low, high), ends.tolist()):
            grid = max(least - p, (repeats - 1) * p)
            hit = np.flatnonzero(words[:end - p:grid] == words[p:end:grid])
            if len(hit):
                hits.append(hit * grid)
                periods.append(np.full(len(hit), p))
        low = high
        if not hits:
            continue
        x, p = np.concatenate(hits), np.concatenate(periods)
        known = (x + p < run_end[x]) & (p % run_period[x] == 0)  # the same run at a multiple of its period
        x, p = x[~known], p[~known]
        start = x - grammar.alike(x, x + p, back=True)
        end = x + p + grammar.alike(x, x + p)
        good = end - start >= np.maximum(least, repeats * p)
        if good.any():
            new = np.unique(np.stack([start[good], end[good], p[good]], 1), axis=0)
            for s, e, q in new.tolist():
                run_end[s:e], run_period[s:e] = e, q
            found.append(new)
    runs = np.unique(np.concatenate(found), axis=0)
    smallest = np.concatenate((np.ones(min(1, len(runs)), bool), (runs[1:, :2] != runs[:-1, :2]).any(1)))
    runs = runs[smallest]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    owner = np.searchsorted(marks, runs[:, 0], "right") - 1
    runs = np.stack([runs[:, 0] - marks[owner] - 1, runs[:, 1] - runs[:, 0], runs[:, 2]], 1)
    out = [runs[:0]] * len(texts)
    cuts = np.searchsorted(owner, np.arange(len(texts) + 1))
    for k in np.unique(owner).tolist():
        out[order[k]] = runs[cuts[k]:cuts[k + 1]]
    return out


def _searched(least: int, repeats: int):
    def run(batches):
        for batch in batches:
            for lo, hi in chunks(batch.column(1), GROUP_BYTES):
                numbers: defaultdict[bytes, int] = defaultdict()
                numbers.default_factory = numbers.__len__
                words = [(t or "").encode().split() for t in batch.column(1).slice(lo, hi - lo).to_pylist()]
                runs = find_runs([np.fromiter(map(numbers.__getitem__, w), np.int64, len(w)) for w in words], least, repeats)
                kept = []
                for own, found in zip(words, runs):
                    if len(found):
                        stays = np.ones(len(own), bool)
                        for start, length, period in found.tolist():
                            stays[start + period:start + length] = False
                        own = [own[i] for i in np.flatnonzero(stays).tolist()]
                    kept.append(b" ".join(own).decode())
                flat = np.concatenate(runs)
                offsets = np.concatenate(([0], np.cumsum([len(r) for r in runs]))).astype(np.int32)
                spans = pa.StructArray.from_arrays([pa.array(flat[:, i]) for i in range(3)], ["start", "length", "period"])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(lo, hi - lo), pa.ListArray.from_arrays(pa.array(offsets), spans), pa.array(kept, pa.string())],
                    ["id", "runs", "collapsed"])
    return run


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = LEAST_WORDS,
                  repeats: int = LEAST_REPEATS) -> DataFrame:
    """Runs of each text, and the text with every run cut down to its first period.

    A run is a stretch of at least ``least`` words, and at least ``repeats``
    (two or more) times its smallest period, whose words equal those one
    period further on and which no neighbouring word continues. Words are
    separated by ASCII white space and compared exactly.

    Returns one row per input row: the id, ``runs`` (start, length and period
    in words, by start, then period) and ``collapsed`` (words that no run
    repeats, joined by one space). A null text, or one without words, has no
    runs and collapses to an empty text. Ids may repeat or be null.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(_searched(least, repeats), f"id {kind}, runs {RUNS}, collapsed string").withColumnRenamed("id", id_col)


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: number of runs, the run with the most repeats, and digests of the runs and the collapsed text.

    Among runs with equally many repeats the first counts, then the one of the smallest period.
    """
    best = F.aggregate(
        "runs", F.lit(None).cast("struct<start:long,length:long,period:long>"),
        lambda top, r: F.when(top.isNull() | (r["length"] * top["period"] > top["length"] * r["period"]), r).otherwise(top))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return periodic_runs(docs).select("*", best.alias("best")).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.floor(F.col("best.length") * 1000 / F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
