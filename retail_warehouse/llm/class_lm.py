"""Perplexity of texts under a class-based bigram language model.

Every word of the corpus belongs to a class. A token's probability is that of
its class after the class of the word before it, times that of the word
within its class. Classes come from exchange clustering: the most frequent
words are exchanged one by one as seeds, then all words of the corpus, seeds
included, move in rounds to the class that fits their neighbours best. The
number of classes grows with the vocabulary.

Texts are coded once into blocks of word numbers. Blocks send what stands next
to their words to the shares of the vocabulary, and get the classes of their
own words back, so no task or driver ever holds the whole vocabulary. Both
travel as arrays, a row for each block and share, not for each word.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_warehouse.llm.text import chunks, word_hashes
from retail_warehouse.session import new_run_dir

#: Words exchanged one by one to seed the classes, and rounds of it at most.
SEEDS, SEED_ROUNDS = 1_000, 5

#: Rounds in which all words move at once.
ROUNDS = 3

#: Text coded into one block, unless a single text is longer.
BLOCK_BYTES = 8 << 20

#: Training tokens for each share of the vocabulary, whose neighbours one task takes in.
SHARE_TOKENS = 1_000_000

#: The token that ends every text.
END = np.uint64(0x5EED0FE4D)


def class_count(types: int) -> int:
    """Classes for a vocabulary: its cube root, so that their square stays far smaller than it."""
    return max(2, round(types ** (1 / 3)))


def _lists(**columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    """One row that holds each array whole."""
    return pa.RecordBatch.from_pydict({
        name: pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x if isinstance(x, pa.Array) else pa.array(x))
        for name, x in columns.items()})


def code_texts(docs: DataFrame) -> DataFrame:
    """Blocks of the texts in (id, text, learned): word numbers, the words they stand for, and their training counts."""
    def coded(batches):
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            texts = batch.column("text")
            for lo, hi in chunks(texts, BLOCK_BYTES):
                tokens, lengths = [], []
                for a, b in chunks(texts.slice(lo, hi - lo)):
                    words, at = word_hashes(texts.slice(lo + a, b - a))
                    tokens.append(np.insert(words, at[1:], END))
                    lengths.append(np.diff(at) + 1)
                lengths = np.concatenate(lengths).astype(np.int32)
                words, codes = np.unique(np.concatenate(tokens).view(np.int64), return_inverse=True)
                learned = batch.column("learned").slice(lo, hi - lo).to_numpy(zero_copy_only=False)
                counts = np.bincount(codes[np.repeat(learned, lengths)], minlength=len(words))
                row = _lists(ids=pa.concat_arrays([batch.column("id").slice(lo, hi - lo)]), learned=learned, lengths=lengths,
                             words=words, counts=counts)
                packed = pa.array([pa.compress(codes.astype(np.int32), "zstd", asbytes=True)])
                yield pa.RecordBatch.from_arrays([pa.array([block]), packed, *row.columns], ["block", "codes", *row.schema.names])
                block += 1

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(coded, f"block long, codes binary, ids array<{kind}>, learned array<boolean>, "
                                  "lengths array<int>, words array<long>, counts array<long>")


def _only(table: pa.Table, name: str) -> np.ndarray:
    return table.column(name).combine_chunks().flatten().to_numpy(zero_copy_only=False)


def _codes(block: pa.Table) -> np.ndarray:
    """The word number of every token of a block."""
    size = 4 * int(_only(block, "lengths").sum())
    return np.frombuffer(pa.decompress(block.column("codes")[0].as_buffer(), size, "zstd"), np.int32)


def _in_order(found: pa.Table, name: str) -> np.ndarray:
    """A property of a block's words, in their order, from the shares' answers to the block."""
    return _only(found.sort_by("share"), name)


def history(kinds: np.ndarray, lengths: np.ndarray, classes: int) -> np.ndarray:
    """For each token, the class of the last word before it in its text that has one; ``classes`` if none has."""
    at, first = np.arange(len(kinds)), np.repeat(np.cumsum(lengths) - lengths, lengths)
    last = np.concatenate(([0], np.maximum.accumulate(np.where(kinds >= 0, at + 1, 0))[:-1]))
    return np.where(last > first, kinds[last - 1], classes)


def _f(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1e-12))


def exchange(pairs: np.ndarray, classes: int, rounds: int = SEED_ROUNDS) -> np.ndarray:
    """A class for each word that maximises the class bigram likelihood of ``pairs``.

    ``pairs[a, b]`` counts word b after word a. Words start in classes dealt
    by rank; in each round every word moves to its best class.
    """
    n = len(pairs)
    of = np.arange(n) % classes
    member = np.zeros((n, classes))
    member[np.arange(n), of] = 1
    table = member.T @ pairs @ member
    after, before = pairs.sum(0), pairs.sum(1)
    for _ in range(rounds):
        moved = 0
        for w in range(n):
            if not after[w] + before[w]:
                continue
            own, twice = of[w], pairs[w, w]
            left = pairs[:, w] @ member - twice * member[w]  # from each class into w, w itself apart
            right = pairs[w] @ member - twice * member[w]
            table[:, own] -= left
            table[own] -= right
            table[own, own] -= twice
            gain = (_f(table + left[:, None]) - _f(table)).sum(0) + (_f(table + right[None, :]) - _f(table)).sum(1)
            diagonal = np.diag(table)
            gain += _f(diagonal + left + right + twice) + _f(diagonal) - _f(diagonal + left) - _f(diagonal + right)
            into, out_of = table.sum(0), table.sum(1)
            gain -= _f(into + after[w]) - _f(into) + _f(out_of + before[w]) - _f(out_of)
            best = int(np.argmax(gain))
            best = own if gain[best] <= gain[own] + 1e-9 else best
            table[:, best] += left
            table[best] += right
            table[best, best] += twice
            if best != own:
                member[w, own], member[w, best], of[w] = 0, 1, best
                moved += 1
        if not moved:
            break
    return of


def _seed_classes(coded: DataFrame, words: DataFrame, classes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The most frequent words, the classes that exchange gives them, and how often these follow each other."""
    seeds = np.sort(words.orderBy(F.desc("n"), "word").limit(SEEDS).toArrow().column("word").to_numpy())
    size = len(seeds)

    def follows(batches):
        total = np.zeros(size * size, np.int64)
        for batch in batches:
            for i in range(len(batch)):
                block = pa.Table.from_batches([batch.slice(i, 1)])
                lengths = _only(block, "lengths")
                at = _places(seeds, _only(block, "words"))[_codes(block)]
                at[~np.repeat(_only(block, "learned"), lengths)] = -1
                both = (at[1:] >= 0) & (at[:-1] >= 0)
                both[np.cumsum(lengths)[:-1] - 1] = False
                total += np.bincount(at[:-1][both] * size + at[1:][both], minlength=size * size)
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total[cells])], ["cell", "n"])

    found = (coded.select("lengths", "learned", "codes", "words").mapInArrow(follows, "cell long, n long")
             .groupBy("cell").agg(F.sum("n").alias("n")).toArrow())
    pairs = np.zeros(size * size)
    pairs[found.column("cell").to_numpy()] = found.column("n").to_numpy()
    pairs = pairs.reshape(size, size)
    of = exchange(pairs, classes)
    member = np.eye(classes)[of]
    return seeds, of, np.concatenate((member.T @ pairs @ member, np.zeros((1, classes))))


def _places(seeds: np.ndarray, words: np.ndarray) -> np.ndarray:
    """The place of each word among the sorted seeds, -1 for the others."""
    near = np.minimum(np.searchsorted(seeds, words), len(seeds) - 1)
    return np.where(seeds[near] == words, near, -1)


def _learned(block: pa.Table, kinds: np.ndarray, classes: int) -> tuple[np.ndarray, ...]:
    """Of each training token: its word number, its class, the class before it, and whether its text goes on.

    The class before is ``classes`` at the start of a text, and one more after a word without a class.
    """
    lengths, learned = _only(block, "lengths"), _only(block, "learned")
    codes, lengths = _codes(block)[np.repeat(learned, lengths)].astype(np.int64), lengths[learned]
    of = kinds[codes].astype(np.int64)
    ends = np.cumsum(lengths)
    before = np.roll(np.where(of < 0, classes + 1, of), 1)
    before[ends - lengths] = classes
    goes_on = np.ones(len(of), bool)
    goes_on[ends - 1] = False
    return codes, of, before, goes_on


def _moved(block: pa.Table, kinds: np.ndarray, classes: int) -> np.ndarray:
    """How often each class follows each class, or a start of text (the last row), in a block."""
    _, of, before, _ = _learned(block, kinds, classes)
    both = (of >= 0) & (before <= classes)
    return np.bincount(before[both] * classes + of[both], minlength=(classes + 1) * classes)


NEIGHBOURS = "block long, share int, words array<long>, sizes array<int>, cells array<short>, times array<int>, moves array<long>"


def _neighbours(block: pa.Table, kinds: np.ndarray, classes: int, shares: int) -> pa.Table:
    """For each share of the vocabulary, how often each class stands before and after the block's words in it.

    Cells are the class before, as ``_learned`` gives it, then the class
    after. One more row, of share -1, counts the classes' moves.
    """
    words, width = _only(block, "words"), 2 * classes + 2
    codes, of, before, goes_on = _learned(block, kinds, classes)
    after = np.flatnonzero(goes_on)
    after = after[of[after + 1] >= 0]
    cells, times = np.unique(np.concatenate((codes * width + before, codes[after] * width + classes + 2 + of[after + 1])), return_counts=True)
    sizes = np.bincount(cells // width, minlength=len(words))
    # Words are hashes in ascending order, so equal ranges of hashes are shares of equal size.
    share, at = np.unique((((words >> 32) + (1 << 31)) * shares) >> 32, return_index=True)
    edges = np.concatenate((at, [len(words)] * 2))  # the last row has no words
    cell_edges = np.concatenate(([0], np.cumsum(sizes)))[edges]
    moves = _moved(block, kinds, classes)

    def lists(edges, values, kind):
        return pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(values.astype(kind)))

    return pa.table({
        "block": np.full(len(share) + 1, block.column("block")[0].as_py()), "share": np.append(share, -1).astype(np.int32),
        "words": lists(edges, words, np.int64), "sizes": lists(edges, sizes, np.int32),
        "cells": lists(cell_edges, cells % width, np.int16), "times": lists(cell_edges, times, np.int32),
        "moves": lists([0] * (len(share) + 1) + [len(moves)], moves, np.int64)})


def _summed_moves(moves: DataFrame, classes: int) -> np.ndarray:
    def run(batches):
        total = np.zeros((classes + 1) * classes, np.int64)
        for batch in batches:
            total += batch.column("moves").flatten().to_numpy().reshape(-1, len(total)).sum(0)
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total[cells])], ["cell", "n"])

    found = moves.select("moves").mapInArrow(run, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros((classes + 1) * classes)
    out[found.column("cell").to_numpy()] = found.column("n").to_numpy()
    return out.reshape(classes + 1, classes)


def _exchanged(neighbours: DataFrame, moves: np.ndarray, shares: int) -> DataFrame:
    """Answers to all blocks: the class that suits each word's neighbours best, and its training count.

    With all other words left in place, moving a word changes the corpus
    likelihood by its neighbour counts times the classes' mutual information.
    A word without training tokens has class -1.
    """
    classes = moves.shape[1]
    width = 2 * classes + 2
    table = moves + 0.1 * np.outer(moves.sum(1) + 1, moves.sum(0) + 1) / (moves.sum() + 1) + 1e-3
    mutual = np.log(table * table.sum() / np.outer(table.sum(1), table.sum(0)))
    weights = np.concatenate((mutual, np.zeros((1, classes)), mutual[:classes].T))

    def run(batches):
        batches = list(batches)
        if not batches:
            return
        asked = pa.Table.from_batches(batches)
        words, row = np.unique(_only(asked, "words"), return_inverse=True)
        owner = np.repeat(row, _only(asked, "sizes"))
        order = np.argsort(owner, kind="stable")
        owner, cells, times = owner[order], _only(asked, "cells")[order], _only(asked, "times")[order]
        kinds, n = np.zeros(len(words), np.int16), np.zeros(len(words), np.int64)
        for lo in range(0, len(words), 4096):
            hi = min(lo + 4096, len(words))
            a, b = np.searchsorted(owner, [lo, hi])
            counts = np.bincount((owner[a:b] - lo) * width + cells[a:b], times[a:b], (hi - lo) * width).reshape(-1, width)
            kinds[lo:hi], n[lo:hi] = (counts @ weights).argmax(1), counts[:, :classes + 2].sum(1)
        kinds[n == 0] = -1
        edges = pa.array(np.concatenate(([0], np.cumsum(pc.list_value_length(asked.column("words")).to_numpy()))).astype(np.int32))
        yield pa.RecordBatch.from_arrays([
            *(asked.column(c).combine_chunks() for c in ("block", "share")),
            *(pa.ListArray.from_arrays(edges, pa.array(x[row])) for x in (kinds, n))], ["block", "share", "kinds", "n"])

    asked = neighbours.where("share >= 0").select("block", "share", "words", "sizes", "cells", "times")
    return asked.repartition(shares, "share").mapInArrow(run, "block long, share int, kinds array<short>, n array<long>")


@dataclass
class ClassModel:
    """What scoring needs besides the classes and counts of each block's words."""

    moves: np.ndarray  # log10 probability of each class after each class and, last, at the start of a text
    sizes: np.ndarray  # training tokens of each class
    tokens: int
    types: int
    unseen: float  # probability set aside for words never seen in training


def _with_classes(coded: DataFrame, answers: DataFrame, run, schema: str) -> DataFrame:
    """``run(block, the answers to it)`` for every block."""
    return coded.groupBy("block").cogroup(answers.withColumnRenamed("block", "home").groupBy("home")).applyInArrow(run, schema)


def fit_classes(spark: SparkSession, coded: DataFrame, folder: str) -> tuple[ClassModel, DataFrame]:
    """Learn the model from coded texts; also returns the classes and counts of each block's words."""
    counted = coded.select(F.explode(F.arrays_zip("words", "counts")).alias("w")).select(F.col("w.words").alias("word"), F.col("w.counts").alias("n"))
    counted.where("n > 0").groupBy("word").agg(F.sum("n").alias("n")).write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    total, types, once = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1)), F.count_if(F.col("n") == 1)).first()
    classes, shares = class_count(types), max(8, math.ceil(total / SHARE_TOKENS))
    seeds, of, moves = _seed_classes(coded, words, classes) if types else (np.zeros(1, np.int64), np.array([-1]), np.zeros((classes + 1, classes)))
    texts = coded.select("block", "codes", "learned", "lengths", "words")

    def from_seeds(batches):
        for batch in batches:
            for i in range(len(batch)):
                block = pa.Table.from_batches([batch.slice(i, 1)])
                at = _places(seeds, _only(block, "words"))
                yield from _neighbours(block, np.where(at >= 0, of[at], -1), classes, shares).to_batches()

    _exchanged(texts.mapInArrow(from_seeds, NEIGHBOURS), moves, shares).write.parquet(f"{folder}/classes-0")
    for turn in range(1, ROUNDS):
        asked = new_run_dir(spark, "class-lm-neighbours")
        _with_classes(texts, spark.read.parquet(f"{folder}/classes-{turn - 1}").drop("n"),
                      lambda block, found: _neighbours(block, _in_order(found, "kinds"), classes, shares), NEIGHBOURS
                      ).write.option("compression", "zstd").parquet(asked)
        near = spark.read.parquet(asked)
        _exchanged(near, _summed_moves(near.where("share < 0"), classes), shares).write.parquet(f"{folder}/classes-{turn}")
        # The classes are stored; the larger table they came from, made just above, is not read again.
        made = spark._jvm.org.apache.hadoop.fs.Path(asked)
        made.getFileSystem(spark._jsc.hadoopConfiguration()).delete(made, True)
    answers = spark.read.parquet(f"{folder}/classes-{ROUNDS - 1}")

    def moved(block: pa.Table, found: pa.Table) -> pa.Table:
        return pa.Table.from_batches([_lists(moves=_moved(block, _in_order(found, "kinds"), classes))])

    table = _summed_moves(_with_classes(texts.drop("words"), answers.drop("n"), moved, "moves array<long>"), classes)
    sizes = table.sum(0)
    usual = (sizes + 1) / (sizes.sum() + classes)
    table = (table + 5 * usual) / (table.sum(1, keepdims=True) + 5)
    # Words seen once tell how often the next token is a new word.
    return ClassModel(np.log10(table), sizes, total, types, (once + 1) / (total + 2)), answers


def score_texts(spark: SparkSession, docs: DataFrame, training: Column, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Log10 probability of every text, learned from the rows where ``training`` holds.

    Returns one row per input row: the id, ``n_tokens`` (words and the end),
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score``
    (unigrams with 0.1 added to each count) and ``score`` (the class model).
    Both models give words never seen in training one common probability. A
    null text is empty; with no training rows every token is unseen.
    """
    folder = new_run_dir(spark, "class-lm")
    # Written once, so that no later read can deal the texts to other blocks.
    code_texts(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.coalesce(training, F.lit(False)).alias("learned"))
               ).write.parquet(f"{folder}/coded")
    coded = spark.read.parquet(f"{folder}/coded")
    model, answers = fit_classes(spark, coded, folder)
    classes = len(model.sizes)

    def scored(block: pa.Table, found: pa.Table) -> pa.Table:
        kinds, n = _in_order(found, "kinds"), _in_order(found, "n")
        codes, lengths = _codes(block), _only(block, "lengths")
        base = np.log10((n + 0.1) / (model.tokens + 0.1 * (model.types + 1)))
        within = np.where(n > 0, np.log10(np.maximum(n, 1) / np.maximum(model.sizes[kinds], 1)) + np.log10(1 - model.unseen), np.log10(model.unseen))
        of = kinds[codes]
        move = np.where(of >= 0, model.moves[history(of, lengths, classes), of], 0.0)
        known, base, score = (np.add.reduceat(x, np.cumsum(lengths) - lengths) for x in ((of >= 0).astype(np.int64), base[codes], move + within[codes]))
        return pa.table({"id": block.column("ids").combine_chunks().flatten(), "n_tokens": lengths.astype(np.int64), "n_known": known,
                         "base_score": base, "score": score})

    kind = docs.select(id_col).schema[0].dataType.simpleString()
    scores = _with_classes(coded.drop("learned", "counts", "words"), answers, scored, f"id {kind}, n_tokens long, n_known long, base_score double, score double")
    return scores.select(F.col("id").alias(id_col), "n_tokens", "n_known", F.lit(int(model.tokens)).cast("long").alias("train_tokens"),
                         "base_score", "score")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model scores of all documents; a fixed tenth of them is not learned from."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    scores = score_texts(spark, docs, ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])
