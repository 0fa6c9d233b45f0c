"""Packing tokenized examples into training sequences of a fixed length."""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import islice
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_warehouse.llm.text import chunks
from retail_warehouse.session import new_run_dir

SEQUENCE_TOKENS = 4096
MAX_SEGMENTS = 256
#: Pieces that one task packs at a time; a piece never waits for another task's.
PIECES_PER_TASK = 20_000
#: Words, and parts of words, whose ids a Python worker remembers (some 150 bytes each); the oldest half goes when there are more.
REMEMBERED = 500_000
REMEMBERED_PARTS = 1_500_000


class WordIds:
    """Token ids of words, as little-endian 32-bit numbers, remembered between texts.

    The tokenizer drops white space and treats what lies between it word by
    word. It lowers case and cuts a word between letters, single digits and
    other characters. Words of plain and Latin-1 letters, digits and ASCII signs are
    cut the same way here, so that their parts are tokenized once for all
    words that hold them; an apostrophe binds letters, and other characters
    can combine, so words with those stay whole, as do words with a special token.
    """

    PART = re.compile(rb"(?:[A-Za-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])+|[0-9]|[!-&(-/:-@\[-`{-~]+")

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile(b"|".join(map(re.escape, special)) or b"(?!)")
        self.words: dict[bytes, bytes] = {}
        self.parts: dict[bytes, bytes] = {}

    def _cut(self, word: bytes) -> list[bytes]:
        if self.special.search(word):
            return [word]
        if word.isalpha():  # ASCII letters alone
            return [word.lower()]
        parts = self.PART.findall(word.lower())
        return parts if sum(map(len, parts)) == len(word) else [word]

    def of(self, words: list[bytes]) -> bytes:
        """The ids of all words in order."""
        for known, most in ((self.words, REMEMBERED), (self.parts, REMEMBERED_PARTS)):
            if len(known) > most:
                for old in list(islice(known, most // 2)):
                    del known[old]
        ids = list(map(self.words.get, words))
        missing = [i for i, known in enumerate(ids) if known is None]
        if missing:
            cut = {w: self._cut(w) for w in {words[i] for i in missing}}
            unknown = list({p for parts in cut.values() for p in parts}.difference(self.parts))
            made = self.tokenizer.encode_batch_fast([p.decode() for p in unknown], add_special_tokens=False)
            self.parts.update(zip(unknown, (np.array(e.ids, "<u4").tobytes() for e in made)))
            self.words.update((w, b"".join(map(self.parts.__getitem__, parts))) for w, parts in cut.items())
            for i in missing:
                ids[i] = self.words[words[i]]
        return b"".join(ids)


@lru_cache(maxsize=1)
def word_ids(path: str) -> WordIds:
    """One memory for all tasks that a Python worker runs."""
    return WordIds(path)


def _tokenized(path: str, end_id: int, longest: int):
    """Pieces of each text: cut after every ``longest`` tokens, the end id included."""
    def run(batches):
        ids = word_ids(path)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for lo, hi in chunks(batch.column("text")):
                rows = []
                for i, text in enumerate(batch.column("text").slice(lo, hi - lo).to_pylist()):
                    all_ids = ids.of((text or "").encode().split()) + end
                    total = len(all_ids) // 4
                    rows += [(i, s, min(longest, total - s), crc32(all_ids[4 * s:4 * (s + longest)]), total)
                             for s in range(0, total, longest)]
                at, start, length, crc, total = (pa.array(c, pa.int64()) for c in zip(*rows))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(lo, hi - lo).take(at), start, length, crc, total],
                    ["id", "start", "length", "ids_crc32", "doc_tokens"])
    return run


def place(tokens: np.ndarray, loss: np.ndarray, limits: tuple[int, int, int]) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each example, by the dot-product heuristic.

    An example takes (tokens, 1 segment, loss-bearing tokens) of a sequence's
    three capacities. A sequence takes, as long as any example fits, the one
    whose shares of the capacities have the largest dot product with the
    shares still free; then the next sequence is opened. Examples of equal
    sizes are interchangeable and counted together.
    """
    sizes, kind, count = np.unique(np.stack([tokens, np.ones_like(tokens), loss], 1), axis=0,
                                   return_inverse=True, return_counts=True)
    kind = kind.reshape(-1)
    waiting = np.split(np.argsort(kind, kind="stable"), np.cumsum(count)[:-1])
    capacity = np.array(limits, np.int64)
    shares = sizes / capacity
    left = count.copy()
    sequence, offset = np.zeros(len(tokens), np.int64), np.zeros(len(tokens), np.int64)
    current, free = 0, capacity.copy()
    for _ in range(len(tokens)):
        fits = (left > 0) & (sizes <= free).all(1)
        if not fits.any():
            current, free = current + 1, capacity.copy()
            fits = left > 0
        best = int(np.argmax(np.where(fits, shares @ (free / capacity), -1.0)))
        left[best] -= 1
        row = waiting[best][left[best]]
        sequence[row], offset[row] = current, capacity[0] - free[0]
        free -= sizes[best]
        if left[best] == 0 and (left == 0).mean() > 0.5:
            alive = left > 0
            sizes, shares, left = sizes[alive], shares[alive], left[alive]
            waiting = [w for w, a in zip(waiting, alive) if a]
    return sequence, offset


def pack(spark: SparkSession, examples: DataFrame, tokens_col: str = "tokens", loss_col: str | None = None,
         max_tokens: int = SEQUENCE_TOKENS, max_segments: int = MAX_SEGMENTS, max_loss: int | None = None) -> DataFrame:
    """Place examples in sequences under limits on tokens, segments and loss-bearing tokens.

    Keeps every row and column and adds ``sequence_id`` and ``offset`` (first
    token's place in the sequence, gapless from 0), replacing columns of these
    names. ``loss_col`` counts an example's loss-bearing tokens (null: none);
    without it all tokens bear loss. Token counts must be 1 to ``max_tokens``
    and loss counts at most ``max_loss``; an example beyond a limit, or with a
    null count, gets a null sequence.

    The examples are dealt at random to tasks of about ``PIECES_PER_TASK``
    rows, each of which leaves one sequence partly empty.
    """
    folder = new_run_dir(spark, "packing")
    examples = examples.drop("sequence_id", "offset")
    share_col = "share" + "_" * max(map(len, examples.columns))  # longer than any name of the input
    examples.write.parquet(f"{folder}/examples")
    examples = spark.read.parquet(f"{folder}/examples")
    shares = max(1, -(-examples.count() // PIECES_PER_TASK))
    limits = (max_tokens, max_segments, max_loss or max_tokens)

    def packed(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        tokens = table.column(tokens_col).cast(pa.int64()).fill_null(0).to_numpy()
        loss = tokens if loss_col is None else table.column(loss_col).cast(pa.int64()).fill_null(0).to_numpy()
        good = (tokens > 0) & (tokens <= limits[0]) & (loss <= limits[2])
        sequence, offset = np.zeros(len(tokens), np.int64), np.zeros(len(tokens), np.int64)
        if good.any():
            sequence[good], offset[good] = place(tokens[good], loss[good], limits)
        sequence += key[0].as_py() << 32
        return (table.drop_columns([share_col])
                .append_column("sequence_id", pa.array(sequence, mask=~good))
                .append_column("offset", pa.array(offset, mask=~good)))

    shape = examples.withColumn("sequence_id", F.lit(None).cast("long")).withColumn("offset", F.lit(None).cast("long")).schema
    share = F.pmod(F.xxhash64(*examples.columns), F.lit(shares))
    return examples.withColumn(share_col, share).groupBy(share_col).applyInArrow(packed, shape)


def pack_texts(spark: SparkSession, docs: DataFrame, tokenizer: str, end_id: int, id_col: str = "doc_id",
               text_col: str = "text", max_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenize texts, cut them where a sequence is full, and pack the pieces.

    ``tokenizer`` is the path of a tokenizer file whose words are tokenized
    one by one. Returns per piece: the id, ``start`` (its document's tokens
    before it), ``length``, ``ids_crc32`` (of its ids as little-endian 32-bit
    numbers), ``doc_tokens`` (with the end id), ``sequence_id`` and
    ``offset``. A null or empty text is the end id alone.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    pieces = source.mapInArrow(
        _tokenized(tokenizer, end_id, max_tokens), f"id {kind}, start long, length long, ids_crc32 long, doc_tokens long")
    return pack(spark, pieces.withColumnRenamed("id", id_col), "length", max_tokens=max_tokens)


def packed_documents(spark: SparkSession, tables_dir: str, docs: DataFrame | None = None) -> DataFrame:
    """All documents (or those given) packed into sequences of 4,096 tokens."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet") if docs is None else docs
    return pack_texts(spark, docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), 2)
