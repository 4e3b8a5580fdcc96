"""Packing of documents into fixed-length token sequences.

The documents of an input split form one token stream in their stored order.
Cuts between sequences are chosen by dynamic programming: a cut after a
document is free, after a sentence it costs a little, inside a sentence it
costs more, and every missing token of a sequence costs one. The best
predecessor of each possible cut is the minimum over the cuts at most one
sequence length back, which a monotone queue yields in constant time.

Splits are packed independently, so no shuffle takes place and a lost task is
simply run again. Each split leaves at most one partly filled last sequence.
"""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tokens import default_tokenizer, encoder, slices_by_size
from tessera.sources.tables import read_table

PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
)


def best_cuts(positions: np.ndarray, penalties: np.ndarray, length: int, closed: bool) -> list[int]:
    """The cheapest cuts of a token stream into windows of at most ``length`` tokens.

    ``positions`` are the allowed cuts in ascending order, from 0 to the end of
    the stream and never more than ``length`` apart. An open stream is cut only as far as its
    continuation cannot change much: the last cut is the best start of the next window.
    """
    pos, pen = positions.tolist(), penalties.tolist()
    before = [0] * len(pos)
    # The queue holds predecessors by ascending cost; its head is the best within reach.
    queue: deque[tuple[float, int]] = deque([(0.0, 0)])
    for k in range(1, len(pos)):
        at = pos[k]
        while at - pos[queue[0][1]] > length:
            queue.popleft()
        value, before[k] = queue[0]
        # Cost up to this cut plus its position: padding of a later window is length - (end - start).
        value += length + pen[k]
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, k))
    k = len(pos) - 1 if closed else queue[0][1]
    cuts = [pos[k]]
    while k:
        k = before[k]
        cuts.append(pos[k])
    return cuts[::-1]


class _Stream:
    """Documents waiting to be packed: their tokens in order, with where each piece of a document begins."""

    def __init__(self, length: int, ends_sentence: np.ndarray, sentence_cost: float, inner_cost: float):
        self.length, self.ends_sentence = length, ends_sentence
        self.sentence_cost, self.inner_cost = sentence_cost, inner_cost
        self.ids: list[np.ndarray] = []
        self.parts: list[tuple[int | None, int, int, int]] = []  # doc_id, first token, tokens here, tokens in all
        self.size = self.sequences = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.ids.append(ids)
        self.parts.append((doc_id, 0, len(ids), len(ids)))
        self.size += len(ids)

    def _allowed_cuts(self, ids: np.ndarray, doc_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        step = min(64, self.length)
        cost = np.full(len(ids) + 1, np.inf)
        cost[step::step] = self.inner_cost
        cost[1:][self.ends_sentence[ids]] = self.sentence_cost
        cost[doc_ends] = 0
        cost[0] = 0
        positions = np.flatnonzero(np.isfinite(cost))
        return positions, cost[positions]

    def pack(self, closed: bool) -> list[tuple]:
        """Rows of the pieces of finished sequences; what follows the last cut waits for more documents."""
        if not self.size:
            return []
        ids = np.concatenate(self.ids)
        doc_ends = np.cumsum([n for _, _, n, _ in self.parts])
        cuts = best_cuts(*self._allowed_cuts(ids, doc_ends), self.length, closed)
        data, rows, rest = ids.tobytes(), [], []
        base, w = TaskContext.get().partitionId() << 33, 1
        at = 0
        for doc_id, first, n, total in self.parts:
            end, origin = at + n, at - first
            while at < end and w < len(cuts):
                stop = min(end, cuts[w])
                rows.append((doc_id, at - origin, stop - at, zlib.crc32(data[4 * at : 4 * stop]), total,
                             base + self.sequences + w - 1, at - cuts[w - 1]))
                at = stop
                w += at == cuts[w]
            if at < end:
                rest.append((doc_id, at - origin, end - at, total))
            at = end
        self.sequences += len(cuts) - 1
        self.ids, self.parts, self.size = [ids[cuts[-1] :].copy()], rest, len(ids) - cuts[-1]
        return rows


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    length: int = 2048,
    end_id: int = 1,
    sentence_cost: float = 2.0,
    inner_cost: float = 16.0,
    horizon: int = 1_000_000,
) -> DataFrame:
    """One row per piece of a document, with its place in a sequence of at most ``length`` tokens.

    A document is the ids of its text followed by ``end_id``; every id lies in exactly one piece.
    Cuts are chosen over ``horizon`` tokens at a time, which bounds a task's memory. A null or
    empty text is a document of one id. Rows with a null or repeated doc_id are packed like any
    other; an empty table gives no rows. Other columns of ``docs`` are not read.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = encoder(tokenizer)
        # A token that closes with a full stop, a question or exclamation mark, or holds a line end.
        ends = np.array([s.endswith((".", "!", "?")) or "Ċ" in s for s in enc.strings])
        stream = _Stream(length, ends, sentence_cost, inner_cost)
        for batch in batches:
            doc_ids, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for part in slices_by_size(texts):
                for doc_id, ids in zip(doc_ids[part], enc.encode(texts[part])):
                    stream.add(doc_id, np.append(ids, np.uint32(end_id)))
                if stream.size >= horizon:
                    yield _rows(stream.pack(closed=False))
        yield _rows(stream.pack(closed=True))

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(pack, PIECES)


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    names = [c.split()[0] for c in PIECES.split(", ")]
    columns = list(zip(*rows)) or [[]] * len(names)
    return pa.record_batch([pa.array(c, pa.int64()) for c in columns], names=names)


def run_pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents", "doc_id", "text"), default_tokenizer())
