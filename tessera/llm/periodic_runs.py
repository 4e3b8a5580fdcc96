"""Stretches of a text that repeat the same few words over and over, and the text without the repetitions.

A run is a stretch of words whose smallest period goes at least four times into its length, and which cannot be made longer. If a run
starts at word s and has period q, then the text from s on and the text from s + q on agree for all of the run but one period,
and no further in either direction. So runs are those maximal pairs whose distance is small against what they have in common:

1. The suffixes of a text that repeat a few words are sorted by doubling the compared length, and neighbours get the length of their common prefix.
2. These lengths span the tree of LCP intervals, which is walked from the bottom up. Every interval keeps its suffixes in text
   order, each classed by the word to its left.
3. Where intervals join, the suffixes of the smaller one look for their neighbours in the larger one. A pair with different left
   words is maximal. If its distance is short enough, it is a run as it stands: nothing needs to be extended or checked again.

Only neighbours can count: within so short a distance equal prefixes follow each other at the period, and all but the first have the same left word.
"""

from __future__ import annotations

from bisect import bisect, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_RUNS = "array<struct<start:long,length:long,period:long>>"


def _sorted_suffixes(words: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes that share their first words with another one, in order, and the common prefix of each with the one before.

    Suffixes with fewer than ``least`` common words may be missing. The last word must be unlike all others.
    """
    order = np.argsort(words, kind="stable")
    ordered = words[order]
    first = np.concatenate(([True], ordered[1:] != ordered[:-1]))
    ranks = np.empty(len(words), dtype=np.int32)
    ranks[order] = np.flatnonzero(first)[np.cumsum(first) - 1]
    shared = ~(first & np.append(first[1:], True))
    active, compared, levels = order[shared], 1, [ranks]
    suffixes = active
    while len(active):
        if compared <= least:
            suffixes = active
        # A group keeps its place; within it suffixes are ordered by the words that follow the compared ones.
        old, following = ranks[active].astype(np.int64), ranks[active + compared]
        order = np.argsort(old << 32 | following, kind="stable")
        active, old, following = active[order], old[order], following[order]
        at = np.arange(len(active))
        new_group = np.concatenate(([True], old[1:] != old[:-1]))
        new_part = new_group | np.concatenate(([True], following[1:] != following[:-1]))
        group_start, part_start = (np.maximum.accumulate(np.where(new, at, 0)) for new in (new_group, new_part))
        ranks = ranks.copy()
        ranks[active] = old + part_start - group_start
        levels.append(ranks)
        active, compared = active[~(new_part & np.append(new_part[1:], True))], 2 * compared
    suffixes = suffixes[np.argsort(ranks[suffixes])]
    common = np.zeros(len(suffixes), dtype=np.int64)
    for level in range(len(levels) - 1, -1, -1):
        same = levels[level][suffixes[1:] + common[1:]] == levels[level][suffixes[:-1] + common[1:]]
        common[1:] += same.astype(np.int64) << level
    return suffixes, common


def find_runs(words: np.ndarray, repeats: int = 4, least_length: int = 6) -> list[tuple[int, int, int]]:
    """start, length and smallest period of every run of at least ``repeats`` (three or more) periods and ``least_length`` words, in order.

    ``words`` holds a number for each word. Texts may be joined if they have no number in common.
    """
    if repeats < 3:
        raise ValueError("runs need at least three periods")
    least = min(max(least_length - q, (repeats - 1) * q) for q in range(1, max(2, least_length)))
    suffixes, common = _sorted_suffixes(np.append(words, -1), least)
    if not len(suffixes):
        return []
    # Trees in which no two suffixes lie near enough to each other have no run.
    tree = np.cumsum(common < least)
    by_place = np.lexsort((suffixes, tree))
    gaps = np.diff(suffixes[by_place])
    gaps[np.diff(tree[by_place]) > 0] = np.iinfo(np.int64).max
    nearest, longest = np.full(tree[-1] + 1, np.iinfo(np.int64).max), np.zeros(tree[-1] + 1, dtype=np.int64)
    np.minimum.at(nearest, tree[by_place][1:], gaps)
    np.maximum.at(longest, tree, common)
    hopeful = (nearest <= longest // (repeats - 1))[tree]
    suffixes, common = suffixes[hopeful], np.where(common < least, 0, common)[hopeful]

    left = np.concatenate(([-1], words)).tolist()
    periods: dict[tuple[int, int], int] = {}

    def joined(a: list[int], b: list[int], depth: int) -> list[int]:
        """Both lists of suffixes in one, after their near maximal pairs are noted; all pairs have ``depth`` words in common."""
        small, large = (a, b) if len(a) < len(b) else (b, a)
        for p in small:
            at = bisect(large, p)
            for other in large[max(at - 1, 0) : at + 1]:
                start, period = min(p, other), abs(p - other)
                length = depth + period
                if left[p] != left[other] and length >= max(least_length, repeats * period):
                    key = (start, length)
                    periods[key] = min(period, periods.get(key, period))
        for p in small:
            insort(large, p)
        return large

    # Intervals that are still open: their depth and their suffixes so far.
    above: list[tuple[int, list[int]]] = []
    current: list[int] = []
    for suffix, depth in zip([*suffixes.tolist(), 0], [*common.tolist(), 0]):
        while above and above[-1][0] >= depth:
            inner, held = above.pop()
            current = joined(held, current, inner)
        if depth:
            above.append((depth, current))
        current = [suffix]
    return sorted((start, length, period) for (start, length), period in periods.items())


def _of_texts(texts: list[bytes | None], repeats: int, least_length: int) -> Iterator[tuple[list[tuple[int, int, int]], bytes]]:
    """Runs of each text, and its words without those that only repeat, joined by blanks."""
    split = [(t or b"").split() for t in texts]
    numbers: list[int] = []
    used = 0
    for words in split:
        distinct = dict.fromkeys(words)
        number = dict(zip(distinct, range(used, used + len(distinct))))
        numbers.extend(map(number.__getitem__, words))
        used += len(distinct)
    runs = find_runs(np.array(numbers, dtype=np.int64), repeats, least_length)
    at = offset = 0
    for words in split:
        mine = []
        while at < len(runs) and runs[at][0] < offset + len(words):
            mine.append((runs[at][0] - offset, *runs[at][1:]))
            at += 1
        offset += len(words)
        if mine:
            kept = np.ones(len(words), dtype=bool)
            for start, length, period in mine:
                kept[start + period : start + length] = False
            words = [words[i] for i in np.flatnonzero(kept).tolist()]
        yield mine, b" ".join(words)


def periodic_runs(docs: DataFrame, repeats: int = 4, least_length: int = 6, batch_bytes: int = 4_000_000) -> DataFrame:
    """doc_id, runs and collapsed for every row of ``docs`` (doc_id, text; other columns are not read).

    Words lie between ASCII white space and are compared as they are written. ``runs`` holds start (the number of its first word, from 0),
    length and period of each run in words, by start and period. ``collapsed`` has the text's words without those that a run
    contains after its first period, joined by single blanks. A text that is null or has no word has no runs and an empty ``collapsed``. Repeated
    rows and rows without a doc_id are treated like all others. Texts are compared only with themselves, about ``batch_bytes`` of them at a time.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = size = 0
            texts = batch.column(1)
            lengths = pa.compute.binary_length(texts).fill_null(0).to_pylist()
            for i, length in enumerate(lengths, 1):
                size += length
                if size >= batch_bytes or i == len(lengths):
                    found = list(_of_texts(texts[start:i].to_pylist(), repeats, least_length))
                    runs = [r for mine, _ in found for r in mine]
                    ends = np.cumsum([0] + [len(mine) for mine, _ in found])
                    fields = [pa.array([r[f] for r in runs], pa.int64()) for f in range(3)]
                    lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(fields, ["start", "length", "period"]))
                    collapsed = pa.array([c for _, c in found], pa.binary())
                    yield pa.record_batch([batch.column(0)[start:i], lists, collapsed], names=["doc_id", "runs", "collapsed"])
                    start, size = i, 0

    source = docs.select("doc_id", F.col("text").cast("string").cast("binary"))
    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(search, f"doc_id {kind}, runs {_RUNS}, collapsed binary").withColumn("collapsed", F.col("collapsed").cast("string"))


def run_digests(found: DataFrame) -> DataFrame:
    """One line per document from ``periodic_runs``: the number of runs, the one with the most periods, and checksums.

    The leading run is that with the largest length / period, the first of equal ones; its columns are null without runs. ``runs_sha256`` is taken over
    a line ``start,length,period`` for each run, ``collapsed_sha256`` over the collapsed text.
    """
    leading = F.reduce(
        "runs", F.lit(None).cast("struct<start:long,length:long,period:long>"),
        lambda best, run: F.when(best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best),
    )
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("leading", leading).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "leading.start", "leading.length", "leading.period",
        F.expr("1000 * leading.length div leading.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
