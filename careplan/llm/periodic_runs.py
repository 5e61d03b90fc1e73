"""Finding and collapsing text that repeats itself in place: phrases said over and over, several times in a row."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careplan.llm.repeats import Texts, as_words, flat, grams, mixed, parts, window_starts

REPEATS = 4  # a run holds its period at least so often
SHORTEST = 6  # words of a run, at least
# A run with period q makes its words equal to those q further on, for max(SHORTEST - q, (REPEATS - 1) * q) >= GRAM words.
GRAM = 5
MIXED = object()
COLLAPSED = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed binary"


def islands(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """First and past word of the stretches that may hold runs; every run lies in one of them.

    In a run each gram comes again within the same text, at most a third of the stretch away. Grams are told
    apart by part of their hash: a clash only lets a stretch in that holds no run.
    """
    start, text = window_starts(texts.rows, GRAM)
    if not len(start):
        return start, start
    place = np.uint64((1 << len(texts.hashes).bit_length()) - 1)
    keys = np.sort((mixed(grams(texts.hashes, GRAM)[start] + mixed(text.astype(np.uint64))) & ~place) | start.astype(np.uint64))
    at = (keys & place).astype(np.int64)
    same = (keys[1:] & ~place) == (keys[:-1] & ~place)
    near = np.full(len(texts.hashes) + 1, np.iinfo(np.int64).max)
    gap = np.diff(at)[same]
    near[at[:-1][same]] = gap
    near[at[1:][same]] = np.minimum(near[at[1:][same]], gap)
    held = np.concatenate([[False], near < np.iinfo(np.int64).max])
    first, past = np.flatnonzero(held[1:] & ~held[:-1]), np.flatnonzero(held[:-1] & ~held[1:])
    if not len(first):
        return first, past
    wanted = np.minimum.reduceat(near, first) * (REPEATS - 1) <= past - first + GRAM - 1
    return first[wanted], past[wanted] + GRAM - 1


def suffix_order(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes of ``words`` in order, and how many words each shares with the one before, by prefix doubling."""
    n = len(words)
    rank = np.unique(words, return_inverse=True)[1].astype(np.int64)
    levels = [rank]
    while rank.max() < n - 1:
        step = 1 << (len(levels) - 1)
        after = np.zeros(n, np.int64)
        after[:n - step] = rank[step:] + 1
        rank = np.unique(rank * (n + 1) + after, return_inverse=True)[1]
        levels.append(rank)
    order = np.argsort(rank)
    a, b, shared = order[:-1].copy(), order[1:].copy(), np.zeros(n - 1, np.int64)
    for i in range(len(levels) - 1, -1, -1):
        inside = np.maximum(a, b) < n
        same = np.zeros(n - 1, bool)
        same[inside] = levels[i][a[inside]] == levels[i][b[inside]]
        for x in (a, b, shared):
            x[same] += 1 << i
    return order, np.append(0, shared)


class Intervals:
    """The LCP-interval tree of a sequence, walked from the leaves up, and the maximal pairs that are runs.

    An interval is all places where one string of words starts. Two of them are a maximal pair if neither the words
    before nor those after agree. A pair ``q`` apart that agrees for at least ``(REPEATS - 1) * q`` words is a run as it stands.
    Places are listed with the class of the word before them, while that is the same for all: such lists need not be compared.
    Else each place meets its nearest neighbours of the other list. That finds every run: between its first two periods no
    third place of the same string can lie, or the run had a shorter period.
    """

    def __init__(self, before: dict[int, int]):
        self.before = before
        self.pairs: dict[tuple[int, int], int] = {}

    def join(self, one: tuple[list, object], other: tuple[list, object], depth: int) -> tuple[list, object]:
        """Two children of an interval of ``depth`` shared words become one list."""
        (many, left), (few, right) = (one, other) if len(one[0]) >= len(other[0]) else (other, one)
        alike = left == right and left is not MIXED
        if not alike:
            before, reach = self.before, depth // (REPEATS - 1)
            for x in few:
                i = bisect_left(many, x)
                for y in many[max(i - 1, 0):i + 1]:
                    period = abs(x - y)
                    if period <= reach and depth + period >= SHORTEST and before[x] != before[y]:
                        run = (min(x, y), depth + period)
                        self.pairs[run] = min(period, self.pairs.get(run, period))
        if len(few) > 8:
            many += few
            many.sort()
        else:
            for x in few:
                insort(many, x)
        return many, left if alike else MIXED

    def walk(self, places: list[int], shared: list[int]) -> None:
        """``places`` in the order of their suffixes; ``shared`` words of each with the next one."""
        open_: list[tuple[int, tuple[list, object]]] = []
        for place, depth in zip(places, shared):
            interval = ([place], self.before[place])
            while open_ and open_[-1][0] > depth:
                deeper, held = open_.pop()
                interval = self.join(held, interval, deeper)
            if open_ and open_[-1][0] == depth:
                open_[-1] = (depth, self.join(open_[-1][1], interval, depth))
            elif depth >= GRAM:
                open_.append((depth, interval))


def find_runs(texts: Texts) -> np.ndarray:
    """``start, length, period`` of every run, in order; places count through all texts."""
    first, past = islands(texts)
    if not len(first):
        return np.zeros((0, 3), np.int64)
    # The stretches end to end, each with words of its own and closed by a mark, so that no string reaches beyond one.
    sizes = past - first + 1
    island = np.repeat(np.arange(len(first)), sizes)
    place = np.arange(len(island)) + (first - np.cumsum(sizes) + sizes)[island]
    marks = np.cumsum(sizes) - 1
    codes = np.append(texts.hashes, np.uint64(0))[place]
    codes[marks] = 0
    codes = np.unique(codes, return_inverse=True)[1] + island * (len(island) + 1)
    codes[marks] = codes.max() + 1 + np.arange(len(marks))
    order, shared = suffix_order(codes)
    # The classes of words before: the text's first word has none.
    before = np.unique(np.append(texts.hashes[-1:], texts.hashes), return_inverse=True)[1][place]
    before[np.isin(place, texts.rows[:-1])] = -1
    tree = Intervals(dict(zip(place.tolist(), before.tolist())))
    tree.walk(place[order].tolist(), np.append(shared[1:], 0).tolist())
    return np.array(sorted((start, length, period) for (start, length), period in tree.pairs.items()), np.int64).reshape(-1, 3)


def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, past, data, offsets in parts(flat(batch, "text"), 1 << 19):
            texts = as_words(data, offsets)
            runs = find_runs(texts)
            again = np.zeros(len(texts.hashes) + 1, np.int64)
            np.add.at(again, runs[:, 0] + runs[:, 2], 1)
            np.add.at(again, runs[:, 0] + runs[:, 1], -1)
            again = np.cumsum(again)[:-1] > 0
            whole, kept = data.tobytes(), []
            for i in range(past - row):
                words = whole[offsets[i]:offsets[i + 1]].split()
                drop = again[texts.rows[i]:texts.rows[i + 1]]
                kept.append(b" ".join([w for w, d in zip(words, drop.tolist()) if not d] if drop.any() else words))
            bounds = np.searchsorted(runs[:, 0], texts.rows)
            own = texts.rows[np.searchsorted(texts.rows, runs[:, 0], "right") - 1]
            fields = [pa.array(x) for x in (runs[:, 0] - own, runs[:, 1], runs[:, 2])]
            found = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.StructArray.from_arrays(fields, ["start", "length", "period"]))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].slice(row, past - row), pa.array(np.diff(texts.rows)), found, pa.array(kept, pa.binary())],
                names=["doc_id", "n_words", "runs", "collapsed"])


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Find every stretch of a text that repeats its first words at least four times in all, and keep these once.

    Words are what ASCII white space leaves, compared by a 64-bit hash. A run is a stretch of at least six words with smallest
    period ``q`` and at least ``4 * q`` words that can't be extended. Every word that lies in a run after its first ``q`` words goes.

    Each row is its own text, so rows that repeat a ``doc_id`` or have none get results of their own. A null or empty
    text has no words and no runs. An empty table gives an empty result; columns other than ``doc_id`` and ``text`` are ignored.

    Returns ``doc_id, n_words, runs`` (``start, length, period`` in words, in this order) and ``collapsed``, the words
    left, joined by single spaces.
    """
    texts = docs.select(docs["doc_id"].cast("long").alias("doc_id"), F.coalesce(docs["text"], F.lit("")).cast("binary").alias("text"))
    return texts.mapInArrow(collapse, COLLAPSED).withColumn("collapsed", F.col("collapsed").cast("string"))
