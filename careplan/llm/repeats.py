"""Finding strings of one length that occur more than once in a corpus, without shipping every position.

A *window* is ``length`` consecutive units (bytes or words) of one document. Each window is known by
its *trigger*: the least hash of the short grams inside it. Neighbouring windows mostly
share their trigger, so a document becomes a few runs of windows, and equal windows, wherever they are,
have equal triggers. Only runs whose trigger occurs more than once can hold a repeated window;
only their text is gathered, by trigger, and compared. How, is up to the operator: see ``Repeats.classes``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careplan.llm.staging import staged

MIX = np.uint64(0x9E3779B97F4A7C15)
LAST = (1 << 63) - 1
SALTS = 256
DOCUMENT = ["owner", "version"]  # the document's number and a hash of its text, which tells texts under one number apart
RUNS = "trigger long, owner long, version long, first int, last int, places int"
PHRASES = "trigger long, owner long, version long, first int, phrase binary"
WINDOWS = "name long, trigger long, owner long, version long, first int"
SPANS = "owner long, version long, first int, past int"


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * MIX
    return x ^ (x >> np.uint64(29))


@dataclass(frozen=True)
class Texts:
    """Texts end to end: a hash of each unit, where each text's units begin, and each unit's bytes."""

    hashes: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def as_bytes(data: np.ndarray, offsets: np.ndarray) -> Texts:
    at = np.arange(len(data))
    return Texts(mixed(data.astype(np.uint64) + np.uint64(1)), offsets, at, at + 1)


def as_words(data: np.ndarray, offsets: np.ndarray) -> Texts:
    """Words are what ASCII white space leaves; a word's hash sums its bytes, each times a factor of its place."""
    inside = (data != 32) & ((data < 9) | (data > 13))
    new = inside.copy()
    new[1:] &= ~inside[:-1]
    cuts = offsets[:-1][offsets[:-1] < offsets[1:]]
    new[cuts] = inside[cuts]
    starts = np.flatnonzero(new)
    if not len(starts):
        return Texts(np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64), starts, starts)
    spans = np.diff(np.append(starts, len(data)))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, spans)
    factors = mixed(np.arange(1, spans.max() + 1, dtype=np.uint64)) | np.uint64(1)
    values = (data[starts[0]:].astype(np.uint64) + np.uint64(1)) * inside[starts[0]:] * factors[place]
    lengths = np.add.reduceat(inside[starts[0]:].astype(np.int64), starts - starts[0])
    return Texts(mixed(np.add.reduceat(values, starts - starts[0])), np.searchsorted(starts, offsets), starts, starts + lengths)


def grams(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of each ``length`` consecutive units, from hashes of halves."""
    done, made = None, 0
    power, size = hashes, 1
    while True:
        if length & size:
            if done is None:
                done = power
            else:
                n = max(0, min(len(done), len(power) - made))
                done = mixed(done[:n] * MIX + power[made:made + n])
            made += size
        if made == length:
            return done
        n = max(0, len(power) - size)
        power = mixed(power[:n] * MIX + power[size:size + n])
        size *= 2


def least(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` consecutive values."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:len(values) - size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def numbered(keys: np.ndarray) -> np.ndarray:
    """The place of each key among the different keys, in their order."""
    order = np.argsort(keys)
    ranks = np.zeros(len(keys), np.int64)
    ranks[order[1:]] = np.cumsum(keys[order[1:]] != keys[order[:-1]])
    return ranks


def window_starts(rows: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The first unit of every window that lies in one text, and the number of its text."""
    counts = np.maximum(np.diff(rows) - length + 1, 0)
    text = np.repeat(np.arange(len(counts)), counts)
    return np.arange(len(text)) + (rows[:-1] - np.cumsum(counts) + counts)[text], text


def parts(column: pa.Array, most_bytes: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Slices of a binary column of about ``most_bytes``: first and past row, bytes, offsets."""
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        past = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most_bytes)))
        past = min(past, len(column))
        yield row, past, data[offsets[row]:offsets[past]], offsets[row:past + 1] - offsets[row]
        row = past


def flat(batch: pa.RecordBatch, name: str) -> pa.Array:
    column = batch[name]
    return column.cast(pa.binary()) if column.type != pa.binary() else column


@dataclass(frozen=True)
class Repeats:
    """How to read texts, and which repeated windows count.

    ``classes`` takes different phrases end to end (their bytes and units), the first unit of each window, how often the
    corpus holds that window's phrase, and ``length``. It gives equal windows one number, and may give -1 to one that occurs once.
    ``spare_first``: of equal windows, the one that starts first stays (by document, then place); else none does.
    ``trigger``: units of a gram. ``most_runs``: a trigger with more runs is spread by whole windows.
    ``chunk``: bytes that a task compares at a time.
    """

    units: Callable[[np.ndarray, np.ndarray], Texts]
    classes: Callable[[np.ndarray, Texts, np.ndarray, np.ndarray, int], np.ndarray]
    length: int
    trigger: int
    spare_first: bool
    most_runs: int = 20_000
    chunk: int = 2 << 20

    def runs(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The runs of windows of each text that share their trigger, and at how many places it lies in each."""
        for batch in batches:
            owner, version = (batch[c].to_numpy() for c in DOCUMENT)
            for row, past, data, offsets in parts(flat(batch, "text"), self.chunk):
                texts = self.units(data, offsets)
                start, text = window_starts(texts.rows, self.length)
                if not len(start):
                    continue
                gram = grams(texts.hashes, self.trigger)
                place = np.uint64((1 << len(gram).bit_length()) - 1)
                marked = (gram & ~place) | np.arange(len(gram), dtype=np.uint64)
                at = (least(marked, self.length - self.trigger + 1)[start] & place).astype(np.int64)
                moved = np.append(True, (at[1:] != at[:-1]) | (text[1:] != text[:-1]))
                new = np.flatnonzero(moved & np.append(True, (gram[at[1:]] != gram[at[:-1]]) | (text[1:] != text[:-1])))
                last = np.append(new[1:], len(at)) - 1
                own = texts.rows[text[new]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(gram[at[new]].view(np.int64)), pa.array(owner[row:past][text[new]]), pa.array(version[row:past][text[new]]),
                     pa.array((start[new] - own).astype(np.int32)), pa.array((start[last] - own).astype(np.int32)),
                     pa.array(np.add.reduceat(moved, new, dtype=np.int32))],
                    names=["trigger", *DOCUMENT, "first", "last", "places"])

    def phrases(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The text under each of a document's listed runs whose triggers aren't common."""
        return self._listed(batches, common=False)

    def _listed(self, batches: Iterator[pa.RecordBatch], common: bool) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch["runs"].is_valid())
            lists, owner, version = batch["runs"], *(batch[c].to_numpy() for c in DOCUMENT)
            text_of = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
            listed = lists.flatten()
            chosen = listed.field(3).to_numpy(zero_copy_only=False) == common
            trigger, first, last = (listed.field(i).to_numpy()[chosen] for i in range(3))
            bounds = np.searchsorted(text_of[chosen], np.arange(len(lists) + 1))
            for row, past, data, offsets in parts(flat(batch, "text"), self.chunk):
                texts = self.units(data, offsets)
                held = slice(bounds[row], bounds[past])
                text = np.repeat(np.arange(past - row), np.diff(bounds[row:past + 1]))
                own = texts.rows[text]
                start, end = texts.starts[own + first[held]], texts.ends[own + last[held] + self.length - 1]
                whole = data.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(trigger[held]), pa.array(owner[row:past][text]), pa.array(version[row:past][text]), pa.array(first[held]),
                     pa.array([whole[a:b] for a, b in zip(start.tolist(), end.tolist())], pa.binary())],
                    names=["trigger", *DOCUMENT, "first", "phrase"])

    def windows(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Every window of the listed runs with common triggers as a row of its own, named by a hash."""
        for batch in self._listed(batches, common=True):
            if batch.num_rows:
                _, _, data, offsets = next(parts(batch["phrase"], 1 << 62))
                texts = self.units(data, offsets)
                start, text = window_starts(texts.rows, self.length)
                name = grams(texts.hashes, self.length)[start].view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(name), *(batch[c].take(pa.array(text)) for c in ("trigger", *DOCUMENT)),
                     pa.array((batch["first"].to_numpy()[text] + start - texts.rows[text]).astype(np.int32))],
                    names=["name", "trigger", *DOCUMENT, "first"])

    def compared(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Repeated spans among phrases that come sorted by trigger."""
        held, size = [], 0
        for batch in batches:
            while batch.num_rows:
                trigger = batch["trigger"].to_numpy()
                if size >= self.chunk:  # go on to the end of the trigger's group
                    same = int(np.searchsorted(trigger != held[-1]["trigger"][-1].as_py(), True))
                    held.append(batch.slice(0, same))
                    batch = batch.slice(same)
                    if batch.num_rows:
                        yield self._repeated(held)
                        held, size = [], 0
                    continue
                ends = np.cumsum([len(x) for x in batch["phrase"].to_pylist()]) if batch.num_rows else np.zeros(0)
                take = min(batch.num_rows, int(np.searchsorted(ends, self.chunk - size)) + 1)
                held.append(batch.slice(0, take))
                size += int(ends[take - 1])
                batch = batch.slice(take)
        if held:
            yield self._repeated(held)

    def _repeated(self, held: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
        # Each different phrase is read once, however often the corpus holds it.
        coded = rows["phrase"].dictionary_encode()
        phrase = coded.indices.to_numpy()
        trigger, owner, version, begin = (rows[c].to_numpy() for c in ("trigger", *DOCUMENT, "first"))
        if self.spare_first:
            order = np.lexsort((begin, version, owner, trigger))
            phrase, trigger, owner, version, begin = (x[order] for x in (phrase, trigger, owner, version, begin))
        _, _, data, offsets = next(parts(coded.dictionary, 1 << 62))
        texts = self.units(data, offsets)
        start, text = window_starts(texts.rows, self.length)
        copies = np.bincount(phrase, minlength=len(coded.dictionary))[text]
        number = self.classes(data, texts, start, copies, self.length)
        repeated = (number >= 0) & (np.bincount(number + 1, copies)[number + 1] > 1)
        # From the windows of the different phrases to those of the corpus.
        counts = np.bincount(text, minlength=len(coded.dictionary))
        many = counts[phrase]
        row = np.repeat(np.arange(len(phrase)), many)
        window = np.arange(len(row)) + ((np.cumsum(counts) - counts)[phrase] - np.cumsum(many) + many)[row]
        first = begin[row].astype(np.int64) + (start - texts.rows[text])[window]
        out = repeated[window]
        if self.spare_first:
            number = number[window]
            heads = np.zeros(len(start) + 1, np.int64)
            heads[number[::-1]] = np.arange(len(row))[::-1]  # the first one is written last
            head = heads[number]
            # A row that repeats its document holds the first window too, which is no repeat of itself.
            out &= (first != first[head]) | (owner[row] != owner[row[head]]) | (version[row] != version[row[head]])
        out = np.flatnonzero(out)
        new = np.flatnonzero(np.append(True, (np.diff(out) != 1) | (np.diff(row[out]) != 0))) if len(out) else out
        last = np.append(new[1:], len(out))[:len(new)] - 1
        return pa.RecordBatch.from_arrays(
            [pa.array(owner[row[out[new]]]), pa.array(version[row[out[new]]]), pa.array(first[out[new]].astype(np.int32)),
             pa.array((first[out[last]] + self.length).astype(np.int32))], names=[*DOCUMENT, "first", "past"])

    def spread(self, windows: DataFrame) -> DataFrame:
        """Repeated spans of windows of very common triggers, by built-in aggregation that combines before it shuffles."""
        # Equal windows are dealt to as many tasks as there are salts among them, each with a copy of what the group is.
        windows = windows.withColumn("salt", F.pmod(F.xxhash64(*DOCUMENT, "first"), F.lit(SALTS)))
        groups = (windows.groupBy("name", "trigger")
                  .agg(F.min(F.struct(*DOCUMENT, "first")).alias("start"), F.count(F.lit(1)).alias("n"), F.collect_set("salt").alias("salts"))
                  .where("n > 1").select("name", "trigger", "start", F.explode("salts").alias("salt")))
        found = windows.join(groups, ["name", "trigger", "salt"])
        if self.spare_first:
            found = found.where(F.struct(*DOCUMENT, "first") != F.col("start"))
        return found.select(*DOCUMENT, "first", (F.col("first") + self.length).alias("past"))

    def spans(self, docs: DataFrame) -> DataFrame:
        """``doc_id, text, spans``: each row with the units to remove of it; spans may overlap.

        ``docs`` has ``doc_id`` and ``text``, the latter as bytes that are never null. Rows that are equal in both are
        one document. Different texts under one ``doc_id`` are documents of their own, in an order that depends on the texts alone.
        So are texts without a ``doc_id``, which come last.
        """
        docs = docs.select("doc_id", "text", F.coalesce("doc_id", F.lit(LAST)).alias("owner"),
                           F.xxhash64("text", F.isnull("doc_id")).alias("version"))
        runs = docs.mapInArrow(self.runs, RUNS)
        counts = staged(runs.groupBy("trigger").agg(F.sum("places").alias("n")).where("n > 1"), "repeated-triggers")
        # Sets, as rows that repeat a document bring the same runs and spans again.
        lists = staged(
            runs.join(counts, "trigger").groupBy(*DOCUMENT)
            .agg(F.collect_set(F.struct("trigger", "first", "last", (F.col("n") > self.most_runs).alias("common"))).alias("runs")),
            "repeated-runs")
        # A left join, as the last one is: Spark then shuffles the texts once for both.
        listed = docs.join(lists, DOCUMENT, "left")
        found = (listed.mapInArrow(self.phrases, PHRASES).repartition("trigger").sortWithinPartitions("trigger")
                 .mapInArrow(self.compared, SPANS))
        if not counts.where(F.col("n") > self.most_runs).isEmpty():
            found = found.unionByName(self.spread(listed.mapInArrow(self.windows, WINDOWS)))
        spans = found.groupBy(*DOCUMENT).agg(F.collect_set(F.struct("first", "past")).alias("spans"))
        return docs.join(spans, DOCUMENT, "left").select("doc_id", "text", F.coalesce("spans", F.array()).alias("spans"))


def covered(spans: list[dict], size: int) -> np.ndarray:
    """Which of ``size`` units the spans cover."""
    change = np.zeros(size + 1, np.int64)
    if spans:
        np.add.at(change, [s["first"] for s in spans], 1)
        np.add.at(change, [s["past"] for s in spans], -1)
    return np.cumsum(change[:-1]) > 0
