"""Packing tokenised documents into training windows of one length."""

from __future__ import annotations

import functools
import heapq
import re
import string
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careplan.llm.staging import staged

#: Signs that never begin a special token or a contraction.
SIGNS = string.punctuation.replace("<", "").replace("'", "")
#: Latin letters, with and without accents, each of one code point.
LETTERS = string.ascii_letters + "".join(c for c in map(chr, range(0xC0, 0x180)) if c.isalpha())
PIECES = "doc_id long, start long, length long, doc_tokens long, ids binary"


class WordEncoder:
    """Encodes texts through a memory of words, as little-endian 32-bit ids.

    The tokenizer drops white space and never merges across it, so a text's ids are those
    of its space-separated parts. A part met before costs one look-up. When the memory holds ``most_words``,
    a new one is begun, and words still in use move there from the last one. If the tokenizer also changes
    letters one by one and parts them from signs, plain words go straight to its model.
    """

    def __init__(self, tokenizer_json: str, most_words: int = 400_000):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenize = self.tokenizer.model.tokenize
        self.most_words = most_words
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.mark, self.mark_id = next(
            (t.content, i) for i, t in sorted(self.tokenizer.get_added_tokens_decoder().items()) if t.special)
        pieces = {c: self._pieces(c) for c in LETTERS}
        self.letters = {ord(c): p[0] for c, p in pieces.items() if len(p) == 1}
        letters = "".join(map(chr, self.letters))
        self.parts_signs = bool(letters) and self._pieces(letters + SIGNS) == [letters.translate(self.letters), SIGNS]
        #: A word of plain letters and the signs after it.
        self.plain = re.compile(f"([{letters}]+)([{re.escape(SIGNS)}]*)") if self.parts_signs else None

    def _pieces(self, text: str) -> list[str]:
        """What the tokenizer hands to its model for a text."""
        if self.tokenizer.normalizer:
            text = self.tokenizer.normalizer.normalize_str(text)
        return [p for p, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)] if self.tokenizer.pre_tokenizer else [text]

    def _piece_ids(self, piece: str) -> bytes:
        return array("I", [t.id for t in self.tokenize(piece)]).tobytes()

    def _learn(self, words: list[str]) -> None:
        """Encode new words: plain ones by their parts, the others in one go, with a special token between them."""
        if self.parts_signs:
            others, known = [], self.known
            for word in words:
                if plain := self.plain.fullmatch(word):
                    stem, signs = plain.groups()
                    lower = stem.lower()
                    ids = known.get(lower) or self.older.get(lower)
                    if not ids:
                        ids = known[lower] = self._piece_ids(stem.translate(self.letters))
                    if signs:
                        if signs not in known:
                            known[signs] = self._piece_ids(signs)
                        ids += known[signs]
                    known[word] = ids
                else:
                    others.append(word)
            words = others
        if not words:
            return
        plain = [w for w in words if "<" not in w]
        ids = np.array(self.tokenizer.encode_batch_fast([self.mark.join(plain)], add_special_tokens=False)[0].ids, "<u4")
        ends = np.append(np.flatnonzero(ids == self.mark_id), len(ids))
        raw, start = ids.tobytes(), 0
        for word, end in zip(plain, ends.tolist()):
            self.known[word] = raw[4 * start:4 * end]
            start = end + 1
        for word in words:
            if "<" in word:
                self.known[word] = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        words = text.replace("\n", " ").split(" ")
        if new := set(words).difference(self.known):
            if len(self.known) + len(new) > self.most_words:
                self.older, self.known = self.known, {}
                new = set(words)
            if again := list(filter(self.older.__contains__, new)):
                self.known.update(zip(again, map(self.older.__getitem__, again)))
                new.difference_update(again)
            self._learn(list(new))
        return b"".join(map(self.known.__getitem__, words))


@functools.lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> WordEncoder:
    """One encoder for each Python worker, so that its memory serves later tasks too."""
    return WordEncoder(tokenizer_json)


def tokenised_pieces(docs: DataFrame, tokenizer_json: str, capacity: int = 4096, end_id: int = 2) -> DataFrame:
    """Each document's ids and ``end_id``, cut into pieces of ``capacity`` and a rest.

    Returns ``doc_id, start, length, doc_tokens, ids``; ``ids`` holds little-endian
    unsigned 32-bit ids. A null or empty text gives one piece with only ``end_id``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
                            ("doc_tokens", pa.int64()), ("ids", pa.binary())])
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part, rows = batch.slice(at, 500), []
                for doc_id, text in zip(part["doc_id"].to_pylist(), part["text"].to_pylist()):
                    ids = (encoder.encode(text) if text else b"") + end
                    for i in range(0, len(ids), 4 * capacity):
                        piece = ids[i:i + 4 * capacity]
                        rows.append((doc_id, i // 4, len(piece) // 4, len(ids) // 4, piece))
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].alias("text")).mapInArrow(cut, PIECES)


def even_windows(lengths: np.ndarray, windows: int) -> np.ndarray:
    """Deal ``lengths`` into ``windows`` of near-equal sums by largest differencing.

    Every piece starts as a partial partition that holds it in one window. The two partial
    partitions with the largest imbalance are merged again and again, the fullest windows of one
    with the emptiest of the other, until one is left. Returns the window of each piece.
    """
    n = len(lengths)
    single = np.zeros(windows, np.int64)
    heap = []
    for i, length in enumerate(lengths.tolist()):
        sums, held = single.copy(), np.full(windows, -1)
        sums[-1], held[-1] = length, i
        heap.append((-length, i, sums, held))
    heapq.heapify(heap)
    joins, made = [], n  # of each merge, the pairs of nodes that share a window from then on
    while len(heap) > 1:
        _, _, sums, held = heapq.heappop(heap)
        _, _, other, others = heapq.heappop(heap)
        other, others = other[::-1], others[::-1]
        sums = sums + other
        both = np.flatnonzero((held >= 0) & (others >= 0))
        ids = made + np.arange(len(both))
        joins.append((ids, held[both], others[both]))
        held = np.where(held >= 0, held, others)
        held[both] = ids
        made += len(both)
        order = np.argsort(sums, kind="stable")
        sums, held = sums[order], held[order]
        heapq.heappush(heap, (int(sums[0] - sums[-1]), made + len(joins), sums, held))
    window = np.full(made, -1)
    _, _, _, held = heap[0]
    window[held[held >= 0]] = np.flatnonzero(held >= 0)
    for ids, left, right in reversed(joins):
        window[left] = window[ids]
        window[right] = window[ids]
    return window[:n]


def fill_windows(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The window of each piece; one more window is opened while any is over capacity."""
    windows = max(1, -(-int(lengths.sum()) // capacity))
    while True:
        window = even_windows(lengths, windows)
        if np.bincount(window, weights=lengths).max() <= capacity:
            return window
        windows += 1


def pack(pieces: DataFrame, capacity: int = 4096, group_tokens: int = 1 << 20) -> DataFrame:
    """Give each piece a window: ``piece, sequence_id, offset``, gapless from offset 0.

    ``pieces`` has a unique ``piece`` and its ``length``, at most ``capacity``. Pieces are dealt by
    hash into groups of about ``group_tokens``, each packed by itself. An empty table
    gives an empty result.
    """
    total = pieces.agg(F.coalesce(F.sum("length"), F.lit(0)).alias("n")).first()["n"]
    groups = total // group_tokens + 1

    def place(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("piece", ignore_index=True)
        lengths = rows["length"].to_numpy()
        full = lengths == capacity
        window = np.zeros(len(rows), np.int64)
        window[full] = np.arange(full.sum())
        if not full.all():
            window[~full] = full.sum() + fill_windows(lengths[~full], capacity)
        offset = rows.groupby(window)["length"].cumsum() - rows["length"]
        return pd.DataFrame({"piece": rows["piece"], "sequence_id": rows["grp"] * (1 << 32) + window, "offset": offset})

    return (pieces.select("piece", "length", F.pmod(F.xxhash64("piece"), F.lit(groups)).alias("grp"))
            .groupBy("grp").applyInPandas(place, "piece long, sequence_id long, offset long"))


def pack_documents(docs: DataFrame, tokenizer_json: str, capacity: int = 4096, end_id: int = 2) -> DataFrame:
    """Tokenise and pack documents into windows of at most ``capacity`` ids.

    A document longer than a window fills whole windows; its rest, and every shorter
    document, stays in one piece. A null text counts as empty; rows that repeat a
    ``doc_id`` are packed each for itself; columns other than ``doc_id`` and ``text`` are
    ignored. An empty table gives an empty result.

    Returns ``doc_id, start, length, doc_tokens, ids, sequence_id, offset``.
    """
    pieces = staged(tokenised_pieces(docs, tokenizer_json, capacity, end_id)
                    .withColumn("piece", F.monotonically_increasing_id()), "token-pieces")
    return pieces.join(pack(pieces, capacity), "piece").drop("piece")
