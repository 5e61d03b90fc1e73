"""Removing long byte strings that a corpus holds more than once, every copy of them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careplan.llm.repeats import Repeats, Texts, as_bytes, covered, numbered

CLEANED = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"


def dictionary_order(data: np.ndarray, texts: Texts, starts: np.ndarray, copies: np.ndarray, length: int) -> np.ndarray:
    """The rank of the suffix at each of ``starts`` among all suffixes of the dictionary, by its first ``length`` bytes.

    Suffixes are sorted by eight bytes first. Then ranks of two neighbouring strings make that of both together,
    which doubles what is sorted by, up to ``length``. Strings that leave their phrase are left out.
    """
    size = min(8, length)
    eight = np.lib.stride_tricks.sliding_window_view(np.append(data, np.zeros(7, np.uint8)), 8)
    keys = np.ascontiguousarray(eight).view(">u8").ravel().astype(np.uint64) >> np.uint64(8 * (8 - size))
    left = np.repeat(texts.rows[1:], np.diff(texts.rows)) - np.arange(len(data))
    ranks = numbered(keys)
    while size < length:
        step = min(size, length - size)
        size += step
        at = np.flatnonzero(left >= size)
        ranks[at] = numbered(ranks[at] << 32 | ranks[at + step])
    return ranks[starts]


def remove_repeated_strings(docs: DataFrame, length: int = 200, trigger: int = 16, most_phrases: int = 20_000) -> DataFrame:
    """Remove every byte covered by a ``length``-byte string that also starts anywhere else.

    Texts are read as UTF-8 bytes. All strings are judged on the input; none crosses documents.

    Each text is parsed into phrases at rolling-hash triggers of ``trigger`` bytes. A phrase runs on until
    every string that belongs to its trigger is complete, so none is cut between phrases. The dictionary holds
    each different phrase once, and its suffixes are sorted. The parse, sorted by phrase, tells where and how often the
    corpus has each. Together they give the order of the corpus as far as ``length`` bytes tell it: strings of one rank are
    equal. Phrases whose trigger occurs more than ``most_phrases`` times are too many for one task; their strings are counted by hash.

    A null text counts as empty. Rows that repeat a ``doc_id``, or have none, are texts like all others, so that rows with
    the same text are copies of each other. An empty table gives an empty result; columns other than ``doc_id`` and
    ``text`` are ignored.

    Returns ``doc_id, n_bytes, n_removed, n_spans, kept``: ``n_spans`` counts maximal removed runs, and
    ``kept`` has the remaining bytes, which may cut a character.
    """
    texts = docs.select(docs["doc_id"].alias("doc_id"), F.coalesce(docs["text"], F.lit("")).cast("binary").alias("text"))
    found = Repeats(as_bytes, dictionary_order, length, trigger, spare_first=False, most_runs=most_phrases).spans(texts)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, spans in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "spans"))):
                if not spans:
                    rows.append((doc_id, len(text), 0, 0, text))
                    continue
                gone = covered(spans, len(text))
                begun = int(gone[0]) + int(np.count_nonzero(gone[1:] & ~gone[:-1]))
                rows.append((doc_id, len(text), int(gone.sum()), begun, np.frombuffer(text, np.uint8)[~gone].tobytes()))
            if rows:
                columns = zip(zip(*rows), [pa.int64()] * 4 + [pa.binary()])
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in columns],
                                                 names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return found.mapInArrow(clean, CLEANED)
