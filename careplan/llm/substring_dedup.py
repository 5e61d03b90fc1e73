"""Removing passages that an earlier document, or an earlier part of the same one, has already."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careplan.llm.repeats import Repeats, Texts, as_words, covered, numbered

CLEANED = "doc_id long, n_words long, n_removed long, kept string"


def deep_nodes(data: np.ndarray, texts: Texts, starts: np.ndarray, copies: np.ndarray, depth: int) -> np.ndarray:
    """The inner node, ``depth`` words down the suffix tree, that each suffix runs through; -1 for those that part before.

    The tree grows from its root: suffixes in a node are split by the words that come next, as many at a time as fit in
    one key. A suffix left alone in its node is a leaf, and is read no further.
    """
    nodes = np.full(len(starts), -1)
    words = numbered(texts.hashes)
    bits = int(words.max(initial=0)).bit_length() or 1
    inner, node, read = np.arange(len(starts)), np.zeros(len(starts), np.int64), 0
    while read < depth and len(inner):
        free = 63 - int(node.max()).bit_length()
        past = min(depth, read + max(1, free // bits))
        for i in range(read, past):
            node = node << bits | words[starts[inner] + i]
        node, read = numbered(node), past
        branches = np.bincount(node, copies[inner])[node] > 1
        inner, node = inner[branches], node[branches]
    nodes[inner] = node
    return nodes


def remove_later_passages(docs: DataFrame, words: int = 20, prefix: int = 6, most_suffixes: int = 20_000) -> DataFrame:
    """Remove every word covered by ``words`` consecutive words that also start earlier.

    Earlier means in a document with a smaller ``doc_id``, or before in the same one. All are judged on the
    input. Words are split at ASCII white space and compared as they are.

    The suffixes that start at each word are dealt into groups that fit in memory, by ``prefix`` words that each
    holds within its first ``words`` (see ``repeats``), or by all of these where more than ``most_suffixes`` runs share the former.
    Each group grows its part of the suffix tree. Its inner nodes at a depth of ``words`` are the passages that
    occur again, and all but the first suffix below each go.

    A null or empty text has no words. Rows that repeat a ``doc_id`` and its text are one document, and all get its
    result. Different texts under one ``doc_id`` are documents of their own that follow each other;
    so are texts without a ``doc_id``, which come after all others.
    An empty table gives an empty result; columns other than ``doc_id`` and ``text`` are ignored.

    Returns ``doc_id, n_words, n_removed, kept``; ``kept`` has the words that stay, joined by one space.
    """
    texts = docs.select(docs["doc_id"].alias("doc_id"), F.coalesce(docs["text"], F.lit("")).cast("binary").alias("text"))
    found = Repeats(as_words, deep_nodes, words, prefix, spare_first=True, most_runs=most_suffixes).spans(texts)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, spans in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "spans"))):
                split = text.split()
                gone = covered(spans, len(split))
                kept = split if not spans else [split[i] for i in np.flatnonzero(~gone).tolist()]
                rows.append((doc_id, len(split), len(split) - len(kept), b" ".join(kept)))
            if rows:
                ids, n, removed, kept = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, pa.int64()), pa.array(n, pa.int64()), pa.array(removed, pa.int64()),
                     pa.array(kept, pa.binary()).cast(pa.string())], names=["doc_id", "n_words", "n_removed", "kept"])

    return found.mapInArrow(clean, CLEANED)
