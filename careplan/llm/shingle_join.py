"""Linking documents whose sets of word shingles are much alike, without missing a link."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careplan.llm.components import smallest_reachable
from careplan.llm.hot_keys import look_up
from careplan.llm.repeats import as_words, flat, grams, mixed, parts, window_starts
from careplan.llm.staging import staged

LISTS = "doc_id long, n int, digest string, tokens array<long>"
SETS = "grp long, part int, member boolean, doc_id long, tokens binary"


def sets_of(data: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text as sorted hashes, and where each text's begin."""
    data = data + ((data >= 65) & (data <= 90)).astype(np.uint8) * np.uint8(32)
    texts = as_words(data, offsets)
    start, text = window_starts(texts.rows, words)
    tokens = grams(texts.hashes, words)[start] if len(start) else np.zeros(0, np.uint64)
    counts = np.diff(texts.rows)
    short = np.flatnonzero((counts > 0) & (counts < words))
    whole = [mixed(grams(texts.hashes[texts.rows[i]:texts.rows[i + 1]], int(counts[i])) + np.uint64(counts[i])) for i in short]
    tokens, text = np.concatenate([tokens, *whole]).view(np.int64), np.append(text, short)
    order = np.lexsort((tokens, text))
    tokens, text = tokens[order], text[order]
    new = np.append(True, (tokens[1:] != tokens[:-1]) | (text[1:] != text[:-1]))[:len(tokens)]
    return tokens[new], np.searchsorted(text[new], np.arange(len(counts) + 1))


@dataclass
class Group:
    """The members of one group: their union of tokens, and which member holds each."""

    ids: np.ndarray
    sizes: np.ndarray
    tokens: np.ndarray
    owners: np.ndarray
    percent: int

    @classmethod
    def of(cls, members: list[tuple[int, np.ndarray]], percent: int) -> Group:
        sizes = np.array([len(t) for _, t in members])
        tokens = np.concatenate([t for _, t in members])
        order = np.argsort(tokens, kind="stable")
        return cls(np.array([i for i, _ in members]), sizes, tokens[order], np.repeat(np.arange(len(members)), sizes)[order], percent)

    def alike(self, tokens: np.ndarray) -> np.ndarray:
        """The members that link with a set; none are looked at if their union shares too little with it."""
        low, high = np.searchsorted(self.tokens, tokens), np.searchsorted(self.tokens, tokens, "right")
        held = high - low
        if 100 * np.count_nonzero(held) < self.percent * len(tokens):
            return np.zeros(0, np.int64)
        at = np.arange(held.sum()) + np.repeat(low - np.cumsum(held) + held, held)
        both = np.bincount(self.owners[at], minlength=len(self.ids))
        return np.flatnonzero(100 * both >= self.percent * (len(tokens) + self.sizes - both))


@dataclass(frozen=True)
class ShingleJoin:
    """Links at a Jaccard similarity of ``percent``, over shingles of ``words`` words.

    Of each set ``share`` percent of the tokens are indexed: those that come first when very common tokens come last and
    hashes decide otherwise. Tokens of one in ``common`` documents count as very common. Of the indexed tokens alike sets share more than
    ``spare``; its docstring tells why.
    """

    words: int = 5
    percent: int = 80
    share: int = 25
    common: int = 500
    most_members: int = 1000

    def spare(self, n: str = "n") -> F.Column:
        """A number of indexed tokens that a set of ``n`` can do without: it shares more with any set it links with.

        A set lacks at most a part m = 1 - percent/100 of its tokens in the other. The k-th shared token is then
        among the first k + m * n of either set, so both index it while k <= (share - m) * n. The smaller
        set may have only percent/100 of the tokens of this one.
        """
        part = (self.share + self.percent - 100) * self.percent
        return F.floor(F.col(n) * part / 10_000).cast("int")

    def often(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Tokens that several of the texts at hand have, with the number of those."""
        for batch in batches:
            for _, _, data, offsets in parts(flat(batch, "text"), 4 << 20):
                tokens, docs = np.unique(sets_of(data, offsets, self.words)[0], return_counts=True)
                chosen = docs > max(1, (len(offsets) - 1) // (2 * self.common))
                yield pa.RecordBatch.from_arrays([pa.array(tokens[chosen]), pa.array(docs[chosen])], names=["token", "docs"])

    def very_common(self, docs: DataFrame) -> np.ndarray:
        """Tokens of one in ``common`` documents, sorted.

        There are at most ``common`` times as many as a document has on average. They only decide an order, so
        it does no harm that places where a token is rare aren't counted.
        """
        least = docs.count() // self.common + 1
        found = docs.mapInArrow(self.often, "token long, docs long").groupBy("token").agg(F.sum("docs").alias("docs"))
        return np.sort(np.array([r["token"] for r in found.where(F.col("docs") > least).select("token").collect()], np.int64))

    def indexed(self, batches: Iterator[pa.RecordBatch], last: np.ndarray) -> Iterator[pa.RecordBatch]:
        """The size and digest of each text's set, and its first tokens in an order that is the same for all texts."""
        for batch in batches:
            for row, past, data, offsets in parts(flat(batch, "text"), 2 << 20):
                tokens, bounds = sets_of(data, offsets, self.words)
                n = np.diff(bounds)
                digests = [blake2b(tokens[a:b].tobytes(), digest_size=16).hexdigest() if a < b else None for a, b in zip(bounds[:-1], bounds[1:])]
                if len(last):
                    tokens = tokens[np.lexsort((tokens, np.isin(tokens, last), np.repeat(np.arange(len(n)), n)))]
                taken = np.minimum(n, n * self.share // 100 + 1)
                ends = np.cumsum(taken)
                at = np.arange(taken.sum()) + np.repeat(bounds[:-1] - ends + taken, taken)
                lists = pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), pa.array(tokens[at]))
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(row, past - row), pa.array(n.astype(np.int32)), pa.array(digests, pa.string()), lists],
                                                 names=["doc_id", "n", "digest", "tokens"])

    def shared(self, tokens: DataFrame) -> DataFrame:
        """``doc_id, n, tokens``: documents that share enough tokens with others to link with any, rarest tokens first."""
        common = staged(tokens.groupBy("token").agg(F.count(F.lit(1)).alias("docs")).where("docs > 1"), "shared-tokens")
        return staged(tokens.join(common, "token").groupBy("doc_id", "n").agg(F.array_sort(F.collect_list(F.struct("docs", "token"))).alias("tokens"))
                      .where(F.size("tokens") > self.spare()).withColumn("tokens", F.col("tokens.token")), "token-lists")

    def groups(self, lists: DataFrame) -> DataFrame:
        """``doc_id, tokens, own``: the tokens that can open a group for each document, and the group that it is in.

        Each document leaves out as many of its commonest tokens as it can spare. What two alike documents share
        beyond those includes their rarest shared token, so passages that many documents hold open nothing.
        Documents with the same least remaining token make a group.
        """
        lists = lists.withColumn("tokens", F.slice("tokens", F.lit(1), F.size("tokens") - self.spare()))
        return staged(lists.select("doc_id", "tokens", F.array_min("tokens").alias("own")), "groups")

    def part(self, parts: str) -> F.Column:
        return F.pmod(F.xxhash64("doc_id"), F.greatest(parts, F.lit(1))).cast("int")

    def first_openings(self, groups: DataFrame) -> DataFrame:
        """``doc_id, grp, part, member`` for groups of several parts: each part's members, and one of them for all earlier parts."""
        large = groups.groupBy(F.col("own").alias("grp")).agg(F.ceil(F.count(F.lit(1)) / self.most_members).cast("int").alias("parts")).where("parts > 1")
        members = groups.join(large, F.col("own") == F.col("grp")).select("doc_id", "grp", self.part("parts").alias("part"))
        leads = (members.groupBy("grp", "part").agg(F.min("doc_id").alias("doc_id")).where("part > 0")
                 .select("doc_id", "grp", F.explode(F.sequence(F.lit(0), F.col("part") - 1)).alias("part")))
        return members.withColumn("member", F.lit(True)).unionByName(leads.withColumn("member", F.lit(False)))

    def openings(self, groups: DataFrame, joined: DataFrame) -> DataFrame:
        """``doc_id, grp, part, member``: the groups of documents in which each document is, or must look for links.

        The matrix of tokens and groups tells which groups hold a token of a document. Of two groups, or parts,
        the documents of the later one look into the earlier. ``joined`` (``node, component``) tells what links have
        joined already: the largest such class of a group has parts of its own, and documents of that class
        don't look into these, as no link there could join anything new.
        """
        groups = groups.join(joined, F.col("doc_id") == F.col("node"), "left").drop("node")
        largest = (groups.where("component is not null").groupBy(F.col("own").alias("grp"), "component").agg(F.count(F.lit(1)).alias("docs"))
                   .groupBy("grp").agg(F.max(F.struct("docs", "component")).alias("largest")))
        parts_of = (groups.groupBy(F.col("own").alias("grp")).agg(F.count(F.lit(1)).alias("docs")).join(largest, "grp", "left")
                    .withColumn("alike", F.coalesce("largest.docs", F.lit(0)))
                    .select("grp", F.col("largest.component").alias("main"), F.ceil(F.col("alike") / self.most_members).cast("int").alias("main_parts"),
                            F.ceil((F.col("docs") - F.col("alike")) / self.most_members).cast("int").alias("other_parts")))
        tokens = groups.select("doc_id", "own", "component", F.explode("tokens").alias("token"))
        cells = tokens.select("token", F.col("own").alias("grp")).distinct()
        found = tokens.join(cells, "token").where("grp <= own").select("doc_id", "own", "component", "grp").distinct().join(parts_of, "grp")
        inside, known = F.col("own") == F.col("grp"), F.coalesce(F.col("component") == F.col("main"), F.lit(False))
        mine = F.when(known, self.part("main_parts")).otherwise(F.col("main_parts") + self.part("other_parts"))
        first = F.when(~known, 0).when(inside, mine).otherwise(F.col("main_parts"))
        last = F.when(inside, mine).otherwise(F.col("main_parts") + F.col("other_parts") - 1)
        return (found.select("doc_id", "grp", F.when(inside, mine).alias("mine"), first.alias("first"), last.alias("last")).where("first <= last")
                .select("doc_id", "grp", "mine", F.explode(F.sequence("first", "last")).alias("part"))
                .select("doc_id", "grp", "part", F.coalesce(F.col("mine") == F.col("part"), F.lit(False)).alias("member")))

    def opened(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each document's whole set, once for each group that it opens."""
        for batch in batches:
            ids, lists = batch["doc_id"].to_pylist(), batch["openings"].to_pylist()
            for row, past, data, offsets in parts(flat(batch, "text"), 2 << 20):
                tokens, bounds = sets_of(data, offsets, self.words)
                rows = [(o["grp"], o["part"], o["member"], ids[row + i], tokens[bounds[i]:bounds[i + 1]].tobytes())
                        for i in range(past - row) for o in lists[row + i]]
                yield pa.RecordBatch.from_pylist([dict(zip(("grp", "part", "member", "doc_id", "tokens"), r)) for r in rows], schema=pa.schema(
                    [("grp", pa.int64()), ("part", pa.int32()), ("member", pa.bool_()), ("doc_id", pa.int64()), ("tokens", pa.binary())]))

    def links(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Links that join what is alike, for rows sorted by group with the members first."""
        key, members, group, root, found = None, [], None, None, []
        for batch in batches:
            for grp, part, member, doc_id, tokens in zip(*(batch[c].to_pylist() for c in ("grp", "part", "member", "doc_id", "tokens"))):
                if key != (grp, part):
                    if members and group is None:
                        found += self._within(members)[2]
                    key, members, group = (grp, part), [], None
                tokens = np.frombuffer(tokens, np.int64)
                if member:
                    members.append((doc_id, tokens))
                elif members:
                    if group is None:
                        group, root, within = self._within(members)
                        found += within
                    found += [(doc_id, int(group.ids[j])) for j in self._one_each(group.alike(tokens), root)]
            yield self._pairs(found)
            found = []
        yield self._pairs(self._within(members)[2] if members and group is None else [])

    @staticmethod
    def _one_each(alike: np.ndarray, root: np.ndarray) -> np.ndarray:
        """One of the alike members for each class that links have joined already."""
        return alike[np.unique(root[alike], return_index=True)[1]]

    @staticmethod
    def _pairs(found: list[tuple[int, int]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([p[i] for p in found], pa.int64()) for i in (0, 1)], names=["a", "b"])

    def _within(self, members: list[tuple[int, np.ndarray]]) -> tuple[Group, np.ndarray, list[tuple[int, int]]]:
        """The group, the class of each member, and the links that join the classes, none of them needless."""
        group, root, found = Group.of(members, self.percent), np.arange(len(members)), []
        for i, (doc_id, tokens) in enumerate(members):
            if (root == root[0]).all():
                break
            alike = group.alike(tokens)
            found += [(doc_id, int(group.ids[j])) for j in self._one_each(alike, root) if root[j] != root[i]]
            root[np.isin(root, root[alike])] = root[i]
        return group, root, found

    def linked(self, texts: DataFrame, openings: DataFrame) -> DataFrame:
        """Links ``a, b`` that join what is alike in the opened groups."""
        openings = openings.groupBy("doc_id").agg(F.collect_list(F.struct("grp", "part", "member")).alias("openings"))
        return (texts.join(openings, "doc_id").mapInArrow(self.opened, SETS)
                .repartition("grp", "part").sortWithinPartitions("grp", "part", F.desc("member"), "doc_id")
                .mapInArrow(self.links, "a long, b long"))

    def classes(self, docs: DataFrame) -> DataFrame:
        """The size of each document's shingle set and the smallest ``doc_id`` that links lead to.

        Words are split at ASCII white space, with A-Z in lower case. A text of fewer words than a shingle is one
        shingle; a null text or one without words has none and links with nothing. Rows that repeat a
        ``doc_id`` are one document and get one result each. A null ``doc_id`` links with nothing. An empty
        table gives an empty result; columns other than ``doc_id`` and ``text`` are ignored.

        Of documents with equal sets only the first is compared with others. Groups too large for one task are first
        linked within parts and between one member of each, then wherever that left documents apart.

        Returns ``doc_id, n_shingles, component_id``.
        """
        texts = docs.select(docs["doc_id"].alias("doc_id"), F.coalesce(docs["text"], F.lit("")).cast("binary").alias("text"))
        known = texts.where("doc_id is not null")
        listed = staged(texts.mapInArrow(partial(self.indexed, last=self.very_common(known)), LISTS), "indexed-tokens")
        sized = listed.select("doc_id", "n", F.when(F.col("doc_id").isNotNull(), F.col("digest")).alias("digest"))
        sets = staged(listed.where("doc_id is not null and digest is not null").groupBy("digest", "n")
                      .agg(F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("copies"), F.first("tokens").alias("tokens")), "distinct-sets")
        copied = sets.where("copies > 1").select("digest", "copies", F.col("doc_id").alias("first"))

        lists = self.shared(sets.select(F.explode("tokens").alias("token"), "doc_id", "n"))
        # Without the documents just left out, some tokens are no longer shared.
        groups = self.groups(self.shared(lists.select(F.explode("tokens").alias("token"), "doc_id", "n")))
        links = staged(self.linked(known, staged(self.first_openings(groups), "first-openings")), "first-links")
        links = links.unionByName(self.linked(known, self.openings(groups, smallest_reachable(links))))

        # A document whose rows have different texts joins the classes of all of them.
        several = sized.groupBy("doc_id").agg(F.min("digest").alias("least"), F.max("digest").alias("most")).where("least <> most")
        texts_of = sized.join(several, "doc_id", "left_semi").join(copied, "digest")
        links = links.unionByName(texts_of.selectExpr("doc_id a", "first b"))
        found = staged(smallest_reachable(links), "classes")
        copied = staged(copied.join(found, F.col("first") == F.col("node"), "left")
                        .select("digest", "copies", F.coalesce("component", "first").alias("of_copies")), "classes-of-copies")
        return (look_up(sized, copied, "digest", F.col("doc_id")).join(found, F.col("doc_id") == F.col("node"), "left")
                .select("doc_id", F.col("n").cast("long").alias("n_shingles"), F.coalesce("of_copies", "component", "doc_id").alias("component_id")))
