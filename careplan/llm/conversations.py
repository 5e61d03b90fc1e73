"""Repairing conversations in which turns are missing, empty, repeated, cut off or under the wrong role."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from careplan.llm.staging import staged

BLANK, DUPLICATE, TRUNCATED, FINE = "b", "d", "t", "-"
ROLES = {"s": "system", "u": "user", "a": "assistant"}
RENAME, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3

# A good conversation is empty, or perhaps a system turn and then pairs of a user's and an assistant's turn. STEPS says where
# each role leads from what came before: nothing, the system, a user or an assistant. It may end as in LAST.
STEPS = [{"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2}]
LAST = (0, 3)
STATES = range(len(STEPS))

# A cell holds, for each pair (before, after) of states, the cheapest edits of a span that lead from one to the other:
# cost, audit (one letter an edit) and what each edit leaves: K the row as it is, u or a the row under this role, - nothing,
# U or A a new row of this role. Each pair is a nonterminal of a grammar in Chomsky normal form, with the rules
# (p, r) -> (p, q) (q, r). Of equal costs the audit that is first in ASCII order counts. That choice holds in any longer span:
# no audit of a span begins with another one of equal cost, as it could only add insertions, which cost.
Cell = dict[tuple[int, int], tuple[int, str, str]]


def joined(left: Cell, right: Cell) -> Cell:
    """The cell of two neighbouring spans."""
    best: Cell = {}
    for (p, q), (cost, audit, result) in left.items():
        for r in STATES:
            if (after := right.get((q, r))) is not None:
                made = (cost + after[0], audit + after[1], result + after[2])
                if (p, r) not in best or made < best[p, r]:
                    best[p, r] = made
    return best


def insertions() -> Cell:
    """The closure of insertion: the fewest new rows that lead from one state to another, none included."""
    one = {(p, q): (INSERT, "I", role.upper()) for p in STATES for role, q in STEPS[p].items() if role != "s"}
    closure: Cell = {(p, p): (0, "", "") for p in STATES}
    for _ in STATES:
        longer = joined(closure, one)
        closure = {k: min(x for x in (closure.get(k), longer.get(k)) if x) for k in closure.keys() | longer.keys()}
    return closure


GAP = insertions()


@lru_cache(maxsize=256)
def row_cell(initial: str, fault: str) -> Cell:
    """The cell of one row, with whatever is inserted before it."""
    cell: Cell = {(p, p): (DELETE, "D", "-") for p in STATES}
    if fault in (TRUNCATED, FINE):
        extra = CUT_OFF * (fault == TRUNCATED)
        for p in STATES:
            for role, q in STEPS[p].items():
                if role == initial:
                    cell[p, q] = (extra, "K", "K")
                elif role != "s":
                    cell[p, q] = min(cell.get((p, q), (1 << 62,)), (RENAME + extra, "R", role))
    return joined(GAP, cell)


@lru_cache(maxsize=20_000)
def short_cell(initials: str, faults: str) -> Cell:
    return parsed(initials, faults)


def parsed(initials: str, faults: str) -> Cell:
    """The cell of a span of rows, from the cells of ever longer spans.

    Spans are cut in two at one point only: as the nonterminals name all states that can lie at a point, every cut gives
    the same cheapest edits. Short spans of many conversations are alike and are kept.
    """
    cells = ([short_cell(initials[i:i + 8], faults[i:i + 8]) for i in range(0, len(initials), 8)] if len(initials) > 8
             else [row_cell(*x) for x in zip(initials, faults)])
    while len(cells) > 1:
        cells = [joined(*cells[i:i + 2]) if i + 1 < len(cells) else cells[i] for i in range(0, len(cells), 2)]
    return cells[0] if cells else {(p, p): (0, "", "") for p in STATES}


def repair(initials: str, faults: str) -> tuple[int, str, list[str]]:
    """Cost and audit of the cheapest edits, and what they leave at each row: new rows come with the row that they precede, or the last."""
    whole = joined(short_cell(initials, faults) if len(initials) <= 64 else parsed(initials, faults), GAP)
    cost, audit, result = min(whole[0, end] for end in LAST if (0, end) in whole)
    left, new = [], ""
    for edit in result:
        new += edit
        if edit not in "UA":
            left.append(new)
            new = ""
    if new and left:
        left[-1] += new
    return cost, audit, left


PLANS = ("conv_id long, blank long, duplicate long, truncated long, illegal long, gaps long, cost long, audit string, "
         "edits array<struct<block: long, first: long, edits: array<string>>>")


def plans(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The repair of each conversation, whose rows come as strings of initials and faults, in blocks."""
    for batch in batches:
        out = []
        for conversation, blocks in zip(batch["conv_id"], batch["blocks"]):
            initials, faults = ("".join(b[c] for b in blocks) for c in ("initials", "faults"))
            cost, audit, left = repair(initials, faults)
            turns = [b for b in blocks if b["turns"]]
            known = sum(b["turns"] for b in turns) - sum(a["newest"] == b["oldest"] for a, b in zip(turns, turns[1:]))
            gaps = turns[-1]["newest"] - turns[0]["oldest"] + 1 - known if turns else 0
            edits, at = [], 0
            for b in blocks:
                edits.append({"block": b["block"], "first": b["first"], "edits": left[at:at + len(b["initials"])]})
                at += len(b["initials"])
            illegal = sum(x not in ("su", "ua", "au") for x in map("".join, zip(initials, initials[1:])))
            out.append((conversation, faults.count(BLANK), faults.count(DUPLICATE), faults.count(TRUNCATED), illegal, gaps, cost, audit, edits))
        yield pd.DataFrame(out, columns=["conv_id", "blank", "duplicate", "truncated", "illegal", "gaps", "cost", "audit", "edits"])


def judged(rows: DataFrame) -> DataFrame:
    """Each row with its first fault; nulls in ``role`` and ``text`` become one space."""
    rows = rows.select(rows["conv_id"].cast("long").alias("conv_id"), rows["turn"].cast("long").alias("turn"),
                       *[F.coalesce(rows[c], F.lit(" ")).alias(c) for c in ("role", "text")])
    rows = rows.withColumn("end", F.right(F.rtrim("text", F.lit(" \t\n\x0b\f\r")), F.lit(1)))
    blank = F.col("end") == ""
    # Blank rows need no comparison: dealing them by turn keeps a conversation of nothing else from meeting in one task.
    same = Window.partitionBy("conv_id", "role", "text", F.when(blank, F.xxhash64("turn"))).orderBy(F.asc_nulls_first("turn"))
    fault = (F.when(blank, BLANK).when(F.row_number().over(same) > 1, DUPLICATE)
             .when(~F.col("end").isin(".", "!", "?"), TRUNCATED).otherwise(FINE))
    return rows.select("conv_id", "turn", "role", "text", fault.alias("fault"))


def repair_conversations(rows: DataFrame, block_rows: int = 512) -> tuple[DataFrame, DataFrame]:
    """The cheapest edits that make each conversation well-formed, and the rows that they leave.

    Rows of a conversation are taken by ``turn``, nulls first, then by ``role`` and ``text``. Of faults a row has the first: blank
    (nothing but white space), duplicate (role and text were there before), truncated (doesn't end in ``.``, ``!`` or ``?``).
    A conversation is well-formed if it is empty or has user and assistant in turn, perhaps after one system row. Keeping a row (K)
    is free, another role (R) costs 3, deleting it (D) 4, and a new, empty row (I) 3. Blank and duplicate rows must go;
    a truncated row that stays costs 3 more. Of the cheapest edits those count whose letters come first in ASCII order.

    Rows without a ``conv_id`` are one conversation. An empty table gives empty results. Other columns are ignored.

    No task holds a conversation's texts: rows are ordered and repaired in blocks. Only two letters a row meet, as do the
    letters of the audit.

    Returns two tables: ``conv_id, blank, duplicate, truncated, illegal`` (neighbours whose roles don't follow), ``gaps`` (missing
    turn numbers), ``cost, audit``; and ``conv_id, place, part, role, text``, in order by ``place`` and ``part``.
    """
    order = ["conv_id", F.asc_nulls_first("turn"), "role"]
    rows = staged(judged(rows), "judged-turns")
    rows = staged(rows.repartitionByRange(*order, F.left("text", F.lit(64))).sortWithinPartitions(*order, "text").withColumn("place", F.monotonically_increasing_id())
                  .withColumn("block", F.expr(f"place div {block_rows}")), "ordered-turns")
    initial = F.when(F.col("role").rlike("^[sua]"), F.substring("role", 1, 1)).otherwise("x")
    letters = F.array_sort(F.collect_list(F.struct("place", initial.alias("initial"), "fault")))
    blocks = rows.groupBy("conv_id", "block").agg(
        F.min("place").alias("first"), letters.alias("rows"), F.min("turn").alias("oldest"), F.max("turn").alias("newest"),
        F.size(F.collect_set("turn")).alias("turns"))
    block = F.struct("block", "first", F.array_join("rows.initial", "").alias("initials"), F.array_join("rows.fault", "").alias("faults"),
                     F.coalesce("oldest", F.lit(0)).alias("oldest"), F.coalesce("newest", F.lit(0)).alias("newest"), "turns")
    whole = blocks.groupBy("conv_id").agg(F.array_sort(F.collect_list(block)).alias("blocks"))
    found = staged(whole.mapInPandas(plans, PLANS), "repair-plans")

    edits = found.select(F.col("conv_id").alias("owner"), F.inline("edits")).withColumnRenamed("block", "part_of")
    met = rows.join(edits, rows["conv_id"].eqNullSafe(edits["owner"]) & (rows["block"] == edits["part_of"]))
    edit = F.get("edits", (F.col("place") - F.col("first")).cast("int"))
    new = met.select("conv_id", "place", "role", "text", F.posexplode(F.split(edit, "")).alias("part", "edit")).where("edit NOT IN ('-', '')")
    role = F.when(F.col("edit") == "K", F.col("role")).when(F.lower("edit") == "u", ROLES["u"]).otherwise(ROLES["a"])
    left = new.select("conv_id", "place", "part", role.alias("role"), F.when(F.col("edit").isin("U", "A"), "").otherwise(F.col("text")).alias("text"))
    return found.drop("edits"), left
