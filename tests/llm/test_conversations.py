"""All conversations here are made up for the tests."""

import random
import re
from functools import lru_cache

from careplan.llm.conversations import repair, repair_conversations


def brute(initials, faults):
    """The cheapest edits by searching all of them, row by row, with two new rows at most in one place."""
    most = 4 * len(initials)

    @lru_cache(None)
    def rest(at, made, new):
        """Cheapest completion once ``made`` holds the last two roles and whether it is the start."""
        options = []
        if at == len(initials):
            if made in ("", "a"):
                options.append((0, ""))
        else:
            cost, audit = rest(at + 1, made, 0)
            options.append((cost + 4, "D" + audit))
            if faults[at] in "-t":
                extra = 3 * (faults[at] == "t")
                for role in "sua":
                    if role == initials[at] and fits(made, role):
                        cost, audit = rest(at + 1, role, 0)
                        options.append((cost + extra, "K" + audit))
                    elif role != "s" and fits(made, role):
                        cost, audit = rest(at + 1, role, 0)
                        options.append((cost + 3 + extra, "R" + audit))
        if new < 2:
            for role in "ua":
                if fits(made, role):
                    cost, audit = rest(at, role, new + 1)
                    options.append((cost + 3, "I" + audit))
        return min(options) if options else (10 * most + 99, "~")

    return rest(0, "", 0)


def fits(before, role):
    return role in {"": "su", "s": "u", "u": "a", "a": "u"}[before]


def test_cheapest_edits():
    rng = random.Random(1)
    for n in [*range(8)] * 60 + [9, 17, 40, 90]:
        initials, faults = ("".join(rng.choice(x) for _ in range(n)) for x in ("suaux", "----tbd"))
        cost, audit, left = repair(initials, faults)
        assert (cost, audit) == brute(initials, faults), (initials, faults)
        roles = "".join((i if e == "K" else e.lower()) for i, edits in zip(initials, left) for e in edits if e != "-")
        assert n == 0 or re.fullmatch("(s?(ua)+)?", roles)


ROWS = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."), (1, 2, "assistant", "Hello."), (1, 5, "user", "And then"),
        (1, None, "user", " \t"), (2, 0, "assistant", "Hello."), (3, 0, None, None), (None, 3, "user", "Ok?"), (None, 4, "assistant", "Ok.")]


def results(spark, rows, **options):
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "1 AS place", "2 AS fault")
    found, left = repair_conversations(df, **options)
    texts = {}
    for r in left.orderBy("place", "part").collect():
        texts.setdefault(r["conv_id"], []).append((r["role"], r["text"]))
    return {r["conv_id"]: tuple(r)[1:] for r in found.collect()}, texts


def test_hand_worked_repairs(spark):
    found, texts = results(spark, ROWS)
    assert found == {  # blank, duplicate, truncated, illegal, gaps, cost, audit
        1: (1, 1, 1, 2, 2, 12, "DKKKDD"),
        2: (0, 0, 0, 0, 0, 3, "IK"),
        3: (1, 0, 0, 0, 0, 4, "D"),
        None: (0, 0, 0, 0, 0, 0, "KK"),
    }
    assert texts == {1: [("system", "Be kind."), ("user", "Hi!"), ("assistant", "Hello.")], 2: [("user", ""), ("assistant", "Hello.")],
                     None: [("user", "Ok?"), ("assistant", "Ok.")]}


def test_long_conversation_in_small_blocks(spark):
    rng = random.Random(7)
    rows = [(c, t // 2, rng.choice(["user", "assistant", "tool"]), rng.choice(["", "Yes.", "No", f"{t}.", f"{t}"])) for c in (1, 2) for t in range(700)]
    assert results(spark, rows, block_rows=16) == results(spark, rows)


def test_empty_table(spark):
    assert results(spark, []) == ({}, {})
