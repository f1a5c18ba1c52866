"""The prefix tree against one built turn by turn in plain Python."""

import random
from hashlib import sha256

from pyspark.sql import functions as F

from starload.llm import prefix_tree as tree
from starload.llm.ordering import placed, running


def expected(conversations):
    """{(smallest conversation, depth): the other columns} from {conversation: [(role, text), ...]}."""
    members, ends = {}, {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
        ends.setdefault(tuple(turns), []).append(c)
    children = {n: [m for m in members if len(m) == len(n) + 1 and m[:-1] == n] for n in members}
    leaves, saved = {}, {}
    for n in sorted(members, key=len, reverse=True):
        leaves[n] = sum(leaves[m] for m in children[n]) or 1
        own = (len(members[n]) - 1) * len(n[-1][1].split()) if n else 0
        saved[n] = own + sum(saved[m] for m in children[n])
    return sorted(
        (min(m), len(n), min(members[n[:-1]]) if n else -1, len(m), len(children[n]), leaves[n], saved[n],
         sha256(",".join(map(str, sorted(ends.get(n, [])))).encode()).hexdigest()) for n, m in members.items())


def got(nodes):
    return sorted(tuple(-1 if v is None else v for v in row) for row in nodes.collect())


def test_tree(spark, monkeypatch):
    monkeypatch.setattr(tree, "STRETCH", 4)  # so that the long conversation is cut into several stretches
    monkeypatch.setattr(tree, "BLOCK", 16)
    rng = random.Random(5)
    # Invented turns: few different ones, so that many conversations begin alike.
    say = lambda: (rng.choice(["user", "assistant", ""]), rng.choice(["", "one", "two words", "three more words"]))
    made = {i: [say() for _ in range(rng.randrange(5))] for i in range(60)}
    made |= {100 + i: made[3] for i in range(30)} | {200: [("user", f"turn {i}") for i in range(40)], -7: made[5][:1]}
    made[201] = made[200][:25] + [("user", "other end")]
    rows = [(c, None if i == 0 else i, r or None, t or None, "own") for c, turns in made.items() for i, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "no conversation", "own")],
                                  "conv_id long, turn long, role string, text string, depth string")
    ids = spark.createDataFrame([(c,) for c in [*made, None, 5]], "conv_id long")
    assert got(tree.prefix_tree(turns, ids)) == expected(made)
    assert tree.prefix_tree(turns.limit(0)).count() == 0


def test_running_over_several_parts(spark):
    rows = spark.range(2000).select((F.col("id") % 3 == 0).cast("int").alias("g"), "id")
    out = running(placed(rows.repartition(7), "g", "id"), {"n": (F.sum, F.lit(1)), "x": (F.bit_xor, F.col("id"))}, "g")
    totals = {0: (0, 0), 1: (0, 0)}
    for r in sorted(out.collect(), key=lambda r: (r.g, r.id)):
        n, x = totals[r.g]
        totals[r.g] = (n + 1, x ^ r.id)
        assert (r.n, r.x) == totals[r.g]
