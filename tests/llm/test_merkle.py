"""The manifest against a tree built by hand in plain Python."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from starload.llm import merkle

FIELDS = ["id", "lang", "text"]


def digest(text):
    return sha256(text.encode()).hexdigest()


def leaf(row):
    values = [None if v is None else str(v) for v in row]
    return digest("".join("-" if v is None else f"{len(v.encode())}:{v}" for v in values))


def tree(nodes):
    """The last node and, for every leaf, its siblings as (before, after) from below."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, path in enumerate(paths):
            run = at[i] // 8 * 8
            path.append(("".join(nodes[run:at[i]]), "".join(nodes[at[i] + 1:run + 8])))
            at[i] //= 8
        nodes = [digest("".join(nodes[i:i + 8])) for i in range(0, len(nodes), 8)]
    return nodes[0], paths


def expected(rows):
    """{row: (subroot, root, path)} for rows of (id, lang, text)."""
    langs = sorted({r[1] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    groups = [sorted((r for r in rows if r[1] == lang), key=lambda r: (r[0] is not None, r[0], leaf(r))) for lang in langs]
    subtrees = [tree([leaf(r) for r in g]) for g in groups]
    root, upper = tree([s for s, _ in subtrees])
    return [(r, s, root, p + up) for g, (s, paths), up in zip(groups, subtrees, upper) for r, p in zip(g, paths)]


@pytest.mark.parametrize("sizes", [{"en": 70, "de": 9, None: 1, "é": 8, "": 2}, {"en": 1}, {None: 65},
                                   {f"l{i:02}": 1 + i % 3 for i in range(11)}])
def test_proofs(spark, sizes):
    rows = [(100 * k - i, lang, None if i % 5 == 0 else "" if i % 5 == 1 else f"Text é {i}")
            for k, (lang, n) in enumerate(sizes.items()) for i in range(n)]
    docs = spark.createDataFrame(rows, "id long, lang string, text string").repartition(3)
    got = merkle.proofs(docs.withColumn("leaf", merkle.leaf_digest(*FIELDS)), "id", "lang").withColumn(
        "folded", merkle.folded_root("leaf", "path")).collect()
    assert len({r.root for r in got}) == 1 and all(r.folded == r.root for r in got)
    assert sorted(((r.id, r.subroot, r.root, [tuple(s) for s in r.path]) for r in got), key=str) == sorted(
        ((r[0], s, root, p) for r, s, root, p in expected(rows)), key=str)


def test_changed_rows_are_found(spark):
    rows = [(i % 40 or None, "en", f"Row {i}") for i in range(50)] + [(7, "en", "Row 7"), (8, None, None)]
    docs = spark.createDataFrame(rows, "id long, lang string, text string").withColumns({
        "now": F.when(F.col("id") % 4 == 0, F.upper("text")).otherwise(F.col("text")), "leaf": F.lit("own"), "root": F.lit("own")})
    got = merkle.checked(docs, "id", "lang", FIELDS, {"text": "now"}).collect()
    assert len(got) == len(rows)
    assert all(r.verified == (r.id is None or r.id % 4 != 0 or r.leaf == leaf((8, None, None))) for r in got)
    assert merkle.checked(docs.limit(0), "id", "lang", FIELDS, {}).count() == 0
