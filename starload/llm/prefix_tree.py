"""The prefix tree of conversations: what they share from their first turn on.

Conversations that begin with the same turns share that part of the tree, and
a model that reads them in the tree's order has to work through it only once.
For every node (a sequence of first turns) the tree gives the conversations
that begin with it, its children, the leaves below it and the tokens saved in
its subtree.

Sums over subtrees come from an Euler tour: each node has an arc that enters it
and one that leaves it, each arc knows its successor, and a subtree is what
lies between its node's two arcs. The places of the arcs are found by list
ranking. Arcs that follow each other along one conversation are joined into runs
first; then every run looks up the run that its pointer leads to, and doubles
its reach, until all pointers have met the end. Running sums over the places
then give each subtree as a difference of two sums.

A conversation, or the children of a node, may be as large as the table: both
are numbered in a sorted order whose parts lie in different tasks. Only the
numbers of the conversations that end at one node are read by a single task,
as their digest is one long text; it holds none of them in memory.

Defined results: null turns come first, and turns with equal numbers are put in
order of a hash; a null role or text is empty; turns without a conversation are
left out; conversations without turns belong to the root, if ``ids`` lists
them; without conversations there is no node. Other columns don't take part.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starload.llm.ordering import placed, running, with_group_values
from starload.llm.tables import WORD, written

#: Turns of one conversation whose arcs are joined in one task, and arcs summed in one.
STRETCH = 4096
BLOCK = 1 << 16


def _prefixes(turns: DataFrame, conv: str, turn: str, role: str, text: str) -> DataFrame:
    """For every turn its depth in the conversation, the fingerprint of all
    turns up to it (``a``, ``b``) and that without it (``pa``, ``pb``)."""
    said = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role, text)]
    rows = turns.where(F.col(conv).isNotNull()).select(
        F.col(conv).cast("long").alias("conv"), F.col(turn).alias("turn"), F.xxhash64(F.lit(1), *said).alias("x"),
        F.xxhash64(F.lit(2), *said).alias("y"), F.regexp_count(said[1], F.lit(WORD)).cast("long").alias("words"))
    rows = running(placed(rows, "conv", "turn", "x", "y", purpose="turns"), {"depth": (F.sum, F.lit(1))}, "conv")
    # Turns are hashed with their depth, so the order counts although XOR has none.
    own = rows.withColumns({"x": F.xxhash64("depth", "x", "y"), "y": F.xxhash64("y", "depth", "x")})
    return running(own, {"a": (F.bit_xor, F.col("x")), "b": (F.bit_xor, F.col("y"))}, "conv").select(
        "conv", "depth", "a", "b", F.col("a").bitwiseXOR(F.col("x")).alias("pa"), F.col("b").bitwiseXOR(F.col("y")).alias("pb"),
        "words")


def _nodes(prefixes: DataFrame, ids: DataFrame) -> DataFrame:
    """One row per node, numbered by parent and then smallest conversation
    (``node``), with its parent and the place and number of its children."""
    root = ids.agg(F.min("conv").alias("conv"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0").select(
        F.lit(0).cast("long").alias("depth"), *[F.lit(0).cast("long").alias(c) for c in ("a", "b")],
        *[F.lit(None).cast("long").alias(c) for c in ("pa", "pb")], "conv", "n_convs", F.lit(0).cast("long").alias("words"))
    rows = prefixes.groupBy("depth", "a", "b", "pa", "pb").agg(
        F.min("conv").alias("conv"), F.count(F.lit(1)).alias("n_convs"), F.max("words").alias("words"))
    nodes = placed(rows.unionByName(root), "pa", "pb", "conv", purpose="tree-nodes")
    families = nodes.where(F.col("pa").isNotNull()).groupBy("pa", "pb").agg(
        F.min("__place").alias("first"), F.count(F.lit(1)).alias("n"))
    children = families.select(F.col("pa").alias("a"), F.col("pb").alias("b"), F.col("first").alias("first_child"),
                               F.col("n").alias("n_children"))
    parents = nodes.select(F.col("a").alias("pa"), F.col("b").alias("pb"), F.col("__place").alias("parent"),
                           F.col("conv").alias("parent_conv"))
    siblings = families.select("pa", "pb", (F.col("first") + F.col("n") - 1).alias("last_sibling")).join(parents, ["pa", "pb"])
    return written(with_group_values(nodes, siblings, "pa", "pb").join(children, ["a", "b"], "left").select(
        F.col("__place").alias("node"), "a", "b", "conv", "depth", "parent", "parent_conv", "last_sibling", "first_child",
        F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_convs",
        ((F.col("n_convs") - 1) * F.col("words")).alias("saved")), "tree")


def _tour(nodes: DataFrame) -> DataFrame:
    """The arcs of the tour with the run that each lies in: ``node``,
    ``enters``, ``arc``, ``next`` (null: the end), ``run`` (its first arc) and
    the place in it."""
    node, leave = F.col("node"), 2 * F.col("node") + 1
    arcs = nodes.select("conv", "depth", "node", F.explode(F.array(
        F.struct(F.lit(True).alias("enters"), (2 * node).alias("arc"),
                 F.when(F.col("n_children") > 0, 2 * F.col("first_child")).otherwise(leave).alias("next")),
        F.struct(F.lit(False).alias("enters"), leave.alias("arc"),
                 F.when(node < F.col("last_sibling"), 2 * node + 2).otherwise(2 * F.col("parent") + 1).alias("next"))
    )).alias("way")).select("conv", "depth", "node", "way.*")
    # Along one conversation the tour goes down and, where nothing branches off, straight up again.
    stretch = ["conv", F.floor(F.col("depth") / STRETCH)]
    way = Window.partitionBy(*stretch).orderBy(F.desc("enters"), F.when(F.col("enters"), F.col("depth")).otherwise(-F.col("depth")))
    begins = F.coalesce(F.lag("next").over(way) != F.col("arc"), F.lit(True))
    so_far = way.rowsBetween(Window.unboundedPreceding, 0)
    return written(
        arcs.withColumn("step", F.row_number().over(way)).withColumn("begins", begins)
        .withColumns({"run": F.last(F.when(F.col("begins"), F.col("arc")), ignorenulls=True).over(so_far),
                      "begun": F.last(F.when(F.col("begins"), F.col("step")), ignorenulls=True).over(so_far)})
        .select("node", "enters", "arc", "next", "run", (F.col("step") - F.col("begun")).cast("long").alias("in_run")), "tour")


def _ranked(tour: DataFrame) -> DataFrame:
    """How many arcs there are from the start of each ``run`` to the end of the tour, as ``left``."""
    runs = written(tour.groupBy("run").agg(F.max_by("next", "in_run").alias("next"), F.count(F.lit(1)).alias("left")), "runs")
    for _ in range(runs.count().bit_length()):  # after n turns a pointer spans 2 ** n runs
        ahead = runs.select(F.col("run").alias("next"), F.col("next").alias("then"), F.col("left").alias("more"))
        runs = written(runs.join(ahead, "next", "left").select(
            "run", F.col("then").alias("next"), (F.col("left") + F.coalesce("more", F.lit(0))).alias("left")), "runs")
    return runs.select("run", "left")


def _subtrees(nodes: DataFrame) -> DataFrame:
    """``n_leaves`` and ``saved_tokens`` of every node's subtree."""
    tour = _tour(nodes)
    places = tour.join(_ranked(tour), "run").withColumn("__place", F.lit(tour.count()) - F.col("left") + F.col("in_run"))
    own = nodes.select("node", (F.col("n_children") == 0).cast("long").alias("leaf"), "saved")
    entered = places.select("node", "enters", "__place", F.floor(F.col("__place") / BLOCK).alias("__part")).join(own, "node")
    value = lambda name: F.when(F.col("enters"), F.col(name)).otherwise(0)
    sums = running(entered, {"leaves": (F.sum, value("leaf")), "tokens": (F.sum, value("saved"))})
    # The sums never fall, so the two of a node are its largest and smallest.
    return sums.groupBy("node").agg((F.max("leaves") - F.min("leaves") + F.max("leaf")).alias("n_leaves"),
                                    (F.max("tokens") - F.min("tokens") + F.max("saved")).alias("saved_tokens"))


def _digests(ends: DataFrame) -> DataFrame:
    """For each node (``a``, ``b``) the digest of the sorted conversations that end there."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, node, state = ["a", "b", "ends_sha256"], None, None
        for batch in batches:
            done = []
            for a, b, conv in zip(*(column.to_pylist() for column in batch.columns)):
                if (a, b) == node:
                    state.update(b",%d" % conv)
                    continue
                if node:
                    done.append((*node, state.hexdigest()))
                node, state = (a, b), sha256(b"%d" % conv)
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names)
        if node:
            yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (*node, state.hexdigest())], names)

    return ends.select("a", "b", "conv").repartition("a", "b").sortWithinPartitions("a", "b", "conv").mapInArrow(
        digest, "a long, b long, ends_sha256 string")


def prefix_tree(turns: DataFrame, ids: DataFrame | None = None, conv: str = "conv_id", turn: str = "turn", role: str = "role",
                text: str = "text") -> DataFrame:
    """One row per node: ``conv_id`` (the smallest conversation that begins with
    it) and ``depth``, which name it, ``parent_conv_id``, ``n_convs``,
    ``n_children``, ``n_leaves``, ``saved_tokens`` (words read once instead of
    once per conversation) and ``ends_sha256`` (the conversations that end
    there). ``ids`` lists all conversations, those without turns included."""
    prefixes = written(_prefixes(turns, conv, turn, role, text), "prefixes")
    last = prefixes.groupBy("conv").agg(F.max_by(F.struct("a", "b"), "depth").alias("end"))
    known = last if ids is None else ids.select(F.col(conv).cast("long").alias("conv")).where("conv IS NOT NULL").distinct().join(
        last, "conv", "left")
    ends = known.select("conv", *[F.coalesce(F.col("end")[c], F.lit(0)).alias(c) for c in ("a", "b")])
    nodes = _nodes(prefixes, ends)
    return nodes.join(_subtrees(nodes), "node").join(_digests(ends), ["a", "b"], "left").select(
        F.col("conv").alias("conv_id"), "depth", F.col("parent_conv").alias("parent_conv_id"), "n_convs", "n_children",
        "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.lit(sha256(b"").hexdigest())).alias("ends_sha256"))
