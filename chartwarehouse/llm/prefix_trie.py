"""Shared beginnings of conversations: a trie of their turns, summed up by an Euler tour.

A node is a distinct sequence of first turns, and its members are the
conversations that begin with it. What a server can save by keeping the state of
shared beginnings is a sum over whole subtrees.

1. Running digests of each conversation's turns name its nodes; equal names are grouped.
2. Each node gets an arc that enters it and one that leaves it. Linked from each to
   the next, with children in order of their ids, they are a tour of the trie.
3. The tour is ranked as a list: in each round, arcs whose hash is larger than both
   neighbours' leave it and pass on what they hold, about a third of all. The short list that is left
   is summed up in order, and the arcs return in the opposite order of rounds.
4. The difference of the sums at a node's two arcs is that of its subtree.

The rounds grow with the logarithm of the number of nodes and not with the depth
of the trie. A conversation, a node's children or its members are never gathered in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartwarehouse.llm.tables import stored

#: Arcs that are summed up in one task.
SHORT_LIST = 1 << 14
#: Ids of conversations that are sorted together.
ID_RANGE = 10_000

_NODE = ["depth", "one", "two"]


def _running(rows: DataFrame, totals: dict[str, tuple]) -> DataFrame:
    """Add running totals over the rows of each conversation.

    ``totals`` gives for each new column the aggregate, its input and how two
    partial results add up. A conversation can be cut into pieces by partition: those are
    totalled on their own, and then in order.
    """
    inside = Window.partitionBy("conv_id", "piece").orderBy("row")
    before = Window.partitionBy("conv_id").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = rows.groupBy("conv_id", "piece").agg(*(total(column).alias(name) for name, (total, column, _) in totals.items()))
    pieces = pieces.select("conv_id", "piece", *(F.coalesce(total(name).over(before), F.lit(0)).alias(f"{name}_before") for name, (total, _, _) in totals.items()))
    rows = rows.withColumns({name: total(column).over(inside) for name, (total, column, _) in totals.items()})
    rows = rows.join(pieces, ["conv_id", "piece"])
    rows = rows.withColumns({name: add(F.col(name), F.col(f"{name}_before")) for name, (_, _, add) in totals.items()})
    return rows.drop(*(f"{name}_before" for name in totals))


def _prefixes(turns: DataFrame) -> DataFrame:
    """``(conv_id, depth, one, two, parent_one, parent_two, size)``: the node of each turn, and the one above it."""
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("role", "text"))
    rows = turns.where("conv_id is not null").select(F.col("conv_id").cast("bigint").alias("conv_id"), "turn", role, text)
    rows = rows.repartitionByRange("conv_id", "turn", "role").sortWithinPartitions("conv_id", "turn", "role", "text")
    rows = stored(
        rows.select(
            "conv_id",
            F.spark_partition_id().alias("piece"),
            F.monotonically_increasing_id().alias("row"),
            *(F.xxhash64(F.lit(n), "role", "text").alias(f"turn_{n}") for n in (1, 2)),
            F.octet_length("text").cast("bigint").alias("size"),
        ),
        "turns",
    )
    rows = _running(rows, {"depth": (F.sum, F.lit(1), lambda a, b: a + b)})
    rows = rows.withColumns({f"mark_{n}": F.xxhash64("depth", f"turn_{n}") for n in (1, 2)})
    xor = lambda a, b: a.bitwiseXOR(b)
    rows = _running(rows, {"one": (F.bit_xor, F.col("mark_1"), xor), "two": (F.bit_xor, F.col("mark_2"), xor)})
    above = [xor(F.col(name), F.col(mark)).alias(f"parent_{name}") for name, mark in (("one", "mark_1"), ("two", "mark_2"))]
    return rows.select("conv_id", *_NODE, *above, "size")


def _ends(prefixes: DataFrame, conversations: DataFrame) -> DataFrame:
    """``(depth, one, two, ends_sha256)`` of the nodes at which conversations end."""
    last = prefixes.groupBy("conv_id").agg(F.max(F.struct(*_NODE)).alias("last"))
    last = conversations.join(last, "conv_id", "left").select("conv_id", *(F.coalesce(f"last.{name}", F.lit(0)).alias(name) for name in _NODE))
    parts = last.groupBy(*_NODE, F.floor(F.col("conv_id") / ID_RANGE).alias("part")).agg(F.array_sort(F.collect_list("conv_id")).alias("ids"))
    parts = parts.select(*_NODE, "part", F.array_join("ids", ",").alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, digest = None, None
        for batch in batches:
            done = []
            for *own, ids in zip(*(batch.column(i).to_pylist() for i in (0, 1, 2, 4))):
                if own != key:
                    if key:
                        done.append((*key, digest.hexdigest()))
                    key, digest = own, sha256(ids.encode())
                else:
                    digest.update(b"," + ids.encode())
            yield batched(done)
        if key:
            yield batched([(*key, digest.hexdigest())])

    def batched(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows) if rows else [()] * 4
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string())
        return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(columns, kinds)], names=[*_NODE, "ends_sha256"])

    ordered = parts.repartition(*_NODE).sortWithinPartitions(*_NODE, "part")
    return ordered.mapInArrow(run, "depth bigint, one bigint, two bigint, ends_sha256 string")


def _nodes(prefixes: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every node with a number, its parent's number and id, its smallest member, members and last text's size."""
    root = conversations.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
    zeros = [F.lit(0).cast("bigint").alias(name) for name in (*_NODE, "size")]
    above = [F.lit(None).cast("bigint").alias(f"parent_{name}") for name in ("one", "two")]
    nodes = prefixes.groupBy(*_NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), *(F.min(name).alias(name) for name in ("size", "parent_one", "parent_two"))
    )
    nodes = nodes.unionByName(root.select("*", *zeros, *above))
    nodes = stored(nodes.withColumn("node", F.monotonically_increasing_id()), "nodes")
    parents = nodes.select(
        (F.col("depth") + 1).alias("depth"), F.col("one").alias("parent_one"), F.col("two").alias("parent_two"),
        F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"),
    )
    return stored(nodes.join(parents, ["depth", "parent_one", "parent_two"], "left").drop("parent_one", "parent_two"), "nodes")


def _arcs(nodes: DataFrame, children: DataFrame) -> DataFrame:
    """``(arc, next, before, n_leaves, saved)``: the tour, where node ``n`` is entered by arc ``2 n`` and left by ``2 n + 1``."""
    rows = nodes.withColumn("part", F.floor(F.col("conv_id") / ID_RANGE))
    parts = rows.groupBy("parent", "part").agg(F.min_by("node", "conv_id").alias("first"))
    later = F.lead("first").over(Window.partitionBy("parent").orderBy("part")).alias("later")
    rows = rows.withColumn("sibling", F.lead("node").over(Window.partitionBy("parent", "part").orderBy("conv_id")))
    rows = rows.join(parts.where("parent is not null").select("parent", "part", later), ["parent", "part"], "left")
    rows = rows.join(children, "node", "left")
    enter, leave, none = F.col("node") * 2, F.col("node") * 2 + 1, F.lit(0).cast("bigint")
    first, sibling = F.col("first_child") * 2, F.coalesce("sibling", "later") * 2
    saved = (F.col("n_convs") - 1) * F.col("size")
    both = F.array(
        F.struct(enter.alias("arc"), F.coalesce(first, leave).alias("next"), F.col("first_child").isNull().cast("bigint").alias("n_leaves"), saved.alias("saved")),
        F.struct(leave.alias("arc"), F.coalesce(sibling, F.col("parent") * 2 + 1).alias("next"), none.alias("n_leaves"), none.alias("saved")),
    )
    arcs = stored(rows.select(F.inline(both)), "arcs")
    return arcs.join(arcs.select(F.col("next").alias("arc"), F.col("arc").alias("before")), "arc", "left")


def _summed_list(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sums of what stands before each arc of a whole short list."""
    rows = {arc: rest for batch in batches for arc, *rest in zip(*(column.to_pylist() for column in batch.columns))}
    at = next((arc for arc, (_, before, _, _) in rows.items() if before is None), None)
    found, leaves, saved = [], 0, 0
    while at is not None:
        found.append((at, leaves, saved))
        at, _, more_leaves, more_saved = rows[at]
        leaves, saved = leaves + more_leaves, saved + more_saved
    columns = zip(*found) if found else [()] * 3
    yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], names=["arc", "n_leaves", "saved"])


def ranked(arcs: DataFrame) -> DataFrame:
    """``(arc, n_leaves, saved)``: for each arc of a linked list, the sums over those before it."""
    live, removed = stored(arcs.select("arc", "next", "before", "n_leaves", "saved"), "list"), []
    while live.count() > SHORT_LIST:
        value = lambda name: F.xxhash64(F.lit(len(removed)), name)
        largest = (value("arc") > value("before")) & (value("arc") > value("next"))
        inner = F.col("before").isNotNull() & F.col("next").isNotNull()
        gone = stored(live.where(inner & largest), "removed")
        after = gone.select(F.col("arc").alias("next"), F.col("next").alias("new_next"), F.col("n_leaves").alias("more_leaves"), F.col("saved").alias("more_saved"))
        ahead = gone.select(F.col("arc").alias("before"), F.col("before").alias("new_before"))
        kept = live.where(~(inner & largest)).join(after, "next", "left").join(ahead, "before", "left")
        more = lambda name, column: (F.col(name) + F.coalesce(column, F.lit(0))).alias(name)
        live = stored(
            kept.select(
                "arc", F.coalesce("new_next", "next").alias("next"), F.coalesce("new_before", "before").alias("before"),
                more("n_leaves", "more_leaves"), more("saved", "more_saved"),
            ),
            "list",
        )
        removed.append(gone)
    found = stored(live.repartition(1).mapInArrow(_summed_list, "arc bigint, n_leaves bigint, saved bigint"), "ranked")
    for gone in reversed(removed):
        # The next arc has stayed, and what stands before it is what stands before this one and this one itself.
        known = found.select(F.col("arc").alias("next"), F.col("n_leaves").alias("leaves_after"), F.col("saved").alias("saved_after"))
        back = gone.join(known, "next").select("arc", (F.col("leaves_after") - F.col("n_leaves")).alias("n_leaves"), (F.col("saved_after") - F.col("saved")).alias("saved"))
        found = stored(found.unionByName(back), "ranked")
    return found


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The trie of ``turns(conv_id, turn, role, text)``, one row per node.

    ``conv_id`` is the node's smallest member and ``depth`` the number of turns in it; the two
    name it. ``parent_conv_id`` is null for the root, which has no turn. ``n_convs`` counts the
    members, ``n_children`` the nodes below it, ``n_leaves`` those in its subtree that have none,
    itself included. ``saved_tokens`` is what its subtree saves if each node's last text is
    processed once and not for each member, in UTF-8 bytes. ``ends_sha256`` is the digest of
    the ids that end there, in order and joined by commas.

    Turns are in order of ``turn``, null first, then role and text; repeated rows are turns of
    their own. Null roles and texts are empty. Rows without a conversation are left out.
    ``conversations(conv_id)`` can name more conversations, without turns. If there are none at all, the trie is empty.
    """
    ids = turns.select(F.col("conv_id").cast("bigint").alias("conv_id"))
    if conversations is not None:
        ids = ids.unionByName(conversations.select(F.col("conv_id").cast("bigint").alias("conv_id")))
    ids = stored(ids.where("conv_id is not null").distinct(), "conversations")
    prefixes = stored(_prefixes(turns), "prefixes")
    nodes = _nodes(prefixes, ids)
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(
        F.min_by("node", "conv_id").alias("first_child"), F.count("*").alias("n_children")
    )
    sums = ranked(_arcs(nodes, children))
    leaving = F.col("arc") % 2 == 1
    over = lambda name: F.sum(F.when(leaving, F.col(name)).otherwise(-F.col(name)))
    sums = sums.groupBy(F.expr("arc div 2").alias("node")).agg(over("n_leaves").alias("n_leaves"), over("saved").alias("saved_tokens"))
    rows = nodes.join(sums, "node").join(children, "node", "left").join(_ends(prefixes, ids), _NODE, "left")
    return rows.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).cast("bigint").alias("n_children"),
        "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
