"""Near-duplicate documents by SimHash: fingerprints that differ in few bits, found in BK-trees.

1. Each bit of a document's fingerprint is the majority of that bit in the hashes of
   its word shingles. Documents with equal fingerprints are one class.
2. The fingerprint is cut into ``RADIUS + 2`` blocks. Two that differ in ``RADIUS`` bits or
   fewer agree in at least two blocks, so each is dealt out under every pair of its
   blocks, and the fingerprints under one pair of values form a shard.
3. In a shard, a BK-tree holds each fingerprint under its parent by the number of bits in
   which they differ, and a search follows only the edges that the radius allows. A fingerprint
   leaves the tree once a search has linked it, so a crowd of near copies costs
   about one search for each of them and gives one link each.
4. A shard of more than ``TREE`` fingerprints is dealt to several trees. Where it then still has
   fingerprints of several components, those outside its largest one are searched in
   all its trees.

The trees reach the fingerprints that are searched in them by a shuffle: their
number grows with the documents, so they are never collected or broadcast whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartwarehouse.llm.components import components
from chartwarehouse.llm.tables import stored

SHINGLE = 4
SEED = 42
#: Most differing bits of a link.
RADIUS = 4
#: Fingerprints in one tree, about.
TREE = 1024
#: Shingles hashed at once.
BLOCK = 1 << 15


def fingerprint(text: bytes) -> int:
    """The majority of each bit among the hashes of a text's shingles; 0 without words.

    Words lie between ASCII white space, and A-Z count as a-z.
    """
    words = text.lower().split()
    if not words:
        return 0
    length = min(SHINGLE, len(words))
    total, ones = len(words) - length + 1, np.zeros(64, np.int64)
    for begin in range(0, total, BLOCK):
        part = words[begin : begin + BLOCK + length - 1]
        ends = np.cumsum([len(word) + 1 for word in part])
        joined, begins = b" ".join(part), np.append(0, ends[:-1])
        spans = zip(begins[: len(part) - length + 1].tolist(), (ends[length - 1 :] - 1).tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > total, bitorder="little").tobytes(), "little")


def fingerprints(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, print)`` of every row, the fingerprint as a signed number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.large_binary())
            prints = np.array([fingerprint(text.as_py() or b"") for text in texts], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], names=["doc_id", "print"])

    rows = documents.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id bigint, print bigint")


class Tree:
    """A BK-tree of numbers, each below its parent by the number of bits in which they differ."""

    def __init__(self, values: list[int]) -> None:
        self.values = values
        self.below: list[dict[int, int]] = [{} for _ in values]
        self.parent = [-1] * len(values)
        #: Numbers in each subtree that have not been taken out.
        self.left = [1] * len(values)
        for i, value in enumerate(values[1:], 1):
            at = 0
            while True:
                self.left[at] += 1
                distance = (value ^ values[at]).bit_count()
                if distance not in self.below[at]:
                    self.below[at][distance], self.parent[i] = i, at
                    break
                at = self.below[at][distance]

    def take(self, i: int) -> None:
        while i >= 0:
            self.left[i] -= 1
            i = self.parent[i]

    def near(self, value: int) -> Iterator[int]:
        """Places of the numbers within ``RADIUS`` bits, in subtrees that still hold any."""
        stack = [0]
        while stack:
            at = stack.pop()
            if not self.left[at]:
                continue
            distance = (value ^ self.values[at]).bit_count()
            if distance <= RADIUS:
                yield at
            for edge, child in self.below[at].items():
                if -RADIUS <= edge - distance <= RADIUS:
                    stack.append(child)


def linked(values: list[int]) -> list[tuple[int, int]]:
    """Links that connect those of some distinct numbers that a chain of links connects."""
    tree, found, taken = Tree(values), [], [False] * len(values)
    for first in range(len(values)):
        if taken[first]:
            continue
        taken[first], queue = True, [first]
        tree.take(first)
        while queue:
            one = queue.pop()
            for other in [i for i in tree.near(values[one]) if not taken[i]]:
                taken[other] = True
                tree.take(other)
                found.append((values[one], values[other]))
                queue.append(other)
    return found


def _block_pairs() -> list[Column]:
    """The keys under which a fingerprint is dealt out: each pair of blocks, with their values."""
    count = RADIUS + 2
    cuts = [64 * i // count for i in range(count + 1)]
    blocks = [
        F.shiftrightunsigned("print", low).bitwiseAND(F.lit((1 << (high - low)) - 1)) for low, high in zip(cuts, cuts[1:])
    ]
    width = max(high - low for low, high in zip(cuts, cuts[1:]))
    return [
        F.shiftleft(blocks[i], width) + blocks[j] + F.lit(n << (2 * width)) for n, (i, j) in enumerate(combinations(range(count), 2))
    ]


def _groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[list[np.ndarray]]:
    """Columns of all rows, in batches that don't cut rows apart whose first ``keys`` columns are equal."""
    kept: list[np.ndarray] | None = None
    for batch in batches:
        columns = [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        if kept:
            columns = [np.concatenate(pair) for pair in zip(kept, columns)]
        new = np.logical_or.reduce([column[1:] != column[:-1] for column in columns[:keys]])
        last = int(np.flatnonzero(new)[-1]) + 1 if new.any() else 0
        kept = [column[last:] for column in columns]
        if last:
            yield [column[:last] for column in columns]
    if kept and len(kept[0]):
        yield kept


def _bounds(columns: list[np.ndarray]) -> Iterator[tuple[int, int]]:
    """Begin and end of each group of two rows or more."""
    new = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    edges = np.concatenate([[0], np.flatnonzero(new) + 1, [len(columns[0])]])
    several = np.diff(edges) > 1
    return zip(edges[:-1][several].tolist(), edges[1:][several].tolist())


def _pairs(found: list[tuple[int, int]]) -> pa.RecordBatch:
    """Links as a batch of signed numbers."""
    a, b = np.array(found, np.uint64).reshape(-1, 2).T
    return pa.RecordBatch.from_arrays([pa.array(x.copy().view(np.int64)) for x in (a, b)], names=["a", "b"])


def _shard_links(shards: DataFrame) -> DataFrame:
    """Links that connect the fingerprints of each tree of ``(shard, tree, print)``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, tree, prints in _groups(batches, 2):
            values, found = prints.view(np.uint64), []
            for begin, end in _bounds([shard, tree]):
                found += linked(values[begin:end].tolist())
            yield _pairs(found)

    ordered = shards.repartition("shard", "tree").sortWithinPartitions("shard", "tree", "print")
    return ordered.mapInArrow(run, "a bigint, b bigint")


def _rest(crowded: DataFrame, known: DataFrame) -> DataFrame:
    """Links between different components in shards of several trees.

    ``crowded`` has ``(shard, tree, trees, print)``. Of two linked fingerprints in different
    components, one at least is outside the shard's largest component.
    """
    rows = crowded.join(known.withColumnRenamed("id", "print"), "print", "left")
    rows = stored(rows.withColumn("component", F.coalesce("component", "print")), "crowded")
    largest = rows.groupBy("shard", "component").count().groupBy("shard").agg(
        F.max_by("component", F.struct("count", "component")).alias("largest"), F.count("*").alias("components")
    )
    searched = rows.join(largest.where("components > 1"), "shard").where("component <> largest")
    open_shards = searched.select("shard").distinct()
    searched = searched.select("shard", F.explode(F.sequence(F.lit(0), F.col("trees") - 1)).alias("tree"), F.lit(1).alias("searched"), "print", "component")
    held = rows.join(open_shards, "shard", "left_semi").select("shard", "tree", F.lit(0).alias("searched"), "print", "component")
    ordered = held.unionByName(searched).repartition("shard", "tree").sortWithinPartitions("shard", "tree", "searched", "print")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, values, groups, tree, joined = None, [], [], None, set()
        for batch in batches:
            found = []
            shards, trees, asked, prints, owners = (column.to_numpy() for column in batch.columns)
            for *own, search, value, group in zip(*(x.tolist() for x in (shards, trees, asked, prints.view(np.uint64), owners))):
                if own != key:
                    key, values, groups, tree, joined = own, [], [], None, set()
                if not search:
                    values.append(value)
                    groups.append(group)
                    continue
                if not values:
                    continue
                tree = tree or Tree(values)
                for i in tree.near(value):
                    if groups[i] != group and (group, groups[i]) not in joined:
                        joined.add((group, groups[i]))
                        found.append((value, values[i]))
            yield _pairs(found)

    return ordered.mapInArrow(run, "a bigint, b bigint")


def near_prints(prints: DataFrame) -> DataFrame:
    """``(id, component)`` of the distinct fingerprints ``(print)`` that any other is linked with."""
    dealt = stored(prints.select("print", F.explode(F.array(*_block_pairs())).alias("shard")), "shards")
    crowds = dealt.groupBy("shard").count().where(F.col("count") > TREE)
    crowds = stored(crowds.select("shard", F.ceil(F.col("count") / TREE).cast("int").alias("trees")), "crowds")
    # The shard is part of the hash, so its trees mix the fingerprints in another way than those of other shards.
    tree = F.pmod(F.xxhash64("print", "shard"), F.col("trees")).cast("int")
    shards = dealt.join(crowds, "shard", "left").withColumn("tree", F.coalesce(tree, F.lit(0)))
    links = stored(_shard_links(shards.select("shard", "tree", "print")).distinct(), "links")
    known = components(links)
    if crowds.isEmpty():
        return known
    more = stored(_rest(shards.where("trees is not null").select("shard", "tree", "trees", "print"), known).distinct(), "links")
    return known if more.isEmpty() else components(links.unionByName(more))


def near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` of every row of ``documents``.

    ``fingerprint`` is written in 16 hexadecimal digits, and ``component_id`` is the smallest id that
    can be reached by links, the document's own included. Null and empty texts have fingerprint
    zero and are linked like any other. A row without an id stands for no group, but gets
    the group of its fingerprint. Other columns are ignored.
    """
    signed = stored(fingerprints(documents, id_col, text_col), "fingerprints")
    classes = stored(signed.groupBy("print").agg(F.min("doc_id").alias("first")), "classes")
    known = near_prints(classes.select("print"))
    classes = classes.join(known.withColumnRenamed("id", "print"), "print", "left")
    classes = classes.withColumn("component", F.coalesce("component", "print"))
    least = classes.groupBy("component").agg(F.min("first").alias("component_id"))
    classes = classes.join(least, "component").select("print", "component_id")
    digits = F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint")
    return signed.join(classes, "print").select(F.col("doc_id").alias(id_col), digits, "component_id")


def near_duplicates_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents with similar fingerprints in the tables in ``sf_dir``."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
