"""Near-duplicate documents: an exact similarity join on sets of word shingles.

Two documents link when the Jaccard similarity of their shingle sets is at least
``THRESHOLD`` percent. No such link is missed, and no group of documents is
ever expanded into all its pairs:

1. Documents with equal sets form a class, found by an aggregation.
2. Order all shingles, those in many documents last. Two sets that are similar
   enough share a shingle among the first quarter of each, so each set is dealt out
   under those shingles only, and the sets under one shingle form a tile.
3. In a tile, sets are in bands of similar size. A small tile gives all pairs whose
   sizes allow a link. In a large one, each set is paired with the first of its
   band, the first of the band below and its neighbours only. Sets are in order of
   their hashes, so these are mostly the same in all tiles of a crowd of near copies.
4. Hashed bitmaps, whose differing bits bound the overlap from above, remove most
   pairs. The others are checked exactly on sorted arrays.
5. Large tiles that still hold sets of several components are searched
   completely, by bitmaps and in pieces of bounded size, but for pairs that are
   connected already.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartwarehouse.llm.components import components
from chartwarehouse.llm.tables import stored
from chartwarehouse.llm.words import hash_runs, hash_words

SHINGLE = 5
#: Least Jaccard similarity of a link, in percent.
THRESHOLD = 75
#: A shingle in more than one of so many documents is ordered last.
FREQUENT = 10_000
#: A tile of up to so many sets gives all pairs.
SMALL_TILE = 12
#: Sets on each side of one piece of a large tile.
PIECE = 1000
#: Sets before it in a large tile that each set is paired with.
NEIGHBOURS = 8
ROWS = 256


def shingle_sets(texts: pa.Array, length: int = SHINGLE) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a text with fewer words is one shingle."""
    words = hash_words(texts)
    runs, counts = hash_runs(words.hashes, words.counts, length)
    sets = [np.unique(part) for part in np.split(runs, np.cumsum(counts)[:-1])] if len(counts) else []
    ends = np.cumsum(words.counts)
    for i in np.flatnonzero((words.counts > 0) & (words.counts < length)):
        own = words.hashes[ends[i] - words.counts[i] : ends[i]]
        sets[i] = hash_runs(own, np.array([len(own)]), len(own))[0]
    return sets


def bitmap(shingles: np.ndarray) -> np.ndarray:
    """Parity of the number of shingles at each place; longer for larger sets, as packed 64-bit words."""
    bits = 1 << max((3 * len(shingles)).bit_length(), 6)
    odd = np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view(np.uint64)


def _folded(words: np.ndarray, length: int) -> np.ndarray:
    """A bitmap at a shorter length: places that fall together add up."""
    return np.bitwise_xor.reduce(words.reshape(-1, length), axis=0)


def _may_link(n: np.ndarray, m: np.ndarray, differing: np.ndarray) -> np.ndarray:
    """Whether sets of ``n`` and ``m`` shingles can link if at least ``differing`` are in one set only."""
    most = (n + m - differing) // 2
    return 100 * most >= THRESHOLD * (n + m - most)


def _mapped(rows: DataFrame, function, schema: str) -> DataFrame:
    """Apply ``function`` to column arrays of at most ``ROWS`` rows; it returns the columns of ``schema``."""
    names = [field.split()[0] for field in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                yield pa.RecordBatch.from_arrays(function(*batch.slice(at, ROWS).columns), names=names)

    return rows.mapInArrow(run, schema)


def _signatures(documents: DataFrame) -> DataFrame:
    """Size, digest and bitmap of each document's set."""

    def sign(ids: pa.Array, texts: pa.Array) -> list[pa.Array]:
        sets = shingle_sets(texts)
        digests = [np.frombuffer(blake2b(x.tobytes(), digest_size=16).digest(), np.int64) for x in sets]
        first, second = np.array(digests, np.int64).reshape(-1, 2).T
        maps = pa.array([bitmap(x).tobytes() for x in sets], pa.binary())
        return [ids, pa.array([len(x) for x in sets], pa.int64()), pa.array(first), pa.array(second), maps]

    return _mapped(documents, sign, "doc_id bigint, n bigint, set_id bigint, set_rest bigint, bits binary")


def _frequent(documents: DataFrame, total: int) -> np.ndarray:
    """Sorted shingles that more than one in ``FREQUENT`` documents have.

    There are at most ``FREQUENT`` times the mean set size of them. Only shingles that
    recur within a batch are counted: the order of shingles decides how fast the
    join is, not what it finds.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [x for at in range(0, batch.num_rows, ROWS) for x in shingle_sets(batch.column(0).slice(at, ROWS))]
            shingles, counts = np.unique(np.concatenate([np.empty(0, np.uint64), *sets]), return_counts=True)
            often = counts > 1
            columns = [pa.array(shingles[often].view(np.int64)), pa.array(counts[often])]
            yield pa.RecordBatch.from_arrays(columns, names=["shingle", "n"])

    counted = documents.select("text").mapInArrow(run, "shingle bigint, n bigint").groupBy("shingle").agg(F.sum("n"))
    found = counted.where(F.col("sum(n)") > max(total // FREQUENT, 2 * SMALL_TILE)).select("shingle").toArrow()
    return np.sort(found.column(0).to_numpy().view(np.uint64))


def _dealt(documents: DataFrame, frequent: np.ndarray) -> DataFrame:
    """``(shingle, n, set_id)``: each set under the shingles of its prefix."""
    shared = documents.sparkSession.sparkContext.broadcast(frequent)

    def deal(texts: pa.Array) -> list[pa.Array]:
        last = shared.value
        keys, sizes, ids = [np.empty(0, np.uint64)], [], []
        seen = set()
        for shingles in shingle_sets(texts):
            n = len(shingles)
            set_id = np.frombuffer(blake2b(shingles.tobytes(), digest_size=16).digest(), np.int64)[0]
            if not n or set_id in seen:
                continue
            seen.add(set_id)
            if len(last):
                common = last[np.minimum(np.searchsorted(last, shingles), len(last) - 1)] == shingles
                shingles = np.concatenate([shingles[~common], shingles[common]])
            prefix = n - -(-THRESHOLD * n // 100) + 1
            keys.append(shingles[:prefix])
            sizes.append(n)
            ids.append(set_id)
        each = [len(x) for x in keys[1:]]
        return [
            pa.array(np.concatenate(keys).view(np.int64)),
            pa.array(np.repeat(np.array(sizes, np.int32), each)),
            pa.array(np.repeat(np.array(ids, np.int64), each)),
        ]

    return _mapped(documents.select("text"), deal, "shingle bigint, n int, set_id bigint")


def _candidates(dealt: DataFrame) -> DataFrame:
    """Pairs ``(a, b)`` of set ids from every tile, and the members ``(a, shingle)`` of large tiles."""
    # The largest set of a band has less than 100 / THRESHOLD times the shingles of the smallest.
    band = F.floor(F.log(F.col("n")) / math.log(100 / THRESHOLD)).cast("int")
    ordered = dealt.withColumn("band", band).repartition("shingle").sortWithinPartitions("shingle", "band", "set_id")

    def fit(n: int, m: int) -> bool:
        return 100 * min(n, m) >= THRESHOLD * max(n, m)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingle, tile, firsts, before, last = None, [], [], [], None
        for batch in batches:
            pairs, members = set(), []
            columns = [column.to_numpy() for column in batch.columns]
            # Only rows next to one of the same shingle can have a partner.
            same = columns[0][1:] == columns[0][:-1]
            busy = np.append(same, True) | np.insert(same, 0, columns[0][:1] == shingle)
            if len(busy):
                busy[0] = True
            for key, n, set_id, band in zip(*(column[busy].tolist() for column in columns)):
                if key != shingle:
                    shingle, tile, count, firsts, before = key, [], 0, [], []
                elif set_id == last:
                    continue
                last = set_id
                count += 1
                if not firsts or firsts[-1][0] != band:
                    firsts = [*firsts[-1:], (band, n, set_id)]
                near = [(m, x) for _, m, x in firsts] + before
                before = [*before[1 - NEIGHBOURS :], (n, set_id)]
                if count <= SMALL_TILE:
                    pairs.update((min(other, set_id), max(other, set_id)) for m, other in tile if fit(n, m))
                    tile.append((n, set_id))
                    continue
                if count == SMALL_TILE + 1:
                    members += [(other, key) for _, other in tile]
                members.append((set_id, key))
                pairs.update((min(x, set_id), max(x, set_id)) for m, x in near if x != set_id and fit(n, m))
            rows = [(a, b, None) for a, b in pairs] + [(a, None, key) for a, key in members]
            arrays = [pa.array(column, pa.int64()) for column in (zip(*rows) if rows else ([], [], []))]
            yield pa.RecordBatch.from_arrays(arrays, names=["a", "b", "shingle"])

    return ordered.mapInArrow(run, "a bigint, b bigint, shingle bigint").distinct()


def _with_signatures(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    for side in "ab":
        pairs = pairs.join(sets.select(*(F.col(name).alias(f"{side}_{name}") for name in sets.columns)),
                           F.col(side) == F.col(f"{side}_set_id")).drop(f"{side}_set_id")
    return pairs


def _links(pairs: DataFrame, sets: DataFrame, documents: DataFrame) -> DataFrame:
    """The linked ones of pairs ``(a, b)`` of set ids, as pairs of document ids."""

    def bound(a: pa.Array, b: pa.Array, n: pa.Array, m: pa.Array, x: pa.Array, y: pa.Array) -> list[pa.Array]:
        differing = []
        for left, right in zip(x.to_pylist(), y.to_pylist()):
            left, right = np.frombuffer(left, np.uint64), np.frombuffer(right, np.uint64)
            words = min(len(left), len(right))
            differing.append(int(np.bitwise_count(_folded(left, words) ^ _folded(right, words)).sum()))
        keep = pa.array(_may_link(n.to_numpy(), m.to_numpy(), np.array(differing, np.int64)))
        return [a.filter(keep), b.filter(keep)]

    def check(a: pa.Array, b: pa.Array, x: pa.Array, y: pa.Array) -> list[pa.Array]:
        keep = []
        for left, right in zip(shingle_sets(x), shingle_sets(y)):
            common = len(np.intersect1d(left, right, assume_unique=True))
            keep.append(100 * common >= THRESHOLD * (len(left) + len(right) - common))
        return [a.filter(pa.array(keep, pa.bool_())), b.filter(pa.array(keep, pa.bool_()))]

    signed = _with_signatures(pairs, sets).select("a_doc_id", "b_doc_id", "a_n", "b_n", "a_bits", "b_bits")
    near = stored(_mapped(signed, bound, "a bigint, b bigint"), "pairs")
    texts = documents.select(F.col("doc_id"), F.col("text"))
    near = near.join(texts.withColumnsRenamed({"doc_id": "a", "text": "x"}), "a")
    near = near.join(texts.withColumnsRenamed({"doc_id": "b", "text": "y"}), "b")
    return _mapped(near.select("a", "b", "x", "y"), check, "a bigint, b bigint")


def _search(piece: pa.Table) -> pa.Table:
    """Pairs of a piece that are in different components, in no earlier tile, and whose bitmaps allow a link."""
    own, i, j = (piece.column(name).to_numpy() for name in ("own", "i", "j"))
    n, ids, group = (piece.column(name).to_numpy() for name in ("n", "set_id", "component"))
    maps = [np.frombuffer(x, np.uint64) for x in piece.column("bits").to_pylist()]
    sizes = np.array([len(x) for x in maps])
    tile, tiles = piece.column("shingle")[0].as_py(), [frozenset(x) for x in piece.column("tiles").to_pylist()]
    # All pairs have a set outside the largest component.
    groups, where, counts = np.unique(group, return_inverse=True, return_counts=True)
    small = where != counts.argmax()
    a, b = [], []
    for words in np.unique(sizes[small]).tolist():
        # Bitmaps of other lengths are folded to the shorter one of the two.
        others = [np.flatnonzero(sizes == other) for other in (words // 2, words, words * 2)]
        folded = [np.array([_folded(maps[k], min(len(maps[k]), words)) for k in other]) for other in others]
        for k in np.flatnonzero(small & (sizes == words)):
            for other, bits in zip(others, folded):
                fit = (group[other] != group[k]) & (100 * n[other] >= THRESHOLD * n[k])
                fit &= (100 * n[k] >= THRESHOLD * n[other]) & ((own[other] != own[k]) | (i[0] == j[0]))
                fit &= ~small[other] | (ids[other] > ids[k])
                if fit.any():
                    bits = bits[fit]
                    differing = np.bitwise_count(bits ^ _folded(maps[k], bits.shape[1])).sum(axis=1).astype(np.int64)
                    near = other[fit][_may_link(n[other[fit]], n[k], differing)]
                    near = [x for x in near.tolist() if min(tiles[k] & tiles[x]) == tile]
                    a += [ids[k]] * len(near)
                    b += ids[near].tolist()
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _rest(members: DataFrame, sets: DataFrame, known: DataFrame) -> DataFrame:
    """Pairs in large tiles that are in different components so far and whose bitmaps allow a link."""
    placed = sets.join(known.withColumnRenamed("id", "doc_id"), "doc_id", "left")
    placed = placed.select(F.col("set_id").alias("a"), F.coalesce("component", "doc_id").alias("component"))
    rows = stored(members.join(placed, "a"), "members")
    open_tiles = rows.groupBy("shingle").agg(F.count("*").alias("size"), F.min("component"), F.max("component"))
    open_tiles = open_tiles.where("min(component) <> max(component)").select("shingle", "size")
    # Each set's tiles travel with it: a pair is told in the first tile that both are in only.
    tiles = rows.join(open_tiles, "shingle").groupBy(F.col("a").alias("set_id"), "component")
    tiles = tiles.agg(F.collect_set(F.struct("shingle", "size")).alias("tiles"))
    rows = tiles.join(sets.select("set_id", "n", "bits"), "set_id").select("*", F.explode("tiles").alias("tile"))
    rows = rows.select("set_id", "component", "n", "bits", "tile.*", F.col("tiles.shingle").alias("tiles"))
    pieces = F.ceil(F.col("size") / PIECE).cast("int")
    rows = rows.withColumn("own", F.pmod(F.xxhash64("set_id"), pieces).cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), pieces - 1)))
    rows = rows.withColumns({"i": F.least("own", "other"), "j": F.greatest("own", "other")})
    found = rows.groupBy("shingle", "i", "j").applyInArrow(_search, "a bigint, b bigint")
    return found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))


def near_duplicates(documents: DataFrame) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` of every document.

    Words are runs of anything but ASCII white space, A-Z counting as a-z; a
    document with fewer than ``SHINGLE`` words has its whole sequence as its only
    shingle. Documents without words (null and empty texts too) have no shingle
    and link with nothing. ``component_id`` is the smallest id that can be reached
    by links, the document's own included. A row without an id stands for no group,
    but gets the group of documents with the same set.
    """
    documents = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    signed = stored(_signatures(documents), "sets")
    classes = signed.where("n > 0 and doc_id is not null").groupBy("set_id", "set_rest").agg(
        F.min(F.struct("doc_id", "n", "bits")).alias("first")
    )
    classes = stored(classes.select("set_id", "set_rest", "first.*"), "classes")
    sets = classes.select("set_id", "n", "bits", "doc_id")

    found = stored(_candidates(_dealt(documents, _frequent(documents, signed.count()))), "candidates")
    checked = found.where("b is not null").select("a", "b")
    links = stored(_links(checked, sets, documents), "links")
    known = components(links)
    rest = _rest(found.where("b is null").select("a", "shingle"), sets, known)
    rest = stored(rest.join(checked, ["a", "b"], "left_anti"), "pairs")
    if not rest.isEmpty():
        more = stored(_links(rest, sets, documents), "links")
        if not more.isEmpty():
            known = components(links.unionByName(more))

    classes = classes.join(known.withColumnRenamed("id", "doc_id"), "doc_id", "left").select(
        "set_id", "set_rest", F.coalesce("component", "doc_id").alias("component")
    )
    return signed.join(classes, ["set_id", "set_rest"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id")
    )


def first_of_each_group(documents: DataFrame) -> DataFrame:
    """The documents, with all their columns, but for near duplicates of one with a smaller id.

    Rows with the same id stay or go together, and rows without an id stay.
    """
    later = near_duplicates(documents).where("component_id <> doc_id").select("doc_id").distinct()
    return documents.join(later, "doc_id", "left_anti").select(documents.columns)


def near_duplicates_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of near-duplicate documents in the tables in ``sf_dir``."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
