"""Near-duplicate passages inside documents, found by compact windows.

A passage is ``WORDS`` or more consecutive words, and it repeats if another
document has a passage whose set of five-word shingles is similar enough.

1. Several hash functions order the shingles. In the Cartesian tree of a document's
   hashes, each node is the smallest of a compact window; all passages in the window
   that include it share that minimum. The nodes whose windows are long enough
   for a passage are the minima of the passage-long runs, so sliding minima find
   them without the rest of the tree.
2. Where the windows of two functions overlap, the passages in both share a
   signature of two minima. Each such overlap is one row, about a twelfth of a row for
   each word and signature.
3. Equal signatures are joined, first within each batch of documents and then
   in one shuffle. Each is paired with the one in the lowest document only, so a passage
   that a third of all documents share gives one pair for each of them.
4. The overlaps of two documents are joined to one area in each. The areas' words,
   as 16-bit codes, are compared exactly.
5. Overlaps that are unlike the one they were paired with may resemble others with the same
   signature. Further minima split them into finer groups, in which shingles of the first
   one count last, so that a line which all share doesn't hold them together. In each
   finer group, all are compared with its first few, and so on until no group is left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from chartwarehouse.llm.tables import stored
from chartwarehouse.llm.words import hash_runs, hash_words

#: Least words of a passage.
WORDS = 50
SHINGLE = 5
#: Least Jaccard similarity of two passages' shingle sets.
SIMILARITY = 0.75
#: Signatures of two hash functions each.
SIGNATURES = 3
#: Further minima by which overlaps unlike their first are split, each enough to bring two together.
FURTHER = 6
#: Documents of each finer group that the others in it are compared with before it is split again.
LEADERS = 8
#: Documents hashed at once.
ROWS = 256

_RUN = WORDS - SHINGLE + 1
#: An overlap that begins at some shingle ends within so many words.
_REACH = 2 * _RUN + SHINGLE
#: Share of shingles in common at which two equally large sets reach ``SIMILARITY``.
_COMMON = 2 * SIMILARITY / (1 + SIMILARITY)
_ODD = np.random.default_rng(5).integers(1 << 62, size=2 * SIGNATURES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

_ODDS = np.random.default_rng(6).integers(1 << 62, size=FURTHER, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

#: An overlap in document ``a`` and the one in ``b`` that it is paired with.
_MATCH = "signature bigint, a bigint, b bigint, a_at int, a_until int, b_at int"


def sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive values, by runs of doubling length."""
    if len(values) < width:
        return values[:0]
    done = 1
    while 2 * done <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    rest = width - done
    return np.minimum(values[: len(values) - rest], values[rest:])


def signatures(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(signature, text, first shingle, last run)`` of every overlap of two compact windows.

    The runs of ``WORDS`` words that begin from the first shingle to the last run have the signature.
    """
    words = hash_words(texts)
    shingles, counts = hash_runs(words.hashes, words.counts, SHINGLE)
    if len(shingles) < _RUN:
        return np.empty(0, np.uint64), *(np.empty(0, np.int64) for _ in range(3))
    text = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(shingles)) - np.repeat(np.cumsum(counts) - counts, counts)
    whole = text[: len(text) - _RUN + 1] == text[_RUN - 1 :]
    found = []
    for i in range(0, 2 * SIGNATURES, 2):
        # The high half of a product with an odd number is a hash function of its own.
        one, two = (sliding_minima((shingles * odd) >> np.uint64(32), _RUN) for odd in _ODD[i : i + 2])
        both = ((one << np.uint64(32)) | two) * _ODD[i]
        new = whole.copy()
        new[1:] &= (both[1:] != both[:-1]) | (place[1 : len(new)] == 0)
        at = np.flatnonzero(new)
        # Where words repeat, a minimum can last for longer than a window; then it is told again.
        lasts = np.diff(np.append(at, len(new)))
        again = np.repeat(at, (lasts - 1) // _RUN)
        if len(again):
            begins = np.flatnonzero(np.append(True, again[1:] != again[:-1]))
            nth = np.arange(len(again)) - np.repeat(begins, np.diff(np.append(begins, len(again)))) + 1
            lasts = np.append(lasts, np.repeat(lasts, (lasts - 1) // _RUN) - nth * _RUN)
            again = again + nth * _RUN
            lasts = lasts[np.append(np.ones(len(at), bool), whole[again])]
            at = np.append(at, again[whole[again]])
        found.append((both[at], text[at], place[at], place[at] + np.minimum(lasts, _RUN) - 1))
    return tuple(np.concatenate(column) for column in zip(*found))


def _overlaps(documents: DataFrame) -> DataFrame:
    """Signatures that are first in their batch; the others have the first one as ``pair``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.struct([("signature", pa.int64()), ("b", pa.int64()), ("b_at", pa.int32())])
        for batch in batches:
            ids = batch.column(0).to_numpy()
            parts = []
            for begin in range(0, batch.num_rows, ROWS):
                keys, text, at, until = signatures(batch.column(1).slice(begin, ROWS))
                parts.append((keys, ids[text + begin], at.astype(np.int32), until.astype(np.int32)))
            if not parts:
                continue
            keys, docs, at, until = (np.concatenate(column) for column in zip(*parts))
            del parts
            order = np.lexsort((at, docs, keys))
            keys, docs, at, until = keys[order], docs[order], at[order], until[order]
            first, hub = _firsts(keys)
            pairs = [keys.view(np.int64), docs[hub], at[hub]]
            pairs = pa.StructArray.from_arrays(
                [pa.array(column, field.type) for column, field in zip(pairs, kind)], fields=list(kind), mask=pa.array(first)
            )
            # Paired ones need no partner, so they spread over all tasks.
            spread = np.where(first, keys, keys + docs.view(np.uint64) * _ODD[0])
            columns = [pa.array(spread.view(np.int64)), pa.array(docs), pa.array(at), pa.array(until), pairs]
            yield pa.RecordBatch.from_arrays(columns, names=["signature", "doc_id", "at", "until", "pair"])

    return documents.mapInArrow(
        run, "signature bigint, doc_id bigint, at int, until int, pair struct<signature:bigint,b:bigint,b_at:int>"
    )


def _firsts(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of some sorted keys are the first of their kind, and the place of each one's first."""
    first = np.append(True, keys[1:] != keys[:-1])[: len(keys)]
    return first, np.flatnonzero(first)[np.cumsum(first) - 1] if len(keys) else np.empty(0, np.int64)


def _matches(overlaps: DataFrame) -> DataFrame:
    """Every overlap whose signature an earlier one has, with the lowest of those."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            pairs = batch.column(4)
            ready = batch.filter(pairs.is_valid())
            signature, b, b_at = ready.column(4).flatten()
            columns = [signature, ready.column(1), b, ready.column(2), ready.column(3), b_at]
            yield pa.RecordBatch.from_arrays(columns, names=names)
            keys, docs, at, until = (column.filter(pairs.is_null()).to_numpy() for column in batch.columns[:4])
            if not len(keys):
                continue
            if last:
                keys, docs, at, until = (np.insert(column, 0, value) for column, value in zip((keys, docs, at, until), last))
            first, hub = _firsts(keys)
            last = keys[-1], docs[hub[-1]], at[hub[-1]], until[hub[-1]]
            columns = [column[~first] for column in (keys, docs, docs[hub], at, until, at[hub])]
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], names=names)

    names = [field.split()[0] for field in _MATCH.split(", ")]
    ordered = overlaps.repartition("signature").sortWithinPartitions("signature", "doc_id", "at")
    return ordered.mapInArrow(run, _MATCH)


def _areas(matches: DataFrame) -> DataFrame:
    """Pairs of documents that share signatures, with one area of words in each."""
    edges = [f(f"{side}_at").alias(f"{side}_{edge}") for side in "ab" for edge, f in (("begin", F.min), ("last", F.max))]
    areas = matches.where("a <> b").groupBy("a", "b").agg(*edges)
    return areas.select("a", "b", "a_begin", "b_begin", *((F.col(f"{side}_last") + _REACH).alias(f"{side}_end") for side in "ab"))


def _unlike_first(matches: DataFrame, found: DataFrame, hubs: bool) -> DataFrame:
    """``(signature, doc_id, at, until)`` of overlaps outside the passages found, where several documents have one signature.

    With ``hubs``, also those that they were paired with: there can be several for a
    signature, and not every overlap has been compared with all of them. Signatures with the
    same overlaps count as one.
    """
    none = F.lit(None).cast("int")
    spans = found.select(F.lit(None).cast("bigint").alias("signature"), "a", none.alias("a_at"), F.col("begin").alias("a_until"), "end")
    rows = matches.select("signature", "a", "a_at", "a_until", none.alias("end")).unionByName(spans.distinct())
    reached = F.max("end").over(Window.partitionBy("a").orderBy("a_until"))
    rows = rows.withColumn("reached", F.coalesce(reached, F.lit(0))).where(F.col("a_at") + WORDS > F.col("reached"))
    members = rows.select("signature", F.col("a").alias("doc_id"), F.col("a_at").alias("at"), F.col("a_until").alias("until"))
    members = stored(members.distinct(), "unlike")
    if hubs:
        until = (F.col("b_at") + _RUN - 1).alias("until")
        firsts = matches.select("signature", F.col("b").alias("doc_id"), F.col("b_at").alias("at"), until).distinct()
        members = members.unionByName(firsts.join(members.select("signature").distinct(), "signature", "left_semi"))
    groups = members.groupBy("signature").agg(
        F.count("*").alias("n"), F.bit_xor(F.xxhash64("doc_id", "at")).alias("members"), F.min("doc_id").alias("low"), F.max("doc_id").alias("high")
    )
    groups = groups.where((F.col("n") > (2 if hubs else 1)) & (F.col("low") < F.col("high")))
    groups = groups.groupBy("n", "members").agg(F.min("signature").alias("signature"))
    return members.join(groups.select("signature"), "signature", "left_semi")


def further_minima(
    words: list[np.ndarray], firsts: list[np.ndarray], lengths: np.ndarray, seed: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(minimum, row, first run, last run)`` of the runs of ``WORDS`` words in some sequences of words.

    Shingles that the sequence in ``firsts`` has too are larger than all others. Of
    each sequence, the first ``lengths`` runs count.
    """
    (one, counts), (two, other_counts) = (
        hash_runs(np.concatenate(x).astype(np.uint64) + np.uint64(1), np.array([len(part) for part in x]), SHINGLE) for x in (words, firsts)
    )
    row = np.repeat(np.arange(len(counts)), counts)
    spread = lambda rows, runs: runs + rows.astype(np.uint64) * _ODD[0]
    common = np.isin(spread(row, one), spread(np.repeat(np.arange(len(counts)), other_counts), two)).astype(np.uint64) << np.uint64(63)
    begins = np.cumsum(counts) - counts
    row = row[: max(len(one) - _RUN + 1, 0)]
    place = np.arange(len(row)) - begins[row]
    last = np.minimum(lengths, counts - _RUN + 1) - 1
    found = [(np.empty(0, np.uint64), *(np.empty(0, np.int64) for _ in range(3)))]
    for odd in _ODDS + np.uint64(2 * seed):
        least = sliding_minima(((one * odd) >> np.uint64(1)) | common, _RUN)
        new = place <= last[row]
        new[1:] &= (least[1:] != least[:-1]) | (place[1:] == 0)
        at = np.flatnonzero(new)
        until = np.minimum(np.append(at[1:], len(row)) - begins[row[at]] - 1, last[row[at]])
        found.append(((least[at] ^ odd) * _ODD[1], row[at], place[at], until))
    return tuple(np.concatenate(column) for column in zip(*found))


def _split(members: DataFrame, codes: DataFrame, seed: int) -> DataFrame:
    """The overlaps of :func:`_unlike_first` under finer signatures, paired like those of :func:`_matches`.

    ``stays`` tells that an overlap is of none of the documents that its whole group was compared with.
    """
    words = F.substring("codes", F.col("at") * 2 + 1, F.lit(_REACH * 2))
    rows = members.join(codes, "doc_id").select("signature", "doc_id", "at", "until", words.alias("codes"))
    rows = stored(rows, "unlike-words")
    firsts = rows.groupBy("signature").agg(F.min(F.struct("doc_id", "at", "codes")).alias("first"))
    rows = rows.join(firsts.select("signature", F.col("first.codes").alias("first")), "signature")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, 16 * ROWS):
                part = batch.slice(begin, 16 * ROWS)
                signature, doc, at, until = (part.column(i).to_numpy() for i in range(4))
                own, first = ([np.frombuffer(x, "<u2") for x in part.column(i).to_pylist()] for i in (4, 5))
                minimum, row, start, end = further_minima(own, first, until - at + 1, seed)
                keys = minimum + signature[row].view(np.uint64) * _ODD[2]
                columns = [keys.view(np.int64), doc[row], (at[row] + start).astype(np.int32), (at[row] + end).astype(np.int32)]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=["signature", "doc_id", "at", "until"])

    finer = rows.select("signature", "doc_id", "at", "until", "codes", "first").mapInArrow(run, "signature bigint, doc_id bigint, at int, until int")
    finer = stored(finer, "finer")
    # All overlaps of one document in a group are one area, so that the document leaves the group as a whole.
    leaders = finer.groupBy("signature", F.col("doc_id").alias("b")).agg(F.min("at").alias("low"), F.max("at").alias("high"))
    leaders = leaders.withColumn("place", F.row_number().over(Window.partitionBy("signature").orderBy("b"))).where(F.col("place") <= LEADERS)
    leaders = stored(leaders.select("signature", "b", F.array_distinct(F.array("low", "high")).alias("b_at")), "leaders")
    last = leaders.groupBy("signature").agg(F.max("b").alias("last"), F.count("*").alias("n")).where("n > 1").select("signature", "last")
    pairs = finer.join(last, "signature").join(leaders, "signature").where("doc_id > b")
    return pairs.select(
        "signature", F.col("doc_id").alias("a"), "b", F.col("at").alias("a_at"), F.col("until").alias("a_until"),
        F.explode("b_at").alias("b_at"), (F.col("doc_id") > F.col("last")).alias("stays"),
    )


def _codes(documents: DataFrame) -> DataFrame:
    """``(doc_id, codes)``: each text's words as 16-bit codes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, ROWS):
                part = batch.slice(begin, ROWS)
                words = hash_words(part.column(1))
                codes, ends = (words.hashes >> np.uint64(48)).astype("<u2"), np.cumsum(words.counts)
                rows = [codes[end - n : end].tobytes() for n, end in zip(words.counts.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(rows, pa.binary())], names=["doc_id", "codes"])

    return documents.mapInArrow(run, "doc_id bigint, codes binary")


def common_passages(a: np.ndarray, b: np.ndarray) -> list[tuple[int, int, int, int, float]]:
    """``(a begin, a end, b begin, b end, similarity)`` of the passages that two word sequences share.

    Both passages have ``WORDS`` or more words.
    """
    one, two = (hash_runs(x.astype(np.uint64) + np.uint64(1), np.array([len(x)]), SHINGLE)[0] for x in (a, b))
    values, where = np.unique(two, return_index=True)
    if not len(values) or len(one) < _RUN:
        return []
    at = np.minimum(np.searchsorted(values, one), len(values) - 1)
    shared = np.append(np.append(0, values[at] == one), 0).astype(np.int8)
    begins, ends = np.flatnonzero(np.diff(shared) == 1), np.flatnonzero(np.diff(shared) == -1)
    # Runs of shared shingles grow together as long as enough of the whole is shared.
    runs = list(zip(begins.tolist(), ends.tolist()))
    parts: list[tuple[int, int, int, int]] = []  # first run, run after the last, shared shingles, begin
    for i, (begin, end) in enumerate(runs):
        parts.append((i, i + 1, end - begin, begin))
        while len(parts) > 1 and parts[-2][2] + parts[-1][2] >= _COMMON * (end - parts[-2][3]):
            _, after, n, _ = parts.pop()
            parts[-1] = (parts[-1][0], after, parts[-1][2] + n, parts[-1][3])

    def compared(begin: int, end: int) -> list[tuple[int, int, int, int, float]]:
        if end - begin < _RUN:
            return []
        own = np.sort(where[at[begin:end][shared[begin + 1 : end + 1] > 0]])
        # The other passage lies around the middle of the places, within the length of this one.
        own = own[np.abs(own - own[len(own) // 2]) <= end - begin]
        mine = np.unique(one[begin:end])
        foreign = np.flatnonzero(~np.isin(two, mine))
        after = np.searchsorted(foreign, own[[0, -1]])
        other_begin = int(foreign[after[0] - 1]) + 1 if after[0] else 0
        other_end = int(foreign[after[1]]) if after[1] < len(foreign) else len(two)
        if other_end - other_begin < _RUN:
            return []
        other = np.unique(two[other_begin:other_end])
        common = len(np.intersect1d(mine, other, assume_unique=True))
        alike = common / (len(mine) + len(other) - common)
        return [(begin, end + SHINGLE - 1, other_begin, other_end + SHINGLE - 1, alike)] if alike >= SIMILARITY else []

    found = []
    for first, after, _, begin in parts:
        whole = compared(begin, runs[after - 1][1])
        found += whole or [passage for run in runs[first:after] for passage in compared(*run)]
    return found


def _compared(areas: DataFrame, codes: DataFrame) -> DataFrame:
    """The passages that the areas of two documents share."""
    for side in "ab":
        begin, end = F.col(f"{side}_begin"), F.col(f"{side}_end")
        areas = areas.join(codes.withColumnRenamed("doc_id", side), side).withColumn(
            "codes", F.substring("codes", begin * 2 + 1, (end - begin) * 2)
        ).withColumnRenamed("codes", f"{side}_codes").drop(f"{side}_end")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for a, b, a_at, b_at, one, two in zip(*(column.to_pylist() for column in batch.columns)):
                for begin, end, other, other_end, alike in common_passages(np.frombuffer(one, "<u2"), np.frombuffer(two, "<u2")):
                    rows.append((a, begin + a_at, end + a_at, b, other + b_at, other_end + b_at, alike))
            kinds = (pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.int32(), pa.float64())
            columns = [pa.array(column, kind) for column, kind in zip(zip(*rows) if rows else [()] * 7, kinds)]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    schema = "a bigint, begin int, end int, b bigint, other_begin int, other_end int, similarity double"
    names = [field.split()[0] for field in schema.split(", ")]
    return areas.select("a", "b", "a_begin", "b_begin", "a_codes", "b_codes").mapInArrow(run, schema)


def repeated_passages(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Passages that an earlier document has too.

    Returns ``(doc_id, begin, end, other_doc_id, other_begin, other_end, similarity)``:
    the words ``[begin, end)`` of a document repeat those of another with a lower
    id. Words are runs of anything but ASCII white space, A-Z counting as a-z. Null,
    empty and short texts have no passages. Documents with the same id count as
    one, and repeats within a document are not looked for. A passage in many
    documents is compared with the lowest ones that share its signatures and, if it
    is unlike those, with the lowest of ever finer groups, but not with all.
    """
    documents = documents.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    documents = documents.where("doc_id is not null")
    codes = stored(_codes(documents), "codes", "none")
    matches = stored(_matches(_overlaps(documents)), "matches")
    found = stored(_compared(_areas(matches), codes), "passages")
    members, seed = stored(_unlike_first(matches, found, hubs=True), "members"), 0
    while not members.isEmpty():
        more = stored(_split(members, codes, seed), "regrouped")
        # A pair that gained overlaps is compared anew, over all of them.
        pairs = stored(more.where("a <> b").select("a", "b").distinct(), "pairs")
        again = stored(_compared(_areas(matches.join(pairs, ["a", "b"], "left_semi").unionByName(more.drop("stays"))), codes), "passages")
        found = stored(found.join(pairs, ["a", "b"], "left_anti").select(again.columns).unionByName(again), "passages")
        members, seed = stored(_unlike_first(more.where("stays"), again, hubs=False), "members"), seed + 1
    return found.withColumnsRenamed({"a": id_col, "b": f"other_{id_col}"})


def without_repeats(documents: DataFrame, cut_col: str = "_cut") -> DataFrame:
    """The documents without the passages that repeat an earlier document's.

    All columns stay, and ``text`` loses the repeated words with the space between them.
    The first document with a passage keeps it. ``cut_col`` tells which texts were cut.
    """
    spans = repeated_passages(documents).groupBy("doc_id").agg(
        F.array_sort(F.collect_set(F.struct("begin", "end"))).alias(cut_col)
    )
    names = documents.columns
    rows = documents.join(spans, "doc_id", "left").select(*names, cut_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, ROWS):
                part = batch.slice(begin, ROWS)
                texts, spans = part.column("text"), part.column(cut_col)
                made = [_without(text, x) if x else None for text, x in zip(texts, spans.to_pylist())]
                columns = {name: part.column(name) for name in names}
                columns["text"] = pc.if_else(spans.is_null(), texts, pa.array(made, texts.type))
                yield pa.RecordBatch.from_pydict(columns | {cut_col: spans.is_valid()})

    return rows.mapInArrow(run, StructType([*documents.schema.fields, StructField(cut_col, BooleanType())]))


def _without(text: pa.Scalar, spans: list[dict]) -> str:
    """A text without some spans of words, given in order."""
    words = hash_words(pa.array([text]))
    data, kept, at = text.as_py().encode(), [], 0
    for span in spans:
        kept.append(data[at : max(int(words.starts[span["begin"]]), at)])
        at = max(int(words.ends[span["end"] - 1]), at)
    return b"".join([*kept, data[at:]]).decode()


def repeated_passages_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Repeated passages in the documents of the tables in ``sf_dir``."""
    return repeated_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"))
