"""Cross-entropy difference: how much better a target model predicts a text than a background model.

Both are bigram models of words. The background model counts every document, the
target model a corpus of the kind that is wanted. They share one vocabulary: every
word of both corpora, however rare. A document's score is its mean target loss minus
its mean background loss: the lower, the more it is like the target.

The start and the end of a text count as one more word, the edge, so that every word
is followed by one. The chance of a word after another is the geometric mean of its
chance after that word and its chance anywhere. A text's loss is therefore a sum over
its words and its bigrams, each with a loss that depends on its own counts only.

Words and bigrams (terms) that are at least one in ``FREQUENT`` of all words are
counted first, and their losses are broadcast. All others are dealt by their hash into
buckets of about ``BUCKET`` terms, as many as the corpus needs. A bucket holds every
occurrence of its terms, so it counts them and adds up their losses for each text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartwarehouse.llm.tables import stored
from chartwarehouse.llm.words import hash_runs, hash_words

FREQUENT = 1 << 20
#: Words in one bucket.
BUCKET = 1 << 20
#: Words counted together. Of a bigram seen less than ``SEEN`` times among them, the early count takes no note.
CHUNK = 1 << 22
SEEN = 4
#: Occurrences that unseen followers of a word share.
SMOOTHING = 8.0
#: Texts taken at once; their numbers fit in 16 bits.
ROWS = 2048
#: Stands for the start and the end of a text.
EDGE = np.uint64(1)
#: Bytes of a term's hash that are stored within its bucket.
STORED = 6


class Sizes(NamedTuple):
    """What both models know of the whole corpora."""

    words: np.ndarray  #: float64 2: words of the target and of the background, edges included
    vocabulary: int  #: distinct words of both


def terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of each text's words (odd) and of the bigrams that end in them (even), and its words with the edge.

    A text without words has no terms.
    """
    words = hash_words(texts)
    sequence = np.insert(words.hashes, np.cumsum(words.counts)[words.counts > 0], EDGE)
    # The text before ends with an edge, as does the last one, which stands before the first.
    pairs, _ = hash_runs(np.append(sequence[-1:], sequence), np.array([len(sequence) + 1]), 2)
    return sequence | np.uint64(1), pairs & ~np.uint64(1), words.counts + (words.counts > 0)


def losses(hashes: np.ndarray, counts: np.ndarray, sizes: Sizes) -> np.ndarray:
    """Share of each term in a text's loss, in nats, in the target and the background model."""
    anywhere = np.log((counts + 1) / (sizes.words[:, None] + sizes.vocabulary))
    before = np.log(counts + SMOOTHING)
    pair = np.log(counts + SMOOTHING / sizes.vocabulary)
    return np.where(hashes & np.uint64(1), before - anywhere, -pair) / 2


def _among(values: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values are in the sorted array ``known``, and where those are."""
    if not len(known):
        return np.zeros(len(values), bool), np.empty(0, np.int64)
    at = np.minimum(np.searchsorted(known, values), len(known) - 1)
    here = known[at] == values
    return here, at[here]


def _counted(target: DataFrame, background: DataFrame, chosen) -> DataFrame:
    """``(term, target, background)``: the counts of the terms that ``chosen(terms, counts)`` picks from each chunk."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counts(parts: list[np.ndarray]) -> pa.RecordBatch:
            found, n = np.unique(np.concatenate([*parts, np.empty(0, np.uint64)]), return_counts=True)
            keep = chosen(found, n)
            return pa.RecordBatch.from_arrays([pa.array(found[keep].view(np.int64)), pa.array(n[keep])], names=["term", "n"])

        parts, size = [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                words, pairs, _ = terms(batch.column(0).slice(at, ROWS))
                parts += [words, pairs]
                size += len(words)
                if size >= CHUNK:
                    yield counts(parts)
                    parts, size = [], 0
        yield counts(parts)

    none, n = F.lit(0).cast("bigint"), F.col("n")
    both = target.mapInArrow(run, "term bigint, n bigint").select("term", n.alias("target"), none.alias("background"))
    both = both.unionAll(background.mapInArrow(run, "term bigint, n bigint").select("term", none, "n"))
    return both.groupBy("term").agg(F.sum("target").alias("target"), F.sum("background").alias("background"))


def frequent_terms(target: DataFrame, background: DataFrame) -> tuple[Sizes, np.ndarray, np.ndarray]:
    """The corpora's sizes, and the sorted hashes of the frequent terms with both their losses."""
    counted = stored(_counted(target, background, lambda found, n: (n >= SEEN) | (found & np.uint64(1) > 0)), "terms")
    *words, vocabulary = counted.where("term & 1 = 1").agg(F.sum("target"), F.sum("background"), F.count("*")).first()
    sizes = Sizes(np.array([n or 0 for n in words], np.float64), vocabulary)
    often = (F.col("target") + F.col("background")) * FREQUENT >= int(sizes.words.sum())
    # At most FREQUENT words and as many bigrams, whose early counts can be too low.
    hashes = np.sort(counted.where(often).select("term").toArrow().column(0).to_numpy().view(np.uint64))
    shared = background.sparkSession.sparkContext.broadcast(hashes)
    exact = _counted(target, background, lambda found, n: _among(found, shared.value)[0]).toArrow()
    hashes = exact.column("term").to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    counts = np.array([exact.column(name).to_numpy()[order] for name in ("target", "background")], np.float64)
    return sizes, hashes[order], losses(hashes[order], counts, sizes)


def _binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The bytes of ``values``, cut into one binary value between every two bounds."""
    width = values.nbytes // max(len(values), 1)
    offsets = pa.py_buffer((bounds * width).astype(np.int32))
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(np.ascontiguousarray(values))])


def _dealt(hashes: np.ndarray, text: np.ndarray, ids: pa.Array, buckets: int) -> list[pa.Array]:
    """One row for each bucket with its terms, the texts that hold them, and those texts' ids."""
    bucket = ((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
    order = np.lexsort((text, bucket))
    bucket, text = bucket[order], text[order]
    new = np.append(True, bucket[1:] != bucket[:-1])[: len(bucket)]
    other = new | np.append(True, text[1:] != text[:-1])[: len(text)]
    bounds = np.append(np.flatnonzero(new), len(bucket))
    used = np.append(0, np.cumsum(other))[bounds]
    number = np.cumsum(other) - 1 - np.repeat(used[:-1], np.diff(bounds))
    return [
        pa.array(bucket[new]),
        _binary(hashes[order].view(np.uint8).reshape(-1, 8)[:, :STORED], bounds),
        _binary(number.astype(np.uint16), bounds),
        pa.ListArray.from_arrays(pa.array(used, pa.int32()), ids.take(pa.array(text[other]))),
    ]


def score(
    documents: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text", target_col: str = "text"
) -> DataFrame:
    """``(id, n_words, target_loss, background_loss, difference)`` of every document.

    The losses are means over the words and the end of the text. A text without words
    (null and empty ones too) has null losses. Rows with the same id are scored as one.
    """
    texts, wanted = documents.select(F.col(text_col)), target.select(F.col(target_col))
    sizes, hashes, values = frequent_terms(wanted, texts)
    buckets = int(sizes.words.sum()) // BUCKET + 1
    shared = documents.sparkSession.sparkContext.broadcast((hashes, values))
    # Every term of a document is at least once in the background. Buckets add what differs from that.
    once = losses(np.array([0, 1], np.uint64), np.array([[0.0], [1.0]]), sizes)

    def deal(is_target: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            frequent, values = shared.value
            names = ["bucket", "terms", "texts", "ids", "is_target", "known"]
            for batch in batches:
                for at in range(0, batch.num_rows, ROWS):
                    part = batch.slice(at, ROWS)
                    words, pairs, counts = terms(part.column(1))
                    found, text = np.append(words, pairs), np.tile(np.repeat(np.arange(len(counts)), counts), 2)
                    here, where = _among(found, frequent)
                    rows = _dealt(found[~here], text[~here], part.column(0), buckets)
                    n = len(rows[0])
                    rows += [pa.array(np.full(n, is_target)), pa.nulls(n, pa.binary())]
                    yield pa.RecordBatch.from_arrays(rows, names=names)
                    if is_target:
                        continue
                    rest = np.bincount(text[~here] * 2 + (found[~here] & np.uint64(1)).astype(np.int64), minlength=2 * len(counts))
                    sums = [np.bincount(text[here], x[where], len(counts)) + rest.reshape(-1, 2) @ y for x, y in zip(values, once)]
                    known = np.stack([counts - (counts > 0), counts, *sums], 1)
                    all_ids = pa.ListArray.from_arrays(pa.array([0, len(counts)], pa.int32()), part.column(0))
                    one = [[int(found[0] % np.uint64(buckets)) if len(found) else 0], [b""], [b""], all_ids, [False], [known.tobytes()]]
                    yield pa.RecordBatch.from_arrays([x if isinstance(x, pa.Array) else pa.array(x) for x in one], names=names)

        return run

    def answer(group: pa.Table) -> pa.Table:
        stored_bytes = np.frombuffer(b"".join(group.column("terms").to_pylist()), np.uint8).reshape(-1, STORED)
        found = np.zeros((len(stored_bytes), 8), np.uint8)
        found[:, :STORED] = stored_bytes
        distinct, at = np.unique(found.view(np.uint64).ravel(), return_inverse=True)
        texts = [np.frombuffer(x, np.uint16) for x in group.column("texts").to_pylist()]
        ends = np.cumsum([len(x) for x in texts])
        of_target = np.repeat(group.column("is_target").to_numpy(), [len(x) for x in texts])
        counts = np.array([np.bincount(at[own], minlength=len(distinct)) for own in (of_target, ~of_target)], np.float64)
        change = losses(distinct, counts, sizes) - once[:, (distinct & np.uint64(1)).astype(np.int64)]
        ids, sums = [], [np.empty((0, 4))]
        for row, (text, end) in enumerate(zip(texts, ends)):
            if group.column("is_target")[row].as_py():
                continue
            own, known = group.column("ids")[row].values, group.column("known")[row].as_py()
            if known is None:
                terms_at = at[end - len(text) : end]
                both = np.stack([np.bincount(text, x[terms_at], len(own)) for x in change], 1)
                differs = both.any(axis=1)
                own, both = own.filter(pa.array(differs)), both[differs]
                ids.append(own)
                sums.append(np.hstack([np.zeros((len(own), 2)), both]))
            else:
                ids.append(own)
                sums.append(np.frombuffer(known, np.float64).reshape(-1, 4))
        columns = np.concatenate(sums).T
        own_ids = pa.chunked_array(ids, group.schema.field("ids").type.value_type)
        return pa.table([own_ids, *map(pa.array, columns)], names=["id", "n_words", "steps", "target", "background"])

    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    schema = f"bucket bigint, terms binary, texts binary, ids array<{kind}>, is_target boolean, known binary"
    nameless = wanted.select(F.lit(None).cast(kind).alias("id"), F.col(target_col).alias("text"))
    dealt = rows.mapInArrow(deal(False), schema).unionAll(nameless.mapInArrow(deal(True), schema))
    parts = dealt.groupBy("bucket").applyInArrow(
        answer, f"id {kind}, n_words double, steps double, target double, background double"
    )
    sums = parts.groupBy("id").agg(*(F.sum(name).alias(name) for name in ("n_words", "steps", "target", "background")))
    mean = lambda name: F.try_divide(F.col(name), F.col("steps"))
    return sums.select(
        F.col("id").alias(id_col),
        F.col("n_words").cast("bigint").alias("n_words"),
        mean("target").alias("target_loss"),
        mean("background").alias("background_loss"),
        (mean("target") - mean("background")).alias("difference"),
    )


def scored_documents_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document of the tables in ``sf_dir``; the target is what assistants say in the conversations."""
    answers = spark.read.parquet(f"{sf_dir}/conversations.parquet").where("role = 'assistant'")
    return score(spark.read.parquet(f"{sf_dir}/documents.parquet"), answers)
