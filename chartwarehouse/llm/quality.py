"""Document quality by nearest-neighbour voting in a latent semantic space.

Each text becomes a vector: counts of its hashed byte trigrams and of words
that repeat the word before them, damped, weighted by rarity and projected on
the leading singular directions of the labelled texts. The labelled vectors are few by construction (see
:func:`fit`), so they are broadcast; every document's cosine to all of them is
computed exactly, one block of documents at a time, and its nearest labelled
neighbours vote with weights that grow with their similarity.

Only the text is read for a score. Texts of fewer than three bytes (null and
empty ones too) have no trigram; their score is the share of good texts among
the labelled ones used.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartwarehouse.llm.words import BLOCK, hash_words, text_bytes

BUCKETS = 2048
#: One column for each bucket of trigrams, and one for words that repeat the word before.
FEATURES = BUCKETS + 1
#: Labelled texts used of each class at most; the labelled vectors stay below 2 MB.
SAMPLE_PER_CLASS = 2000
DIMENSIONS = 64
NEIGHBOURS = 31
#: Documents scored at once.
ROWS = 1024
#: Documents with a lower score are rejected.
ACCEPTED = 0.3
#: Each vote weighs ``exp(SHARPNESS * cosine)``.
SHARPNESS = 20.0


class Model(NamedTuple):
    """What scoring needs; the size depends on the module's constants alone."""

    projection: np.ndarray  #: float32 features x dimensions, rarity weights included
    neighbours: np.ndarray  #: float32 labelled texts x dimensions, unit rows
    labels: np.ndarray  #: float32 0 or 1 for each labelled text
    prior: float  #: score of a text without features


def features(column: pa.Array) -> np.ndarray:
    """float32 feature counts, one row of ``FEATURES`` for each text."""
    data, bounds = text_bytes(column)
    out = np.zeros((len(column), FEATURES), dtype=np.float32)
    for at in range(0, len(data) - 2, BLOCK):
        end = min(at + BLOCK, len(data) - 2)
        codes = data[at : end + 2].astype(np.uint32)
        codes = (codes[:-2] << np.uint32(16)) | (codes[1:-1] << np.uint32(8)) | codes[2:]
        codes = (codes * np.uint32(2654435761)) >> np.uint32(32 - 11)
        first, last = np.searchsorted(bounds, at, "right") - 1, np.searchsorted(bounds, end)
        # Trigrams that run over the end of a text belong to none.
        edges = np.clip(np.stack([bounds[first:last], bounds[first + 1 : last + 1] - 2], 1), at, end)
        for row, (begin, stop) in enumerate(edges - at, first):
            if stop > begin:
                out[row, :BUCKETS] += np.bincount(codes[begin:stop], minlength=BUCKETS)
    words = hash_words(column)
    text = np.repeat(np.arange(len(column)), words.counts)
    again = (words.hashes[1:] == words.hashes[:-1]) & (text[1:] == text[:-1])
    repeats = np.bincount(text[1:][again], minlength=len(column)) / np.maximum(words.counts, 1)
    out[:, BUCKETS] = repeats * out.sum(1)  # on the scale of the trigrams
    return out


def _damped(counts: np.ndarray) -> np.ndarray:
    """Relative frequencies under a square root, so that long and short texts compare."""
    return np.sqrt(counts / np.maximum(counts.sum(1, keepdims=True), 1))


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def build(counts: np.ndarray, labels: np.ndarray) -> Model:
    """Singular directions and unit vectors of the labelled texts' feature counts."""
    if not len(counts):
        return Model(np.zeros((FEATURES, 1), np.float32), np.zeros((0, 1), np.float32), np.zeros(0, np.float32), 0.5)
    damped = _damped(counts)
    rarity = 1 + np.log((1 + len(counts)) / (1 + (counts > 0).sum(0)))
    weighted = damped * rarity
    values, directions = np.linalg.eigh(weighted.T @ weighted)
    projection = (rarity[:, None] * directions[:, ::-1][:, :DIMENSIONS]).astype(np.float32)
    return Model(projection, _unit(damped @ projection).astype(np.float32), labels.astype(np.float32), float(labels.mean()))


def vote(model: Model, counts: np.ndarray) -> np.ndarray:
    """Score of each row: the similarity-weighted share of good labels among its neighbours."""
    scores = np.full(len(counts), model.prior)
    known = counts.any(axis=1)
    if not known.any() or not len(model.labels):
        return scores
    cosines = _unit(_damped(counts[known]) @ model.projection) @ model.neighbours.T
    k = min(NEIGHBOURS, cosines.shape[1])
    nearest = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
    near = np.take_along_axis(cosines, nearest, 1)
    weights = np.exp(SHARPNESS * (near - near.max(1, keepdims=True)))
    scores[known] = (weights * model.labels[nearest]).sum(1) / weights.sum(1)
    return np.clip(scores, 0, 1)


def fit(
    documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality"
) -> Model:
    """Fit on at most ``SAMPLE_PER_CLASS`` labelled documents of each class, chosen by a hash of their id.

    The bound holds for any input size: neighbour voting needs examples of each
    kind, not every labelled row. Rows with a null label are left out. One task fits the model, so
    that only the model itself, some 2 MB, reaches the driver.
    """
    rows = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    classes = [rows.where(F.col("label") == label).dropDuplicates(["id"]) for label in (0, 1)]
    chosen = [one.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_PER_CLASS) for one in classes]
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    texts = texts.join(chosen[0].unionByName(chosen[1]), "id").select("id", "label", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                found = pa.array([row.tobytes() for row in features(part.column(2))], pa.binary())
                yield pa.RecordBatch.from_arrays([*part.columns[:2], found], names=["id", "label", "features"])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if found := list(batches):
            rows = pa.Table.from_batches(found).sort_by("id")
            counts = np.frombuffer(b"".join(rows.column("features").to_pylist()), np.float32).reshape(-1, FEATURES)
            model = build(counts, rows.column("label").to_numpy().astype(np.float32))
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(tuple(model))], pa.binary())], names=["model"])

    kind = texts.schema["id"].dataType.simpleString()
    counted = texts.mapInArrow(run, f"id {kind}, label int, features binary")
    fitted = counted.repartition(1).mapInArrow(learn, "model binary").first()
    return Model(*pickle.loads(fitted.model)) if fitted else build(np.zeros((0, FEATURES), np.float32), np.zeros(0, np.float32))


def score(documents: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, score)`` of every document; no shuffle."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1)
            found = [vote(shared.value, features(texts.slice(at, ROWS))) for at in range(0, len(texts), ROWS)]
            scores = np.concatenate(found) if found else np.empty(0)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], names=[id_col, "score"])

    rows = documents.select(F.col(id_col), F.col(text_col))
    return rows.mapInArrow(run, f"`{id_col}` {rows.schema[0].dataType.simpleString()}, score double")


def accepted(documents: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """The documents, with all their columns, whose score is at least ``ACCEPTED``; no shuffle."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    at_text = documents.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                yield part.filter(pa.array(vote(shared.value, features(part.column(at_text))) >= ACCEPTED))

    return documents.mapInArrow(run, documents.schema)


def scored_documents_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document of the tables in ``sf_dir``; a fifth of the ids is held out of the fit."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return scored_documents(documents, labels)


def held_out(doc_id: Column) -> Column:
    """Ids kept for measuring: those whose CRC-32 as text is divisible by 5."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def scored_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``(doc_id, held_out, score, predicted)``; predicted is 1 from ``ACCEPTED`` on."""
    learned = labels.where(~held_out(F.col("doc_id"))).select("doc_id", "quality")
    model = fit(documents, learned)
    return score(documents, model).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= ACCEPTED).cast("int").alias("predicted"),
    )
