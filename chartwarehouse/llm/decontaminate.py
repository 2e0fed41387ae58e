"""Find benchmark passages in documents by winnowed word fingerprints.

A window is ``WINDOW`` consecutive words of a benchmark item; an item with
fewer words is one window of its own length. In every window the smallest
hash of its ``GRAM``-word runs is the fingerprint, so a document that holds a
window holds its fingerprint at the same place: no shared passage of
``WINDOW`` words or more is missed. Fingerprints that both sides have are
extended to the whole window and compared, which leaves exact matches only.

The benchmark is read in blocks of at most ``BLOCK_WORDS`` words. Each block is
broadcast and one pass over the documents looks for it and adds what it finds to
their rows. Between passes the rows are stored, so that a task holds one block only.
Documents are never shuffled or grouped, and each row keeps its own result. Usual
benchmarks fit in one block.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartwarehouse.llm.tables import stored
from chartwarehouse.llm.words import ALPHANUMERIC_WORDS, hash_runs, hash_words

WINDOW = 10
GRAM = 5
#: Benchmark words in one broadcast; about 100 MB with their index.
BLOCK_WORDS = 2_000_000
#: Documents matched at once.
ROWS = 512


class Windows(NamedTuple):
    """The distinct windows of one length, and the items that hold each."""

    length: int
    fingerprints: np.ndarray  #: sorted smallest run hashes; empty for short windows
    hashes: np.ndarray  #: sorted hashes of the whole windows
    begins: np.ndarray  #: where the items of each window begin in ``items``
    items: np.ndarray  #: positions in the list of item ids


def _smallest_run(runs: np.ndarray, width: int) -> np.ndarray:
    """The smallest value of each ``width`` consecutive ones."""
    return np.lib.stride_tricks.sliding_window_view(runs, width).min(axis=1) if len(runs) >= width else runs[:0]


def _windows(words: np.ndarray, counts: np.ndarray, length: int, chosen: np.ndarray) -> Windows:
    hashes, runs = hash_runs(words, counts, length)
    item = np.repeat(np.arange(len(counts)), runs)
    keep = chosen[item]
    if length == WINDOW:
        fingerprints = np.unique(_fingerprints(words, counts)[keep])
    else:
        fingerprints = np.empty(0, np.uint64)
    pairs = np.unique(np.rec.fromarrays([hashes[keep], item[keep]], names="hash,item"))
    distinct, begins = np.unique(pairs["hash"], return_index=True)
    return Windows(length, fingerprints, distinct, np.append(begins, len(pairs)), pairs["item"])


def _fingerprints(words: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The fingerprint of each window of ``WINDOW`` words, text by text."""
    runs, n = hash_runs(words, counts, GRAM)
    width = WINDOW - GRAM + 1
    smallest = _smallest_run(runs, width)
    begins = np.cumsum(n) - n
    left = np.repeat(n, n) - (np.arange(len(runs)) - np.repeat(begins, n))
    return smallest[left[: len(smallest)] >= width]


def index(texts: pa.Array) -> list[Windows]:
    """The windows of a block of benchmark texts, one entry for each length."""
    words = hash_words(texts, ALPHANUMERIC_WORDS)
    lengths = np.minimum(words.counts, WINDOW)
    return [_windows(words.hashes, words.counts, int(n), lengths == n) for n in np.unique(lengths[lengths > 0])]


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Position of each value in the sorted array ``known``; -1 if it is absent."""
    if not len(known):
        return np.full(len(values), -1)
    at = np.minimum(np.searchsorted(known, values), len(known) - 1)
    return np.where(known[at] == values, at, -1)


def merged(spans: list[list[int]]) -> list[list[int]]:
    """The spans in order, those that touch or overlap made one."""
    out: list[list[int]] = []
    for begin, end in sorted(spans):
        if out and begin <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([begin, end])
    return out


def match(texts: pa.Array, blocks: list[Windows]) -> tuple[np.ndarray, list[list[list[int]]], list[list[int]]]:
    """Word counts, hit word spans ``[begin, end)`` and items found, for each text."""
    words = hash_words(texts, ALPHANUMERIC_WORDS)
    spans: list[list[list[int]]] = [[] for _ in range(len(texts))]
    items: list[list[int]] = [[] for _ in range(len(texts))]
    text, begin, end, found = [], [], [], []
    for windows in blocks:
        runs = np.maximum(words.counts - windows.length + 1, 0)
        hashes, _ = hash_runs(words.hashes, words.counts, windows.length)
        if windows.length == WINDOW:
            candidates = np.flatnonzero(_among(_fingerprints(words.hashes, words.counts), windows.fingerprints) >= 0)
        else:
            candidates = np.arange(len(hashes))
        window = _among(hashes[candidates], windows.hashes)
        at, window = candidates[window >= 0], window[window >= 0]
        row = np.searchsorted(np.cumsum(runs), at, "right")
        first = at - (np.cumsum(runs) - runs)[row]
        text.append(row)
        begin.append(first)
        end.append(first + windows.length)
        for r, w in np.unique(np.stack([row, window], 1), axis=0):
            items[r].extend(windows.items[windows.begins[w] : windows.begins[w + 1]].tolist())
    if blocks:
        text, begin, end = np.concatenate(text), np.concatenate(begin), np.concatenate(end)
        for r, *span in zip(text.tolist(), begin.tolist(), end.tolist()):
            spans[r].append(span)
    return words.counts, [merged(x) for x in spans], [sorted(set(x)) for x in items]


def _item_blocks(benchmark: DataFrame, id_col: str, text_col: str) -> Iterator[tuple[list, list[str]]]:
    """Item ids and texts, in blocks of at most ``BLOCK_WORDS`` words; a longer item is a block."""
    ids, texts, size = [], [], 0
    rows = benchmark.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")))
    for item_id, text in rows.toLocalIterator():
        words = len(text) // 2 + 1  # at most
        if ids and size + words > 2 * BLOCK_WORDS:
            yield ids, texts
            ids, texts, size = [], [], 0
        ids.append(item_id)
        texts.append(text)
        size += words
    yield ids, texts


def find_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """``(id, n_words, spans, items)`` of every document.

    ``spans`` are the word ranges ``[begin, end)`` that benchmark windows cover,
    merged and in order; ``items`` are the distinct ids of the items found, as
    strings in string order. Words are runs of ASCII letters and digits and of
    non-ASCII characters, A-Z counting as a-z. A null or empty text has no words
    and no hits, an item without words is never found, and an item with a null
    id marks its words but is not listed. Repeated items count once.
    """
    id_type = documents.schema[id_col].dataType.simpleString()
    text_type = documents.schema[text_col].dataType.simpleString()
    schema = f"id {id_type}, text {text_type}, n_words bigint, spans array<array<bigint>>, items array<string>"
    found = None
    for ids, texts in _item_blocks(benchmark, item_col, item_text_col):
        shared = documents.sparkSession.sparkContext.broadcast((ids, index(pa.array(texts, pa.string()))))

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            names, blocks = shared.value
            for batch in batches:
                for at in range(0, batch.num_rows, ROWS):
                    part = batch.slice(at, ROWS)
                    n, spans, items = match(part.column(1), blocks)
                    named = [{str(names[i]) for i in x if names[i] is not None} for x in items]
                    if part.num_columns > 2:
                        spans = [merged(x + y) if x and y else x or y for x, y in zip(part.column(3).to_pylist(), spans)]
                        named = [x.union(y) for x, y in zip(named, part.column(4).to_pylist())]
                    columns = [
                        part.column(0),
                        part.column(1),
                        pa.array(n, pa.int64()),
                        pa.array(spans, pa.list_(pa.list_(pa.int64()))),
                        pa.array([sorted(x) for x in named], pa.list_(pa.string())),
                    ]
                    yield pa.RecordBatch.from_arrays(columns, names=["id", "text", "n_words", "spans", "items"])

        rows = stored(found, "benchmark_hits") if found else documents.select(F.col(id_col), F.col(text_col))
        found = rows.mapInArrow(run, schema)
    return found.select(F.col("id").alias(id_col), "n_words", "spans", "items")


def clean(
    documents: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """The documents, with all their columns, that hold no window of the benchmark; no shuffle."""
    at_text = documents.columns.index(text_col)
    for block, (_, texts) in enumerate(_item_blocks(benchmark, item_col, item_text_col)):
        documents = stored(documents, "clean_documents") if block else documents
        shared = documents.sparkSession.sparkContext.broadcast(index(pa.array(texts, pa.string())))

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(0, batch.num_rows, ROWS):
                    part = batch.slice(at, ROWS)
                    _, spans, _ = match(part.column(at_text), shared.value)
                    yield part.filter(pa.array([not x for x in spans], pa.bool_()))

        documents = documents.mapInArrow(run, documents.schema)
    return documents


def benchmark_hits(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: its words, the words inside benchmark windows, and the items found."""
    hits = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, x: n + x[1] - x[0])
    return find_passages(documents, benchmark).select(
        "doc_id",
        "n_words",
        hits.alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (hits > 0).alias("contaminated"),
    )


def benchmark_hits_job(spark, sf_dir: str) -> DataFrame:
    """Benchmark passages in every document of the tables in ``sf_dir``."""
    return benchmark_hits(
        spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    )
