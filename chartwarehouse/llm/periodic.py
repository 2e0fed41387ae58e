"""Loops in texts: stretches of words that repeat with a period, found by string synchronising sets.

A run is a stretch of words in which words ``period`` apart are equal, that
holds the period at least three times and that no neighbouring word extends.

1. Runs of periods up to ``SHORT`` are read off by comparing the words with
   themselves, moved by each such period.
2. For longer ones, scales double. At scale ``t``, a position is selected if it or the
   one ``t`` on has the smallest hash of ``t`` words among the ``t + 1`` from it. Equal surroundings
   select equal positions, and there is one in every ``t`` words, except where words repeat
   with a period of at most ``t / 3``. Those regions are runs of smaller scales, known already.
3. A run whose period is between ``4 t`` and ``8 t`` holds a selected position whose next
   ``period`` words or more come again one period later, and not before. So the distance to
   the next selected position with the same context proposes every period.
4. Each proposal is extended both ways over the words themselves, so what is returned is exact.

Words that occur in no repeated stretch of a text leave after the first scales, so
ordinary prose costs a few passes over its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartwarehouse.llm.passages import sliding_minima

#: Least words of a run.
WORDS = 24
#: Least times that a run holds its period.
TIMES = 3
#: Periods that are found by comparing words directly.
SHORT = 8
#: Words of several texts that are searched at once.
CHUNK = 1 << 16

_PRIME = np.uint64(0x9E3779B97F4A7C15)
_NEVER = np.uint64(0xFFFFFFFFFFFFFFFF)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def _stretches(flags: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Begins and ends of the stretches of at least ``least`` true flags."""
    at = np.flatnonzero(flags)
    if not len(at):
        return at, at
    last = np.append(at[1:] != at[:-1] + 1, True)
    ends = at[last] + 1
    begins = at[np.append(True, last[:-1])]
    long = ends - begins >= least
    return begins[long], ends[long]


def _extended(codes: np.ndarray, at: int, period: int) -> tuple[int, int]:
    """The stretch around ``at`` in which words ``period`` apart are equal."""
    end, step = at, 64
    while end + period < len(codes):
        unequal = codes[end : end + step][: len(codes) - period - end] != codes[end + period : end + period + step]
        if unequal.any():
            end += int(unequal.argmax())
            break
        end, step = end + len(unequal), 2 * step
    begin, step = at, 64
    while begin > 0:
        low = max(begin - step, 0)
        unequal = codes[low:begin] != codes[low + period : begin + period]
        if unequal.any():
            begin -= int(unequal[::-1].argmax())
            break
        begin, step = low, 2 * step
    return begin, end + period


def _repeated(hashes: np.ndarray) -> np.ndarray:
    """False for hashes that occur once; some of those may be true."""
    slots = 1 << (2 * len(hashes)).bit_length()
    slot = (hashes & np.uint64(slots - 1)).astype(np.int64)
    return np.bincount(slot, minlength=slots)[slot] > 1


def _selected(hashes: np.ndarray, place: np.ndarray, scale: int, runs: dict[tuple[int, int], int]) -> np.ndarray:
    """The synchronising positions of a scale; ``hashes`` are those of the next ``scale`` words."""
    order = hashes.copy()
    regions = [(b, e - scale) for (b, e), period in runs.items() if TIMES * period <= scale <= e - b]
    if regions:
        begins, lasts = np.array(regions).T
        inside = np.zeros(len(place) + 1, np.int64)
        np.add.at(inside, np.searchsorted(place, begins), 1)
        np.add.at(inside, np.searchsorted(place, lasts, "right"), -1)
        order[np.cumsum(inside[:-1]) > 0] = _NEVER
    least = sliding_minima(order, scale + 1)
    return np.flatnonzero((least != _NEVER) & ((order[: len(least)] == least) | (order[scale:] == least)))


def _proposed(hashes: np.ndarray, place: np.ndarray, at: np.ndarray, scale: int) -> list[tuple[int, int]]:
    """``(period, place)`` of selected positions whose context comes again one period later."""
    found = []
    context = np.zeros(len(at), np.uint64)
    for blocks in range(1, 9):
        keep = at + (blocks - 1) * scale < len(hashes)
        at, context = at[keep], context[keep]
        context = _mixed(context * _PRIME + hashes[at + (blocks - 1) * scale])
        if blocks <= 4 or len(at) < 2:
            continue
        order = np.argsort(context, kind="stable")
        same = np.flatnonzero(context[order[1:]] == context[order[:-1]])
        one, two = place[at[order[same]]], place[at[order[same + 1]]]
        fit = (two - one > (blocks - 1) * scale) & (two - one <= blocks * scale)
        found += zip((two - one)[fit].tolist(), one[fit].tolist())
    return sorted(found)


def find_runs(codes: np.ndarray) -> list[tuple[int, int, int]]:
    """``(begin, end, period)`` of every run in a sequence of numbers, by begin and then period.

    A run holds its smallest period at least ``TIMES`` times; it can be shorter than ``WORDS``.
    """
    runs: dict[tuple[int, int], int] = {}
    for period in range(1, min(SHORT, len(codes) // TIMES) + 1):
        begins, ends = _stretches(codes[period:] == codes[:-period], (TIMES - 1) * period)
        for begin, end in zip(begins.tolist(), (ends + period).tolist()):
            # The stretch of a multiple of a period has the same ends.
            runs.setdefault((begin, end), period)

    hashes, place, scale = _mixed((codes.astype(np.uint64) + np.uint64(1)) * _PRIME), np.arange(len(codes)), 1
    while len(hashes) > scale:
        hashes = _mixed(hashes[:-scale] * _PRIME + hashes[scale:])
        place, scale = place[: len(hashes)], 2 * scale
        # So many positions at least of a run of this scale's periods have words that come again.
        least = TIMES * (4 * scale + 1) - scale + 1
        begins, ends = _stretches(_repeated(hashes), least)
        if not len(begins):
            break
        kept = np.concatenate([np.arange(b, e) for b, e in zip(begins.tolist(), ends.tolist())])
        hashes, place = hashes[kept], place[kept]
        last = (0, 0, 0)
        for period, at in _proposed(hashes, place, _selected(hashes, place, scale, runs), scale):
            if last[0] == period and last[1] <= at < last[2]:
                continue
            begin, end = _extended(codes, at, period)
            last = (period, begin, end - period)
            if end - begin >= TIMES * period:
                runs.setdefault((begin, end), period)
    return sorted((begin, end, period) for (begin, end), period in runs.items())


def _searched(texts: list[bytes]) -> Iterator[tuple[list[tuple[int, int, int]], bytes]]:
    """The runs of each text, and its words without the repeats, joined by spaces."""
    words, numbers, first = [text.split() for text in texts], [], 0
    for own in words:
        # Each text numbers its words anew, so no run spans two texts.
        number: dict[bytes, int] = {}
        numbers.append(np.array([number.setdefault(word, len(number)) for word in own], np.int64) + first)
        first += len(number)
    bounds = np.cumsum([0, *map(len, numbers)]).tolist()
    runs, i = [run for run in find_runs(np.concatenate(numbers)) if run[1] - run[0] >= WORDS], 0
    for own, begin, end in zip(words, bounds, bounds[1:]):
        mine = []
        while i < len(runs) and runs[i][0] < end:
            mine.append((runs[i][0] - begin, runs[i][1] - runs[i][0], runs[i][2]))
            i += 1
        if mine:
            keep = np.ones(len(own), bool)
            for at, length, period in mine:
                keep[at + period : at + length] = False
            own = compress(own, keep.tolist())
        yield mine, b" ".join(own)


def looped_texts(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, runs, collapsed)`` of every row: its runs, and its text with each run cut to one period.

    ``runs`` holds ``(start, length, period)``, counted in words, by start and then
    period. Words are runs of anything but ASCII white space, compared byte by byte;
    ``collapsed`` joins those left by single spaces. Null, empty and short texts have no
    runs, and a null text collapses to an empty one. Each row is judged by itself, so
    repeated and null ids don't matter.
    """
    rows = documents.select(F.col(id_col), F.col(text_col).cast("string"))
    run_type = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            begin, ids, texts = 0, batch.column(0), batch.column(1).cast(pa.large_binary())
            while begin < batch.num_rows:
                part, size = [], 0
                while begin + len(part) < batch.num_rows and size < 8 * CHUNK:
                    part.append(texts[begin + len(part)].as_py() or b"")
                    size += len(part[-1])
                found, collapsed = zip(*_searched(part))
                found = [[dict(zip(("start", "length", "period"), x)) for x in own] for own in found]
                columns = [ids.slice(begin, len(part)), pa.array(found, pa.list_(run_type)), pa.array(collapsed).cast(pa.string())]
                yield pa.RecordBatch.from_arrays(columns, names=names)
                begin += len(part)

    names = [id_col, "runs", "collapsed"]
    kind = rows.schema[0].dataType.simpleString()
    schema = f"`{id_col}` {kind}, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string"
    return rows.mapInArrow(run, schema)


def loop_digests(documents: DataFrame) -> DataFrame:
    """Per document, the number of runs, the one that repeats most often, and digests of all runs and of the collapsed text.

    The run with the greatest length for its period is told; of equal ones, the first, then that of the
    smallest period. Its columns are null if there is none.
    """
    line = lambda x: F.concat(F.concat_ws(",", x["start"], x["length"], x["period"]), F.lit("\n"))
    more = lambda a, b: b["length"] * a["period"] > a["length"] * b["period"]
    most = F.reduce("runs", F.get("runs", F.lit(0)), lambda a, b: F.when(more(a, b), b).otherwise(a))
    return looped_texts(documents).withColumn("most", most).select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        "most.start",
        "most.length",
        "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
