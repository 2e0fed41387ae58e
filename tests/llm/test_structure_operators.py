"""Loops, SimHash groups and the prefix trie against plain Python on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict
from fractions import Fraction

import numpy as np
import pytest
import xxhash

from chartwarehouse.llm import periodic, prefix_trie, simhash

SCHEMA = "doc_id bigint, text string, runs int, print string"


def every_run(words: list) -> list[tuple[int, int, int]]:
    """Runs found by comparing the words with themselves at every distance."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 3 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - at >= 2 * period:
                found.setdefault((at, end + period), period)
            at = end + 1
    return sorted((begin, end, period) for (begin, end), period in found.items())


def looped(draw: random.Random, letters: int) -> list[int]:
    words = [draw.randrange(letters) for _ in range(draw.choice([0, 1, 40, 200]))]
    for _ in range(draw.randrange(4)):
        period = draw.choice([1, 2, 7, 8, 9, 15, 16, 17, 33, 40])
        block = [draw.randrange(letters) for _ in range(period)]
        if draw.random() < 0.5:  # loops inside of loops
            block = (block[: period // 3 + 1] * 3)[: period - 1] + [letters]
        at = draw.randint(0, len(words))
        words[at:at] = (block * 6)[: draw.randint(3 * period - 2, 6 * period)]
    return words


@pytest.mark.parametrize("letters", [1, 2, 5, 1000])
def test_runs_equal_brute_force(letters):
    draw = random.Random(letters)
    for _ in range(150):
        words = looped(draw, letters)
        assert periodic.find_runs(np.array(words, np.int64)) == every_run(words)


def test_runs_of_strings_full_of_squares():
    fibonacci, after = [0], [0, 1]
    while len(after) < 700:
        fibonacci, after = after, after + fibonacci
    parity = [bin(i).count("1") % 2 for i in range(256)] * 4
    for words in (after, parity):
        assert periodic.find_runs(np.array(words, np.int64)) == every_run(words)


def test_loop_digests(spark):
    draw = random.Random(1)
    texts = [None, "", " \n", "one", "a " * 23, "A " * 24, "a A " * 12, "  x\x85 " * 30, "y\tz\r\n" * 5000]
    texts += [" ".join(f"w{x}" for x in looped(draw, 6)) for _ in range(40)]
    rows = [(i, text, 0, "") for i, text in enumerate(texts)] + [(7, texts[7], 0, ""), (None, texts[5], 0, "")]
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    want = []
    for doc_id, text, *_ in rows:
        words = re.findall("[^\x20\x09-\x0d]+", text or "")
        runs = [(b, e - b, p) for b, e, p in every_run(words) if e - b >= 24] if len(words) < 5000 else [(0, 10000, 2)]
        gone = {i for begin, length, period in runs for i in range(begin + period, begin + length)}
        best = max(runs, key=lambda x: (Fraction(x[1], x[2]), -x[0], -x[2]), default=(None,) * 3)
        lines = digest("".join(f"{b},{n},{p}\n" for b, n, p in runs))
        kept = digest(" ".join(word for i, word in enumerate(words) if i not in gone))
        want.append((doc_id, len(runs), *best, 1000 * best[1] // best[2] if runs else None, lines, kept))
    got = periodic.loop_digests(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)
    assert periodic.loop_digests(spark.createDataFrame([], SCHEMA)).collect() == []


def majority(text: str | None) -> int:
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda x: x[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(x.encode(), 42) for x in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(x >> bit & 1 for x in hashes) > len(hashes))


def groups(prints: list[int]) -> list[int]:
    """For each number, the place of the first one that a chain of links reaches."""
    values, first = np.array(prints, np.uint64), [-1] * len(prints)
    for i in range(len(prints)):
        queue = [i] if first[i] < 0 else []
        while queue:
            at = queue.pop()
            if first[at] < 0:
                first[at] = i
                queue += np.flatnonzero(np.bitwise_count(values ^ values[at]) <= simhash.RADIUS).tolist()
    return first


def test_similar_fingerprints_are_grouped(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 64)
    draw = random.Random(2)
    prose = [" ".join(draw.choices(["Ä", "be", "Cat", "do", "eel", "fog", "gut"], k=n)) for n in (1, 3, 4, 5, 90, 400, 3000)]
    texts = [None, "", "\n", *prose, *prose, *(text.upper() for text in prose)]
    texts += [prose[5].replace("eel", "ant", n) for n in range(1, 15)]
    rows = [(i + 3, text, 0, "") for i, text in enumerate(texts)]
    prints = [majority(text) for text in texts]
    want = [(i + 3, f"{x:016x}", first + 3) for i, (x, first) in enumerate(zip(prints, groups(prints)))]
    got = simhash.near_duplicates(spark.createDataFrame([*rows, (None, "", 0, "")], SCHEMA).repartition(3)).collect()
    assert sorted(map(tuple, got), key=repr) == sorted([*want, (None, "0" * 16, 3)], key=repr)
    assert simhash.near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []


def test_crowded_shards_keep_every_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TREE", 40)
    draw = random.Random(5)
    flipped = lambda value, bits: value ^ sum(1 << bit for bit in bits)
    centres = [draw.getrandbits(64) for _ in range(3)]
    loose = {x: draw.sample(range(64), 13) for x in centres}
    values = {flipped(x, [bit for bit in loose[x] if draw.random() < 0.3]) for x in centres for _ in range(250)}
    values |= {centres[0] % (1 << 30) | draw.getrandbits(34) << 30 for _ in range(400)}  # one shard, far apart
    values |= {flipped(x, draw.sample(range(64), 5)) for x in sorted(values)[::4]}
    values = sorted(values)
    signed = [(x - (1 << 64) if x >> 63 else x,) for x in values]
    found = dict(simhash.near_prints(spark.createDataFrame(signed, "print bigint")).collect())
    parts, want = defaultdict(set), defaultdict(set)
    for (value,), first in zip(signed, groups(values)):
        parts[found.get(value, value)].add(value)
        want[first].add(value)
    assert sorted(map(sorted, parts.values())) == sorted(map(sorted, want.values()))


def trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """Every node with its figures, by walking all beginnings."""
    members, below = defaultdict(list), defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    for node in members:
        if node:
            below[node[:-1]].append(node)
    sums, rows = {}, []
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        sums[node] = (sum(sums[x][0] for x in below[node]) or 1, sum(sums[x][1] for x in below[node]) + own)
        ends = ",".join(str(x) for x in sorted(members[node]) if len(conversations[x]) == len(node))
        above = min(members[node[:-1]]) if node else None
        figures = (len(members[node]), len(below[node]), *sums[node], hashlib.sha256(ends.encode()).hexdigest())
        rows.append((min(members[node]), len(node), above, *figures))
    return rows


def test_trie_equals_all_beginnings(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "SHORT_LIST", 20)
    monkeypatch.setattr(prefix_trie, "ID_RANGE", 7)
    draw = random.Random(4)
    # Made-up turns: many equal beginnings, one long conversation, empty texts.
    made = {i: [(draw.choice("ua"), draw.choice(["", "hé", "x" * 9])) for _ in range(draw.randrange(1, 7))] for i in range(-3, 60)}
    made |= {i: made[0] for i in range(100, 150)} | {200: [("u", "x")] * 300}
    rows = [(i, turn, role, text or None, 0) for i, turns in made.items() for turn, (role, text) in enumerate(turns)]
    rows += [(300, None, "u", "first", 0), (300, 0, None, "b", 0), (300, 0, None, "a", 0), (300, 0, None, "a", 0), (None, 0, "u", "x", 0)]
    made |= {300: [("u", "first"), ("", "a"), ("", "a"), ("", "b")], 301: [], 302: []}
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, node int").repartition(3)
    more = spark.createDataFrame([(5,), (301,), (302,)], "conv_id bigint")
    assert sorted(map(tuple, prefix_trie.prefix_trie(turns, more).collect()), key=repr) == sorted(trie(made), key=repr)
    assert prefix_trie.prefix_trie(turns.limit(0)).collect() == []
