"""Corpus operators against plain Python on small rows made up for the tests, odd ones included."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from chartwarehouse.llm import bpe, chat, decontaminate, jaccard, language_model, neighbours, passages, quality, urls, warc
from chartwarehouse.session import new_run_dir

DRAW = random.Random(3)
LEXICON = ["".join(DRAW.choices("abcdeéßü", k=DRAW.randint(2, 7))) for _ in range(400)]


def prose(n: int) -> str:
    return " ".join(DRAW.choices(LEXICON, k=n))


def changed(text: str, every: int) -> str:
    return " ".join("new" if i % every == 0 else word for i, word in enumerate(text.split(" "), 1))


PASSAGE, LONG = prose(70), prose(400)
TEXTS = [
    None,
    "",
    "  \n",
    "word",
    "Word",
    LONG,
    LONG,
    changed(LONG, 50),
    changed(LONG, 12),
    prose(120) + " " + PASSAGE + " " + prose(80),
    prose(30) + "\n" + re.sub("[a-z]", lambda x: x[0].upper(), PASSAGE) + "\n" + prose(90),
    prose(20_000),
    "same " * 300,
    *(changed(LONG, 60 + i) for i in range(20)),
    *(prose(200) for _ in range(10)),
]
SCHEMA = "doc_id bigint, text string, score int, id string"


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, text, i, "x") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text: str | None) -> list[str]:
    return re.findall("[^ \t-\r]+", re.sub("[A-Z]", lambda x: x[0].lower(), text or ""))


def shingles(text: str | None) -> set[tuple[str, ...]]:
    own = words(text)
    return {tuple(own[i : i + 5]) for i in range(max(len(own) - 4, 1))} if own else set()


def test_near_duplicates_are_those_of_all_pairs(documents, nothing):
    sets = [shingles(text) for text in TEXTS]
    component = list(range(len(sets)))
    for i, one in enumerate(sets):
        for j, two in enumerate(sets[:i]):
            if one and two and 100 * len(one & two) >= 75 * len(one | two):
                low, high = sorted((component[i], component[j]))
                component = [low if x == high else x for x in component]
    found = {row.doc_id: (row.n_shingles, row.component_id) for row in jaccard.near_duplicates(documents).collect()}
    assert found == {i: (len(own), component[i]) for i, own in enumerate(sets)}
    kept = jaccard.first_of_each_group(documents)
    assert kept.columns == documents.columns
    assert {row.doc_id for row in kept.collect()} == {i for i, first in enumerate(component) if i == first}
    assert jaccard.near_duplicates(nothing).count() == 0


def test_repeated_passages_are_found_and_cut(documents, nothing):
    found = passages.repeated_passages(documents).collect()
    pairs = {(row.doc_id, row.other_doc_id) for row in found}
    assert {(6, 5), (10, 9)} <= pairs
    assert all(a > b for a, b in pairs)
    assert not {0, 1, 2, 3, 4, 9, 11} & {a for a, _ in pairs}
    cut = {row.doc_id: row for row in passages.without_repeats(documents).collect()}
    assert len(cut) == len(TEXTS)
    assert words(PASSAGE)[35] not in words(cut[10].text) or len(words(cut[10].text)) <= 130
    assert cut[9].text == TEXTS[9] and not cut[9]._cut and cut[0].text is None
    assert words(cut[6].text) == []
    assert passages.repeated_passages(nothing).count() == 0


def test_copies_are_found_though_the_first_with_their_signature_is_unlike_them(spark):
    # Made-up form letters: the same words but for one in twelve, filled in anew for each of 30 forms.
    draw = random.Random(11)
    form = [draw.choice(LEXICON) + str(i) for i in range(60)]
    filled = [" ".join(f"{word}{n}" if i % 12 == 6 else word for i, word in enumerate(form)) for n in range(30)]
    texts = [f"{prose(40)} {filled[i % 30]} {prose(40)}" for i in range(90)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(3)
    rows = passages.repeated_passages(documents).collect()
    covered = {row.doc_id for row in rows if row.begin <= 45 and row.end >= 95}
    assert set(range(30, 90)) <= covered


def test_near_copies_that_resemble_a_later_copy_only(spark):
    # The same made-up form letters; here each copy has one word of its own besides.
    draw = random.Random(12)
    form = [draw.choice(LEXICON) + str(i) for i in range(60)]
    texts = []
    for i in range(90):
        letter = [f"{word}{i % 30}" if place % 12 == 6 else word for place, word in enumerate(form)]
        letter[draw.choice([1, 58])] = f"own{i}"
        texts.append(f"{prose(40)} {' '.join(letter)} {prose(40)}")
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(3)
    covered = {row.doc_id for row in passages.repeated_passages(documents).collect() if row.begin <= 50 and row.end >= 90}
    assert len(set(range(30, 90)) - covered) <= 1


def test_benchmark_windows_are_found_exactly(spark, documents, nothing):
    own = words(TEXTS[9])
    items = [("a", " ".join(own[40:55])), ("b", " ".join(own[50:52])), ("c", None), ("d", "not there at all"), ("a", "")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    hits = {row.doc_id: row for row in decontaminate.benchmark_hits(documents, benchmark).collect()}
    assert len(hits) == len(TEXTS)
    assert (hits[9].n_words, hits[9].n_hit, hits[9].n_items) == (len(own), 15, 2)
    assert hits[9].items_sha256 == hashlib.sha256(b"a,b").hexdigest()
    assert hits[0].n_words == 0 and not hits[0].contaminated
    kept = decontaminate.clean(documents, benchmark).collect()
    assert {row.doc_id for row in kept} == {i for i, row in hits.items() if not row.contaminated}
    assert decontaminate.benchmark_hits(nothing, benchmark).count() == 0


@pytest.mark.parametrize("block_words", [decontaminate.BLOCK_WORDS, 60])
def test_benchmark_hits_equal_a_search_for_every_window(spark, monkeypatch, block_words):
    monkeypatch.setattr(decontaminate, "BLOCK_WORDS", block_words)
    draw = random.Random(5)
    some = lambda n: " ".join(draw.choices(["a", "B", "ü", "7"], k=n))
    items = [("x", None), ("y", " - "), (None, "nameless item"), ("s", "7 7"), ("s", "7 7"), *((f"i{i}", some(draw.randint(5, 25))) for i in range(40))]
    texts = [(1, None), (1, ""), (None, "A nameless, item!"), *((draw.randint(0, 9), some(draw.randint(0, 60))) for _ in range(60))]
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda x: x[0].lower(), text or ""))

    def expected(text: str | None) -> tuple[int, int, str]:
        own, hit, found = split(text), set(), set()
        for item_id, item in items:
            item = split(item)
            size = min(len(item), decontaminate.WINDOW)
            windows = {tuple(item[i : i + size]) for i in range(len(item) - size + 1)} if item else set()
            places = [i for i in range(len(own) - size + 1) if tuple(own[i : i + size]) in windows]
            hit.update(i + k for i in places for k in range(size))
            found.update([item_id] if places and item_id else [])
        return len(own), len(hit), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()

    documents = spark.createDataFrame(texts, "doc_id bigint, text string")
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    found = decontaminate.benchmark_hits(documents, benchmark).collect()
    assert Counter((row.doc_id, row.n_words, row.n_hit, row.items_sha256) for row in found) == Counter(
        (doc_id, *expected(text)) for doc_id, text in texts
    )
    kept = Counter((row.doc_id, row.text) for row in decontaminate.clean(documents, benchmark).collect())
    assert kept == Counter((doc_id, text) for doc_id, text in texts if not expected(text)[1])


def test_tokens_are_those_of_the_tokenizer_and_decode_to_the_text(documents):
    ranks = bpe.read_ranks()
    plain = tiktoken.Encoding("plain", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    coded = bpe.decode(bpe.encode(documents, bpe.Codec(ranks)), bpe.Codec(ranks)).collect()
    for row in coded:
        text = TEXTS[row.doc_id] or ""
        assert np.frombuffer(row.tokens, "<u4").tolist() == plain.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()


def test_token_digests(documents):
    ranks = bpe.read_ranks()
    plain = tiktoken.Encoding("plain", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    found = {row.doc_id: tuple(row)[1:] for row in bpe.token_digests(documents, bpe.Codec(ranks)).collect()}
    assert len(found) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        ids = plain.encode_ordinary(text or "")
        packed = b"".join(x.to_bytes(4, "little") for x in ids)
        assert found[i] == (len(ids), hashlib.sha256(packed).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest())


def test_encoded_text_follows_appends_and_edits():
    codec = bpe.Codec(bpe.read_ranks())
    text, kept = "It's  fine", bpe.EncodedText(codec, "It's  fine")
    for _ in range(200):
        more = "".join(DRAW.choices(["a", "é", " ", "  ", "\n", "'ll", "12", "!?", "the"], k=DRAW.randint(0, 4)))
        if DRAW.random() < 0.5:
            text += more
            kept.append(more)
        else:
            start = DRAW.randint(0, len(text))
            stop = min(start + DRAW.randint(0, 5), len(text))
            text = text[:start] + more + text[stop:]
            kept.replace(start, stop, more)
        assert kept.text == text
        assert kept.tokens() == np.frombuffer(codec.encode(text), "<u4").tolist()


def test_pages_come_back_from_their_archives(spark):
    big = "é" * (3 * warc.CHUNK // 2)
    rows = [(3, "http://a/ b", "x"), (1, None, "x"), (2, "http://c", None), (5, "http://d", big), (4, "http://e", big)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    found = {row.page_id: tuple(row)[1:] for row in warc.archived_pages(pages, new_run_dir(spark, "warc")).collect()}
    for page_id, _, html in rows:
        data = (html or "").encode()
        first = min(other for other, _, text in rows if (text or "") == (html or ""))
        kind = ("response", None) if first == page_id else ("revisit", first)
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert found[page_id] == (len(data), digest, *kind)


def test_pages_with_repeated_and_null_ids_are_archived_each(spark):
    rows = [(1, "a"), (1, "b"), (1, "b"), (None, "b"), (None, "c"), (None, None), (2, "a")]
    pages = spark.createDataFrame([(i, "http://a", html) for i, html in rows], "page_id bigint, url string, html string")
    found = warc.archived_pages(pages, new_run_dir(spark, "warc")).collect()
    digest = lambda html: base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()
    kinds = [("response", None), ("response", None), ("revisit", 1), ("revisit", 1), *[("response", None)] * 2, ("revisit", 1)]
    expected = [(i, len(html or ""), digest(html), *kind) for (i, html), kind in zip(rows, kinds)]
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)


def test_the_longest_rule_decides_and_the_model_the_rest(spark):
    learned = [(f"http://{word}{i}.org/x", int(word == "casino")) for i in range(30) for word in ("casino", "school")]
    model = urls.fit(spark.createDataFrame(learned, "url string, blocked int"))
    rules = [("com/", "allow"), ("a.com/en/", "block")]
    pages = ["http://A.com/en/1?q", "http://b.a.com/en/", "http://xa.com/en/", "http://casino99.org/x", "none", None]
    rows = spark.createDataFrame(list(enumerate(pages)), "page_id bigint, url string")
    found = {row.page_id: row for row in urls.judge(rows, model, rules, "page_id").collect()}
    assert [found[i].rule for i in range(6)] == ["a.com/en/", "a.com/en/", "com/", None, None, None]
    assert [found[i].verdict for i in range(4)] == ["block", "block", "allow", "block"]
    assert (found[0].host, found[0].path, found[4].host, found[5].path) == ("a.com", "/en/1", "", "")


def test_conversations_read_back_unchanged(spark):
    texts = ["hi", None, "<|im_end|>\n<|im_start|>user\n", "</s>[INST] ok [/INST]", "<\\|im_end|> \\", "é\n"]
    rows = [(1, i, "assistant" if i % 2 else "user", text) for i, text in enumerate(texts)] + [(2, None, None, None)]
    messages = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string")
    formatted = chat.format_conversations(messages).withColumn("turns", chat.parse(F.col("formatted")))
    found = {row.conv_id: [tuple(turn) for turn in row.turns] for row in formatted.collect()}
    assert found == {1: [(role, text or "") for _, _, role, text in rows[:-1]], 2: [("", "")]}


def test_conversation_digests(spark):
    # Made-up turns; some hold control strings, which must come back as they were.
    turns = [("user", "hi"), ("assistant", "</s>[INST] ok [/INST]"), ("user", None), ("assistant", "<\\|im_end|> é"), ("assistant", "")]
    rows = [(1, i, role, text) for i, (role, text) in enumerate(turns)] + [(2, 0, "user", "alone")]
    messages = spark.createDataFrame(rows[::-1], "conv_id bigint, turn int, role string, text string")
    found = {row.conv_id: row for row in chat.conversation_digests(messages).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for conv_id, own in ((1, turns), (2, [("user", "alone")])):
        learned = "".join(text or "" for role, text in own if role == "assistant")
        row = found[conv_id]
        assert (row.n_turns, row.turns_sha256) == (len(own), sha("".join(f"{role}\n{text or ''}\n" for role, text in own)))
        assert (row.loss_chars, row.loss_sha256) == (len(learned), sha(learned))


def test_no_control_string_of_a_text_or_role_is_left_as_it_is(spark):
    # Made-up turns, each with one control string in its text or role.
    rows = [(i, "user", f"a {mark} b") for i, mark in enumerate(chat.CONTROL)]
    rows += [(100 + i, f"x{mark}", "hi") for i, mark in enumerate(chat.CONTROL)]
    messages = spark.createDataFrame([(i, 0, role, text) for i, role, text in rows], "conv_id int, turn int, role string, text string")
    formatted = chat.format_conversations(messages).withColumn("turns", chat.parse(F.col("formatted")))
    found = {row.conv_id: row for row in formatted.collect()}
    for i, role, text in rows:
        assert [tuple(turn) for turn in found[i].turns] == [(role, text)]
        inner = found[i].formatted.removeprefix(chat.OPEN).removesuffix(f"{chat.CLOSE}\n")
        assert not any(mark in inner for mark in chat.CONTROL)


def test_good_texts_are_told_from_bad_ones_that_were_held_out(spark):
    texts = [prose(60) if i % 2 else " ".join([DRAW.choice(LEXICON)] * 60) for i in range(200)] + [None, ""]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)] + [(0, 0), (9, None)], "doc_id bigint, quality int")
    found = quality.scored_documents(documents, labels).collect()
    assert len(found) == 202 and all(0 <= row.score <= 1 for row in found)
    assert all(row.predicted == row.doc_id % 2 for row in found if row.held_out and row.doc_id < 200)
    none = quality.fit(documents, labels.where("false"))
    assert quality.accepted(documents, none).count() == 202


def test_texts_like_the_target_score_lower(spark, nothing):
    one, two = LEXICON[:200], LEXICON[200:]
    texts = [" ".join(DRAW.choices(one if i % 2 else two, k=80)) for i in range(60)] + [None, ""]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    target = spark.createDataFrame([(" ".join(DRAW.choices(one, k=80)),) for _ in range(30)], "text string")
    found = {row.doc_id: row.difference for row in language_model.score(documents, target).collect()}
    assert found[60] is None and found[61] is None
    assert max(found[i] for i in range(1, 60, 2)) < min(found[i] for i in range(0, 60, 2))
    assert language_model.score(nothing, target).count() == 0


@pytest.mark.parametrize("frequent", [language_model.FREQUENT, 20])
def test_losses_equal_a_plain_bigram_model(spark, monkeypatch, frequent):
    monkeypatch.setattr(language_model, "FREQUENT", frequent)
    monkeypatch.setattr(language_model, "BUCKET", 100)
    draw = random.Random(8)
    rare = [f"only{i} here{i} twice{i // 2}" for i in range(40)]
    texts = [None, "", *(" ".join(draw.choices("abcd", [5, 3, 1, 1], k=draw.randint(1, 9))) for _ in range(40)), *["the cat sat"] * 100, *rare]
    wanted = [None, *(" ".join(draw.choices(["a", "b", "X", "here3"], k=5)) for _ in range(20))]
    corpora = {"target": wanted, "background": texts}
    closed = lambda text: [*words(text), None] if words(text) else []
    steps = lambda text: list(zip([None, *words(text)], closed(text)))
    single = {name: Counter(w for text in own for w in closed(text)) for name, own in corpora.items()}
    pairs = {name: Counter(p for text in own for p in steps(text)) for name, own in corpora.items()}
    known = {*single["target"], *single["background"]}

    def chance(name: str, before: str | None, word: str | None) -> float:
        anywhere = (single[name][word] + 1) / (single[name].total() + len(known))
        spread = language_model.SMOOTHING
        after = (pairs[name][before, word] + spread / len(known)) / (single[name][before] + spread)
        return (anywhere * after) ** 0.5

    for name in corpora:
        assert all(sum(chance(name, before, word) for word in known) <= 1 + 1e-9 for before in known)
    frames = [spark.createDataFrame(list(enumerate(own)), "doc_id bigint, text string") for own in (texts, wanted)]
    found = language_model.score(*frames).collect()
    assert sorted(row.doc_id for row in found) == list(range(len(texts)))
    for row in found:
        own = steps(texts[row.doc_id])
        assert row.n_words == len(words(texts[row.doc_id]))
        for name in corpora:
            loss = -sum(np.log(chance(name, *step)) for step in own) / len(own) if own else None
            assert row[f"{name}_loss"] == (pytest.approx(loss, rel=1e-9) if own else None)


def test_nearest_vectors_against_all_products(spark):
    numbers = np.random.default_rng(1)
    vectors = numbers.standard_normal((600, 16))
    vectors[7] = vectors[20]
    rows = [(i, x.tolist()) for i, x in enumerate(vectors)]
    odd = [(1000, None), (1020, [0.0] * 16), (1040, [float("nan")] * 16), (1060, [None] * 16)]
    frame = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>")
    found = neighbours.nearest(frame, F.col("vec_id") % 20 == 0).collect()
    assert {row.query_id for row in found} == set(range(0, 600, 20))
    hits = 0
    for query in range(0, 600, 20):
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        own = sorted((row for row in found if row.query_id == query), key=lambda row: row["rank"])
        assert [row["rank"] for row in own] == list(range(1, 21))
        assert np.allclose([row.score for row in own], scores[[row.vec_id for row in own]])
        hits += len(set(np.argsort(-scores)[:20].tolist()) & {row.vec_id for row in own})
    assert hits >= 0.9 * 20 * 30


def test_vectors_of_other_lengths_and_ties(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 40)
    rows = [(i, [1.0, float(i // 2)]) for i in range(200)] + [(i, [1.0, 2.0, 3.0]) for i in (1000, 1020)]
    found = neighbours.nearest(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"), F.col("vec_id") % 20 == 0).collect()
    ranked = lambda query: [row.vec_id for row in sorted(found, key=lambda row: row["rank"]) if row.query_id == query]
    assert ranked(1000) == [1020] and ranked(1020) == [1000]
    assert ranked(20)[:4] == [198, 199, 196, 197]
    assert neighbours.nearest(spark.createDataFrame([], "vec_id bigint, embedding array<double>"), F.col("vec_id") == 0).count() == 0


def test_the_quality_model_is_fitted_in_a_task(spark, monkeypatch):
    documents = spark.createDataFrame([(i, f"{'good words' if i % 2 else 'bad bad bad'} {i}") for i in range(60)], "doc_id bigint, text string")
    labels = documents.selectExpr("doc_id", "cast(doc_id % 2 as int) AS quality")
    build, texts = quality.build, documents.toArrow().column("text").combine_chunks()
    expected = build(quality.features(texts), np.arange(60, dtype=np.float32) % 2)
    monkeypatch.setattr(quality, "build", lambda *args: build(*args)._replace(prior=os.getpid()))
    model = quality.fit(documents, labels)
    assert model.prior != os.getpid() and (model.labels == expected.labels).all()
    assert np.allclose(model.neighbours @ model.neighbours.T, expected.neighbours @ expected.neighbours.T, atol=1e-3)
