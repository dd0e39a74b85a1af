"""Shared lines, shared passages and benchmark passages against plain versions."""

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowlab.llm import chunks, decontamination, lines


def plain_line_dedup(docs, min_chars, min_docs):
    key = lambda line: line.strip(" \t\n\x0b\f\r").translate({c: c + 32 for c in range(65, 91)})
    holders = defaultdict(set)
    for doc, text, *_ in docs:
        if doc is not None:
            for line in (text or "").split("\n"):
                holders[key(line)].add(doc)
    gone = {k: max(ids) for k, ids in holders.items() if len(k) >= min_chars and len(ids) >= min_docs}
    out = []
    for doc, text, *_ in docs:
        rows = (text or "").split("\n")
        kept = [x for x in rows if doc is None or gone.get(key(x), doc) == doc]
        out.append((doc, "\n".join(kept), len(rows), len(rows) - len(kept)))
    return out


def test_line_dedup_matches_the_plain_version(spark):
    draw = random.Random(3)
    # Made-up lines of all kinds, dealt at random.
    pool = ["Share this page!", " SHARE this page! ", "short", "", "éééééééééééé", "ÉÉÉÉÉÉÉÉÉÉÉÉ", "日本語の行です、長い", "only twelve c", "\tx\r"]
    docs = [(i // 2 if i % 7 == 0 else i, "\n".join(draw.choices(pool, k=draw.randint(0, 6))), i) for i in range(60)]
    docs += [(None, "Share this page!\nmine", 1), (99, None, 2), (98, "Share this page!\n" * 3000, 3)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, n_lines long")
    found = lines.drop_shared_lines(frame, min_chars=10, min_docs=5)
    assert found.columns == ["doc_id", "text", "n_lines", "n_dropped"]
    order = lambda rows: sorted(map(tuple, rows), key=str)
    assert order(found.collect()) == order(plain_line_dedup(docs, 10, 5))
    assert lines.drop_shared_lines(frame.limit(0)).count() == 0


def plain_contamination(text, items, width):
    words = decontamination.split_words((text or "").encode())
    hit, names = set(), set()
    for item, passage in items:
        own = decontamination.split_words((passage or "").encode())
        length = min(width, len(own))
        windows = {tuple(own[i:i + length]) for i in range(len(own) - length + 1)} if length else set()
        for i in range(len(words) - length + 1):
            if tuple(words[i:i + length]) in windows:
                hit.update(range(i, i + length))
                names.add(str(item))
    return len(words), len(hit), sorted(names - {"None"})


@pytest.mark.parametrize("block_bytes", [60, 4_000_000])
def test_benchmark_search_matches_the_plain_version(spark, block_bytes):
    draw = random.Random(4)
    say = lambda n: " ".join(draw.choices(["a", "B", "c,", "d'e", "é", "7"], k=n))
    items = [(i, say(draw.choice([0, 1, 2, 3, 5, 9, 14]))) for i in range(12)] + [(50, None), (None, "c c c c"), (3, "a a a a")]
    docs = [(i, say(draw.randint(0, 60)), "mine") for i in range(40)] + [(90, None, ""), (91, "", ""), (92, "a " * 20_000, "")]
    found = decontamination.find_benchmark_passages(
        spark.createDataFrame(docs, "doc_id long, text string, found string"),
        spark.createDataFrame(items, "item_id long, text string"), width=4, block_bytes=block_bytes)
    rows = found.select("doc_id", "found.*", decontamination.hit_words(F.col("found.spans")).alias("hit")).collect()
    assert {r.doc_id: (r.n_words, r.hit, r["items"]) for r in rows} == {d: plain_contamination(t, items, 4) for d, t, _ in docs}


def test_search_without_any_item(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    row = decontamination.find_benchmark_passages(docs, spark.createDataFrame([], "item_id long, text string")).first()
    assert (row.found.n_words, row.found.spans, row.found["items"]) == (2, [], [])


def test_words_end_at_signs_but_not_at_letters_beyond_ascii():
    assert decontamination.split_words("It's_A naïve—TEST 42\x7f[x]".encode()) == [
        b"it", b"s", b"a", "naïve—test".encode(), b"42", b"x"]


def test_chunk_ends_follow_the_rolling_hash():
    data = np.random.default_rng(1).integers(0, 256, 5000, dtype=np.uint8)
    rolled, expected, last = 0, [], 0
    for at, byte in enumerate(data.tolist(), 1):
        # The hash of the last 16 bytes is all that 16 bits keep of it.
        rolled = (2 * rolled + int(chunks._GEAR[byte])) % (1 << 16)
        if rolled >> 16 - chunks.END_BITS == 0 and at - last >= chunks.SHORTEST or at == len(data):
            expected.append(at)
            last = at
    assert chunks.chunk_ends(data) == expected
    flat = np.zeros(10_000, np.uint8)
    assert max(np.diff([0, *chunks.chunk_ends(flat)])) <= chunks.LONGEST


def test_shared_passages_are_found_wherever_they_stand(spark):
    draw = random.Random(8)
    say = lambda n: " ".join("".join(draw.choices("abcdefghij", k=draw.randint(2, 9))) for _ in range(n))
    passages = [say(55) for _ in range(40)]
    clean = [(i, say(300)) for i in range(100, 160)]
    docs = [(i, f"{say(20 + i)} {p} {say(30)}") for i, p in enumerate(passages)]
    docs += [(50 + i, f"{say(3 * i)} {p} {say(5)}") for i, p in enumerate(passages)]
    odd = [(200, None), (201, ""), (None, passages[0]), (202, (say(60) + "\n") * 2), (203, " " * 9000)]
    frame = spark.createDataFrame(clean + docs + odd, "doc_id long, text string")
    found = chunks.shared_passages(frame).collect()
    assert {(r.doc_id, r.kept_id) for r in found} <= {(50 + i, i) for i in range(40)}
    assert len({r.doc_id for r in found}) >= 38
    texts = dict(docs)
    for r in found:
        assert texts[r.doc_id].encode()[r.start:r.stop].decode() in texts[r.kept_id]
    cut = {r.doc_id: r.text for r in chunks.drop_shared_passages(frame).collect() if r.doc_id is not None}
    for r in found:
        assert len(cut[r.doc_id].encode()) == len(texts[r.doc_id].encode()) - (r.stop - r.start)
    assert all(cut[d] == t for d, t in clean) and cut[200] is None
    assert chunks.shared_passages(frame.limit(0)).count() == 0
    twice = spark.createDataFrame([(1, passages[0]), (2, passages[0]), (2, passages[0])], "doc_id long, text string")
    assert [(r.doc_id, r.kept_id) for r in chunks.shared_passages(twice).collect()] == [(2, 1)]


def test_passages_of_just_over_fifty_words_are_found(spark):
    draw = random.Random(9)
    say = lambda n: " ".join("".join(draw.choices("abcdefghij", k=draw.randint(2, 9))) for _ in range(n))
    passages = [say(51) for _ in range(1000)]
    docs = [(i + 1000 * copy, f"{say(12)} {p} {say(12)}") for copy in (0, 1) for i, p in enumerate(passages)]
    found = chunks.shared_passages(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.kept_id) for r in found} <= {(1000 + i, i) for i in range(1000)}
    assert len({r.doc_id for r in found}) >= 998


def test_repeated_benchmark_rows_are_sent_once(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "one two three four"), (2, "five six")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "two three")] * 500 + [(8, "nine ten")], "item_id long, text string")
    blocks = []
    monkeypatch.setattr(decontamination, "window_searches",
                        lambda rows, width, build=decontamination.window_searches: build(blocks.append(rows := list(rows)) or rows, width))
    found = {r.doc_id: r.found for r in decontamination.find_benchmark_passages(docs, items, block_bytes=100).collect()}
    assert (found[1].spans, found[1]["items"], found[2].spans) == ([1, 3], ["7"], [])
    assert [len(rows) for rows in blocks] == [2]


def test_each_passage_stands_in_one_earlier_document(spark):
    # Made up: texts put together from parts of others, so that no single one has all of a stretch.
    draw = random.Random(3)
    say = lambda n: [f"w{draw.randrange(10 ** 6)}" for _ in range(n)]
    texts = {i: say(120) for i in range(30)}
    for i in range(30, 300):
        parts = [texts[draw.randrange(i)] for _ in range(3)]
        starts = [draw.randrange(60) for _ in parts]
        texts[i] = sum((p[a:a + 51] for p, a in zip(parts, starts)), []) + say(20)
    texts = {i: " ".join(t) for i, t in texts.items()}
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    spans = defaultdict(list)
    for r in chunks.shared_passages(frame).collect():
        assert r.kept_id < r.doc_id and texts[r.doc_id][r.start:r.stop] in texts[r.kept_id]
        spans[r.doc_id].append((r.start, r.stop))
    assert not spans.keys() & set(range(30)) and len(spans) == 270
    for r in chunks.drop_shared_passages(frame).collect():
        cut = {at for start, stop in spans[r.doc_id] for at in range(start, stop)}
        assert r.text == "".join(c for at, c in enumerate(texts[r.doc_id]) if at not in cut)
