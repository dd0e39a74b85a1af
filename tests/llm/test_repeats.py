"""Periodic runs against a plain search of every period."""

import random

import pytest
from pyspark.sql import functions as F

from flowlab.llm import repeats


def plain_runs(words):
    """(start, period, length) of all runs, by trying every period."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at < len(words) - period:
            start = at
            while at < len(words) - period and words[at] == words[at + period]:
                at += 1
            length = at - start + period
            if at > start and length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            at += at == start
    return sorted((start, period, length) for (start, length), period in found.items())


def made_up_words(draw):
    """Words in which cycles of many lengths come several times."""
    words, kinds = [], draw.choice([1, 2, 3, 50])
    while len(words) < draw.randint(0, 300):
        cycle = [f"w{draw.randrange(kinds)}" for _ in range(draw.choice([1, 1, 2, 3, 4, 7, 8, 16, 17, 31]))]
        words += (cycle * draw.randint(1, 9))[:draw.randint(1, 250)]
    return words


def found_runs(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    runs = repeats.periodic_runs(rows).withColumn("short", repeats.collapse(F.col("text"), F.col("runs")))
    return {r.id: ([tuple(run) for run in r.runs], r.short) for r in runs.collect()}


def test_runs_match_the_plain_search(spark):
    draw = random.Random(3)
    texts = [made_up_words(draw) for _ in range(150)]
    got = found_runs(spark, [" ".join(t) for t in texts])
    for i, words in enumerate(texts):
        runs = plain_runs(words)
        gone = {w for start, period, length in runs for w in range(start + period, start + length)}
        assert got[i] == (runs, " ".join(w for at, w in enumerate(words) if at not in gone))


@pytest.mark.parametrize("tile_words", [16, 4096])
def test_tiles_show_every_long_run(tile_words):
    words = [b"%d" % (i % 37) for i in range(5000)] + [b"x%d" % i for i in range(300)] + [b"y"] * 900
    codes = repeats.word_codes(words)
    periods = set()
    for octave, start, end, marks in repeats.tiles(codes, tile_words):
        periods |= {p for p, _, _ in repeats.agreements(codes[start:end].tolist(), (marks - start).tolist(), octave)}
    assert {1, 37, 74} <= periods


def test_odd_texts_and_columns(spark):
    long = "a b c " * 30_000
    rows = spark.createDataFrame(
        [(1, None, "k"), (1, "", "k"), (2, long, "k"), (2, long, "k"), (None, "go " * 6, None)], "id long, text string, key string")
    got = sorted(((r.id or 0, [tuple(x) for x in r.runs], r.key) for r in repeats.periodic_runs(rows).collect()), key=str)
    assert got == [(0, [(0, 1, 6)], None), (1, [], "k"), (1, [], "k"), (2, [(0, 3, 90_000)], "k"), (2, [(0, 3, 90_000)], "k")]
    assert repeats.periodic_runs(rows.limit(0)).count() == 0
