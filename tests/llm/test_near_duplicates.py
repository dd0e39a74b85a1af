"""SimHash groups against a plain comparison of all fingerprints."""

import random

import numpy as np
import pytest
import xxhash

from flowlab.llm import simhash
from flowlab.llm.components import components


def plain_simhash(text, width=4):
    words = [w for w in text.encode().lower().replace(b"\x0b", b" ").split() if w]
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + width]) for i in range(max(1, len(words) - width + 1))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    value = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    return value - (1 << 64) if value >> 63 else value


def plain_groups(values, max_bits):
    """Smallest position linked to each value, by comparing all pairs."""
    root = list(range(len(values)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for i, a in enumerate(values):
        for j in range(i):
            if ((a ^ values[j]) & (1 << 64) - 1).bit_count() <= max_bits:
                a_root, b_root = find(i), find(j)
                root[max(a_root, b_root)] = min(a_root, b_root)
    return [find(i) for i in range(len(values))]


def near_values(n, seed):
    """Random fingerprints, most of them a few flipped bits from another."""
    draw = random.Random(seed)
    values = [draw.getrandbits(64)]
    while len(values) < n:
        value = draw.choice(values) if draw.random() < 0.8 else draw.getrandbits(64)
        for bit in draw.sample(range(64), draw.randint(0, 7)):
            value ^= 1 << bit
        values.append(value)
    return [v - (1 << 64) if v >> 63 else v for v in dict.fromkeys(values)]


@pytest.mark.parametrize("text", ["", " \n", "One", "one two three four", "A b C d e\tf  g\n" * 50, "é ü ß 日本 x"])
def test_simhash_matches_the_plain_formula(text):
    assert simhash.simhash(text.encode()) == plain_simhash(text)


def test_simhash_does_not_depend_on_block_size(monkeypatch):
    text = " ".join(f"w{i % 37}" for i in range(500)).encode()
    whole = simhash.simhash(text)
    monkeypatch.setattr(simhash, "SHINGLES_AT_ONCE", 7)
    assert simhash.simhash(text) == whole


def test_trie_join_finds_the_groups_of_all_pairs(monkeypatch):
    monkeypatch.setattr(simhash, "NODE_PAIRS_AT_ONCE", 50)
    values = np.sort(np.array([v & (1 << 64) - 1 for v in near_values(300, 5)], np.uint64))
    label = simhash.trie_join(values, np.array([0]), 4)
    assert label.tolist() == plain_groups([int(v) for v in values], 4)


@pytest.mark.parametrize("bucket_rows", [3, 50_000])
def test_links_connect_what_is_near(spark, bucket_rows):
    values = near_values(250, 9)
    links = simhash.near_links(spark.createDataFrame([(v,) for v in values], "fingerprint long"), 4, bucket_rows)
    root = {r.node: r.root for r in components(links).collect()}
    expected = plain_groups(values, 4)
    groups = {}
    for value, group in zip(values, expected):
        groups.setdefault(group, set()).add(root.get(value, value))
    assert all(len(g) == 1 for g in groups.values())
    assert len(set.union(*groups.values())) == len(groups)


def test_components_of_a_chain_a_star_and_nothing(spark):
    chain = [(i, i + 1) for i in range(40)]
    star = [(100, i) for i in range(101, 130)]
    odd = [(7, 7), (None, 3), (5, 6), (6, 5)]
    found = {r.node: r.root for r in components(spark.createDataFrame(chain + star + odd, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(1, 41)}, **{i: 100 for i in range(101, 130)}}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


# Made-up documents: copies, near copies, repeated rows, missing ids and texts.
LONG = " ".join(f"word{i}" for i in range(400))
DOCS = [(5, LONG, "x"), (3, LONG, "x"), (9, LONG.replace("word7 ", "other "), "y"), (1, "quite another text here now", "z"),
        (4, None, "z"), (8, "", "z"), (8, "", "z"), (None, LONG.upper(), "n"), (None, "alone without an id of its own", "n")]


def test_groups_of_documents(spark):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string, fingerprint string")
    rows = simhash.near_duplicates(docs).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in rows) == sorted(
        [(5, 3), (3, 3), (9, 3), (1, 1), (4, 4), (8, 4), (8, 4), (0, 3), (0, 0)])
    assert all(r.fingerprint == 0 for r in rows if r.doc_id in (4, 8))


def test_one_document_of_each_group_stays(spark):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string, fingerprint string")
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.fingerprint) for r in kept.collect()) == [(0, "n"), (1, "z"), (3, "x"), (4, "z")]
    assert simhash.drop_near_duplicates(docs.limit(0)).count() == 0
