"""Exact search and URL rules against plain versions."""

import math
import random

import pytest
from pyspark.sql import functions as F

from flowlab.llm import topk, urls
from flowlab.llm.urls import Rule


def plain_top_k(queries, rows, k, scale):
    quantize = lambda v: None if v is None or any(x is None or not math.isfinite(x) for x in v) else [math.floor(x * scale) for x in v]
    usable = [(i, q) for i, v in rows if i is not None and (q := quantize(v)) is not None]
    out = []
    for query, q in ((i, q) for i, q in usable if queries(i)):
        scores = sorted((-sum(a * b for a, b in zip(q, v)), i) for i, v in usable if i != query)
        out += [(query, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("blocks", [(2, 7), (2048, 8192)])
@pytest.mark.parametrize("size", [1.0, 1e7])
def test_top_k_matches_all_pairs(spark, blocks, size):
    draw = random.Random(6)
    # Few distinct components, so that many scores tie; sizes beyond exact floats as well.
    rows = [(i, [draw.choice([0.0, 0.5, -0.25, 1.0]) * size for _ in range(5)]) for i in range(60)]
    rows += [(70, None), (80, [1.0, None, 0.0]), (90, [float("nan")] * 5), (100, [float("inf")] * 5), (None, [1.0] * 5), (110, []), (120, [size])]
    frame = spark.createDataFrame(rows, "id long, embedding array<double>").select("id", topk.quantized(F.col("embedding"), 4.0).alias("vector"))
    found = topk.top_k(frame.where("id % 10 = 0"), frame, 7, *blocks)
    assert sorted(map(tuple, found.collect())) == plain_top_k(lambda i: i % 10 == 0, rows, 7, 4.0)


def test_top_k_of_few_and_no_rows(spark):
    frame = spark.createDataFrame([(0, [1]), (1, [2])], "id long, vector array<long>")
    assert sorted(map(tuple, topk.top_k(frame, frame, 20).collect())) == [(0, 1, 1, 2), (1, 1, 0, 2)]
    assert topk.top_k(frame.limit(0), frame.limit(0), 20).count() == 0


@pytest.mark.parametrize("blocks", [(2, 7), (2048, 8192)])
def test_repeated_query_ids_are_one_query(spark, blocks):
    draw = random.Random(7)
    rows = [(i, [draw.randint(-9, 9) for _ in range(4)]) for i in range(10, 60)]
    asked = {1: [[1, 2, 3, 4]] * 3, 2: [[5, 0, -1, 2], [-4, 3, 0, 1]], 3: [[0, 1, 0, 1]]}
    queries = [(i, v) for i, vectors in asked.items() for v in vectors]
    kind = "id long, vector array<long>"
    found = topk.top_k(spark.createDataFrame(queries, kind), spark.createDataFrame(rows, kind), 20, *blocks).collect()
    expected = []
    for query, vectors in asked.items():
        scores = sorted((-max(sum(a * b for a, b in zip(q, v)) for q in vectors), i) for i, v in rows)
        expected += [(query, rank, i, -s) for rank, (s, i) in enumerate(scores[:20], 1)]
    assert sorted(map(tuple, found)) == expected


RULES = [Rule("block", "net"), Rule("allow", "example.net", "/en/"), Rule("block", "example.com", "/de/"),
         Rule("allow", "example.com", "/de/news"), Rule("allow", "org", "/fr/"), Rule("block", "a.org", "")]
URLS = ["https://x.net/", "https://x.net", "HTTP://WWW.Example.NET/en/1?a=/en/", "http://example.net/de/en/", "ftp://example.com/de/x",
        "ftp://example.com/de/newsletter", "http://example.com/DE/", "http://notexample.com/de/", "http://b.org/fr/#x", "http://a.org?x=/fr/",
        "http://b.a.org/fr/", "http://net:80/", "no scheme/de/", "", None, "http://ÄX.net/ü/", "://net//", "http://net/" + "a/" * 50_000]


def plain_verdict(url, rules):
    host, path = urls.split_url(url)
    fits = [r for r in rules if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fits, key=lambda r: (r.host.count("."), len(r.path)), default=None)
    return (best.name, best.verdict) if best else (None, "allow")


def test_longest_rule_decides(spark):
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(URLS)], "page_id int, url string, host string")
    found = urls.judge_urls(pages, RULES)
    assert found.columns == ["page_id", "url", "host", "path", "rule", "verdict"]
    rows = {r.page_id: r for r in found.collect()}
    assert [(rows[i].rule, rows[i].verdict) for i in range(len(URLS))] == [plain_verdict(u, RULES) for u in URLS]
    assert (rows[2].host, rows[2].path) == ("www.example.net", "/en/1")
    assert (rows[14].host, rows[14].path) == ("", "")
    assert rows[15].host == "Äx.net"


def test_trie_equals_trying_every_rule():
    draw = random.Random(2)
    label, segment = lambda: draw.choice("abc"), lambda: draw.choice(["", "x", "xy", "y"])
    rules = {(".".join(label() for _ in range(draw.randint(1, 3))), "/" + "/".join(segment() for _ in range(draw.randint(1, 3)))): None for _ in range(60)}
    rules = [Rule(draw.choice(["allow", "block"]), *key) for key in rules]
    trie = urls.RuleTrie(rules)
    for _ in range(3000):
        url = "http://" + ".".join(label() for _ in range(draw.randint(1, 4))) + "/" + "/".join(segment() for _ in range(4))
        found = trie.match(*urls.split_url(url))
        assert (found.name if found else None) == plain_verdict(url, rules)[0]
