"""Allow and block rules for URLs, by host and path."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_RULES = 1_000_000


class Rule(NamedTuple):
    """``verdict`` for ``host``, its subdomains, and paths that start with ``path``."""
    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


class RuleTrie:
    """Trie over host labels from the right, then over path segments.

    A rule hangs on the node of its host and full path segments, under the
    beginning of the segment where it ends (empty after a final slash).
    """

    def __init__(self, rules: Iterable[Rule]):
        self.root: dict = {}
        for rule in rules:
            node = self.root
            for label in reversed(rule.host.lower().split(".")):
                node = node.setdefault(label, {})
            *full, last = rule.path.split("/")
            node = node.setdefault("/", {})  # no host label holds a slash
            for segment in full:
                node = node.setdefault(("in", segment), {})
            same = node.setdefault("ends", {}).get(last)
            if not same or rule.verdict == "block":  # of two equal rules, block counts
                node["ends"][last] = rule

    @staticmethod
    def _longest(node: dict, path: str) -> Rule | None:
        found = None
        for segment in path.split("/"):
            ends = node.get("ends")
            if ends:
                fits = [last for last in ends if segment.startswith(last)]
                found = ends[max(fits, key=len)] if fits else found
            node = node.get(("in", segment))
            if node is None:
                break
        return found

    def match(self, host: str, path: str) -> Rule | None:
        """The rule with the most host labels that fits, then the longest path."""
        node, found = self.root, None
        for label in reversed(host.split(".")):
            node = node.get(label)
            if node is None:
                break
            if "/" in node:
                found = self._longest(node["/"], path) or found
        return found


_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path; both empty without ``://``."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    rest = rest.partition("#")[0].partition("?")[0]
    host, slash, path = rest.partition("/")
    return host.translate(_LOWER), slash + path


def judge_urls(pages: DataFrame, rules: Iterable[Rule], url_column: str = "url",
               default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every page.

    The longest fitting rule decides, whether it allows or blocks: more host
    labels first, then the longer path.  Without one, ``rule`` is null and
    ``verdict`` is ``default``.  A null or odd URL has an empty host and path.
    The four columns replace any of the same name.  The trie goes to every
    task, so more than ``MAX_RULES`` rules are refused.
    """
    rules = list(rules)
    if len(rules) > MAX_RULES:
        raise ValueError(f"{len(rules)} rules; at most {MAX_RULES} fit the memory of a task")
    shared = pages.sparkSession.sparkContext.broadcast(RuleTrie(rules))

    @F.arrow_udf("host string, path string, rule string, verdict string")
    def judge(urls: pa.Array) -> pa.Array:
        out: list[list] = [[], [], [], []]
        for url in urls.to_pylist():
            host, path = split_url(url)
            rule = shared.value.match(host, path)
            for column, value in zip(out, (host, path, rule and rule.name, rule.verdict if rule else default)):
                column.append(value)
        return pa.StructArray.from_arrays([pa.array(c, pa.string()) for c in out], ["host", "path", "rule", "verdict"])

    names = ["host", "path", "rule", "verdict"]
    judged = pages.select(F.struct("*").alias("page"), judge(F.col(url_column)).alias("judged"))
    return judged.select(*[F.col(f"page.`{c}`").alias(c) for c in pages.columns if c not in names],
                         *[F.col(f"judged.{c}").alias(c) for c in names])
