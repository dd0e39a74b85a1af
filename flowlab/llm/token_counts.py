"""Token counts that follow edits without encoding whole texts again."""

from __future__ import annotations

import base64
import re
from collections.abc import Callable

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Where byte-level BPE vocabularies of this kind split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF_CHARS = 256
# A pre-token always ends between a visible character and a space.
_PRE_TOKEN_END = re.compile(r"\S(?= )")
# The tokenizer's own splitting runs out of stack on very long white space.
LONG_RUN = 50_000
_LONG_SPACE = re.compile(r"[^\S\x1c-\x1f]{%d,}" % LONG_RUN)
_EMAIL = re.compile(r"(?<!\S)[^\s@]++@[^\s@]++(?!\S)")
EDITS = "array<struct<start:long,stop:long,text:string>>"


class Tokenizer:
    """Byte-level BPE that travels to tasks as its vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.encoding = None

    def __getstate__(self):
        return {"ranks": self.ranks, "encoding": None}

    def count(self, text: str) -> int:
        if self.encoding is None:
            self.encoding = tiktoken.Encoding("bpe", pat_str=SPLIT, mergeable_ranks=self.ranks, special_tokens={})
        total = at = 0
        for run in _LONG_SPACE.finditer(text) if len(text) > LONG_RUN else ():
            # One pre-token but for the last character, which may open the next one.
            end = run.end() - (run.end() < len(text))
            total += len(self.encoding.encode_ordinary(text[at:run.start()]))
            total += len(self.encoding._encode_single_piece(text[run.start():end]))
            at = end
        return total + len(self.encoding.encode_ordinary(text[at:]))


def read_tokenizer(spark: SparkSession, path: str) -> Tokenizer:
    """Tokenizer from a vocabulary file with a base64 token and its rank a line.

    Spark reads it, so ``path`` may lie in any store.  A vocabulary has a few
    megabytes, which fit the driver and every task.
    """
    lines = (row.value.split(" ") for row in spark.read.text(path).collect() if row.value)
    return Tokenizer({base64.b64decode(token): int(rank) for token, rank in lines})


class TokenTree:
    """Token counts of one text in a segment tree over runs of pre-tokens.

    A leaf holds a piece of text and its tokens; every inner node holds the
    characters and tokens below it.  ``encoded`` adds up the characters that
    had to be encoded.
    """

    def __init__(self, text: str, count: Callable[[str], int]):
        self.count, self.encoded = count, 0
        cuts = [0]
        while cut := _PRE_TOKEN_END.search(text, cuts[-1] + LEAF_CHARS):
            cuts.append(cut.end())
        leaves = [text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)])]
        self.size = 1 << (len(leaves) - 1).bit_length()
        self.texts = leaves + [""] * (self.size - len(leaves))
        self.tokens = [0] * self.size + [self._encode(t) for t in self.texts]
        self.chars = [0] * self.size + [len(t) for t in self.texts]
        self._add_up(range(self.size - 1, 0, -1))

    def _encode(self, text: str) -> int:
        self.encoded += len(text)
        return self.count(text) if text else 0

    def _add_up(self, nodes) -> None:
        for node in nodes:
            self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]
            self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]

    @property
    def total(self) -> int:
        return self.tokens[1]

    def _find(self, position: int) -> tuple[int, int]:
        """The leaf at a position of the text, and the position in it."""
        node = 1
        while node < self.size:
            node *= 2
            if position >= self.chars[node] and self.chars[node + 1]:
                position -= self.chars[node]
                node += 1
        return node - self.size, position

    def replace(self, start: int, stop: int, text: str) -> None:
        """Put ``text`` in place of characters ``start`` to ``stop``.

        Only the leaves that the edit touches are encoded again, and such
        neighbours as no longer begin or end with a whole pre-token.
        """
        (first, head), (last, tail) = self._find(start), self._find(stop)
        region = self.texts[first][:head] + text + self.texts[last][tail:]
        whole = lambda left, right: left and right[:1] == " " and not left[-1].isspace()
        for near in range(first - 1, -1, -1):
            if self.texts[near]:
                if whole(self.texts[near], region):
                    break
                region, first = self.texts[near] + region, near
        for near in range(last + 1, self.size):
            if self.texts[near]:
                if whole(region, self.texts[near]):
                    break
                region, last = region + self.texts[near], near
        changed = range(first, last + 1)
        for leaf in changed:
            self.texts[leaf] = region if leaf == first else ""
            self.tokens[self.size + leaf] = self._encode(self.texts[leaf])
            self.chars[self.size + leaf] = len(self.texts[leaf])
        above = {self.size + leaf for leaf in changed}
        while above := {node // 2 for node in above} - {0}:
            self._add_up(above)


def email_edits(text: Column) -> Column:
    """Edits that put ``<email>`` in place of every e-mail address."""
    @F.arrow_udf(EDITS)
    def found(texts: pa.Array) -> pa.Array:
        edits = [[{"start": m.start(), "stop": m.end(), "text": "<email>"} for m in _EMAIL.finditer(t.as_py() or "")]
                 for t in texts]
        return pa.array(edits, pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64()), ("text", pa.string())])))
    return found(text)


def count_tokens(docs: DataFrame, tokenizer: Tokenizer, edits: Column, text_column: str = "text") -> DataFrame:
    """Token counts of every text before and after its edits.

    ``edits`` is an array of ``start``, ``stop`` and ``text``, in characters of
    the text as it stands in ``docs``; edits don't overlap.  Null texts are
    empty, a null array has no edits and a null new text is empty.  Adds
    ``n_tokens``, ``n_edits``, ``n_tokens_after`` and ``n_reencoded``, the
    characters encoded for the edits; they replace columns of these names.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    names = ["n_tokens", "n_edits", "n_tokens_after", "n_reencoded"]

    @F.arrow_udf(", ".join(f"{n} long" for n in names))
    def counted(texts: pa.Array, edits: pa.Array) -> pa.Array:
        out: list[list[int]] = [[] for _ in names]
        for text, changes in zip(texts, edits.to_pylist()):
            tree = TokenTree(text.as_py() or "", shared.value.count)
            before, first = tree.total, tree.encoded
            for edit in sorted(changes or (), key=lambda e: (e["start"], e["stop"]), reverse=True):
                tree.replace(edit["start"], edit["stop"], edit["text"] or "")
            for column, value in zip(out, (before, len(changes or ()), tree.total, tree.encoded - first)):
                column.append(value)
        return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in out], names)

    rows = docs.select(F.struct("*").alias("doc"), counted(F.col(text_column), edits).alias("counts"))
    return rows.select(*[F.col(f"doc.`{c}`").alias(c) for c in docs.columns if c not in names],
                       *[F.col(f"counts.{c}").alias(c) for c in names])
