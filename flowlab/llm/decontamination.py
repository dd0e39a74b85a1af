"""Search of documents for passages of benchmark items."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlab.session import materialize

BLOCK_BYTES = 4_000_000
FOUND = "n_words long, spans array<long>, items array<string>"

# Digits, letters and all that is not ASCII make words; A-Z count as a-z.
_WORD_BYTES = bytes(b if chr(b).isalnum() else 32 for b in range(128)).lower() + bytes(range(128, 256))


def split_words(text: bytes | None) -> list[bytes]:
    """Lower-cased words of a UTF-8 text."""
    return (text or b"").translate(_WORD_BYTES).split()


class WindowSearch:
    """Wu-Manber search for many word windows of one length.

    ``shift`` tells how far a search may jump after seeing a block of two
    words; a jump of zero means that some window ends in that block, and only
    the windows in its bucket are compared.
    """

    def __init__(self, length: int):
        self.length = length
        self.block = min(2, length)
        self.far = length - self.block + 1
        self.shift: dict[tuple, int] = {}
        self.buckets: dict[tuple, dict[tuple, set]] = defaultdict(dict)

    def add(self, window: tuple[bytes, ...], item) -> None:
        for end in range(self.block, self.length + 1):
            block = window[end - self.block:end]
            self.shift[block] = min(self.shift.get(block, self.far), self.length - end)
        self.buckets[window[-self.block:]].setdefault(window, set()).add(item)

    def find(self, words: list[bytes]) -> Iterable[tuple[int, set]]:
        """(position after the window, items that hold it) of every occurrence."""
        shift, far, back = self.shift, self.far, self.block
        end = self.length
        while end <= len(words):
            block = tuple(words[end - back:end])
            step = shift.get(block, far)
            if step:
                end += step
                continue
            items = self.buckets[block].get(tuple(words[end - self.length:end]))
            if items:
                yield end, items
            end += 1


def window_searches(items: Iterable[tuple[str | None, bytes | None]], width: int) -> list[WindowSearch]:
    """One search for each window length that occurs; an item of fewer words
    than ``width`` is one window."""
    searches: dict[int, WindowSearch] = {}
    for item, text in items:
        words = split_words(text)
        length = min(width, len(words))
        if length:
            search = searches.setdefault(length, WindowSearch(length))
            for window in zip(*(words[i:] for i in range(length))):
                search.add(window, item)
    return list(searches.values())


def _spans(hit: bytearray) -> list[int]:
    """Start and end of each run of ones, one after the other."""
    out, at = [], hit.find(1)
    while at >= 0:
        end = hit.find(0, at)
        out += [at, end if end >= 0 else len(hit)]
        at = hit.find(1, out[-1])
    return out


def _search(searches, text: Column, before: Column) -> Column:
    @F.arrow_udf(FOUND)
    def found(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        counts, spans, names = [], [], []
        for text, old in zip(texts, earlier.to_pylist()):
            words = split_words(text.as_py())
            marks = [(end - search.length, end, items) for search in searches.value for end, items in search.find(words)]
            old = old or {"spans": [], "items": []}
            counts.append(len(words))
            names.append(sorted({*old["items"], *(i for _, _, items in marks for i in items if i is not None)}))
            if marks:
                hit = bytearray(len(words))
                for start, end in [*zip(old["spans"][::2], old["spans"][1::2]), *((s, e) for s, e, _ in marks)]:
                    hit[start:end] = b"\1" * (end - start)
                old["spans"] = _spans(hit)
            spans.append(old["spans"])
        return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(spans, pa.list_(pa.int64())),
                                           pa.array(names, pa.list_(pa.string()))], ["n_words", "spans", "items"])
    return found(text.cast("binary"), before)


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, width: int = 10, text_column: str = "text",
                            item_column: str = "item_id", item_text_column: str = "text",
                            block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Find every occurrence of ``width`` consecutive benchmark words in ``docs``.

    Adds the struct column ``found`` (replacing one of that name): ``n_words``
    of the document, ``spans`` (start and end of each run of matched words,
    one after the other) and ``items``, the ids as sorted strings of all items
    with a matched window.  An item of fewer words is searched for whole; null
    texts have no words; an item without an id matches but is not listed.

    The benchmark goes to the tasks in blocks of about ``block_bytes``, repeated
    rows only once.  If it takes more than one, the findings so far are written
    between blocks, so a task never holds two.
    """
    items = benchmark.select(F.col(item_column).cast("string").alias("item"),
                             F.col(item_text_column).cast("binary").alias("text")).distinct()
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, -(-size // block_bytes))
    of_block = F.pmod(F.xxhash64("item", "text"), F.lit(blocks))
    out = docs.withColumn("found", F.lit(None).cast(f"struct<{FOUND.replace(' long', ':long').replace(' array', ':array')}>"))
    for block in range(blocks):
        rows = items.where(of_block == block).collect()
        searches = docs.sparkSession.sparkContext.broadcast(
            window_searches(((r.item, r.text and bytes(r.text)) for r in rows), width))
        out = out.withColumn("found", _search(searches, F.col(text_column), F.col("found")))
        if block + 1 < blocks:
            out = materialize(out)
    return out


def hit_words(spans: Column) -> Column:
    """Number of words in ``spans``."""
    return F.aggregate(F.transform(spans, lambda x, i: F.when(i % 2 == 0, -x).otherwise(x)),
                       F.lit(0).cast("long"), lambda a, b: a + b)
