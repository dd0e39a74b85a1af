"""Toxicity scores of texts, disguised words included.

Words such as ``1d10t``, ``i d i o t`` or ``idiooot`` are taken for a noisy
copy of a plain word.  Each character may stand for several letters or for
none, which spans a lattice of readings; a Viterbi search finds the one that
is likeliest under a character language model of the corpus.  A linear model
scores the restored words.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlab.session import materialize, small_batches

ORDER = 4                # characters in an n-gram
SYMBOLS = 28             # gap, a-z, any other letter
STEMS = (4, 5, 6, 7)   # lengths of word beginnings that count as features
MAX_LABELLED = 20_000    # labelled texts that the classifier is fitted on, at most
PENALTY = 0.0005         # of the classifier, for each unit of a weight

# Letters that digits and signs are used for.
LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "*": "aeiou"}
# Costs, as negative logarithms, of what a writer may do to a word.
DISGUISE, KEEP_SIGN, REPEAT, DOUBLE, SPREAD = 0.5, 6.0, 0.1, 1.0, 0.1

_SYMBOL_OF_BYTE = np.zeros(256, np.int32)
_SYMBOL_OF_BYTE[97:123] = _SYMBOL_OF_BYTE[65:91] = np.arange(1, 27)
_SYMBOL_OF_BYTE[0xC0:] = 27
_EDGE = ".,;:?!\"'()[]{}<>-_*"
_PLAIN_EDGE = "".join(sign for sign in _EDGE if sign not in LOOKALIKES)
_REPEATED = re.compile(r"(\w)\1")
_UNCLEAR = re.compile(r"[\W\d_]+|(\w)\1+")
# Single letters, digits and lookalike signs with any gaps between them.  Each
# character fits one branch only, so that long runs take linear time.
_SPREAD_WORD = re.compile(r"(?<![^\W_])(?:[^\W_](?![^\W_])|[@$!|+*])(?:[^\W_](?![^\W_])|[\s._@$!|+*-]){4,}+")


def _symbols(text: bytes) -> np.ndarray:
    """One symbol per character, runs of gaps as one."""
    data = np.frombuffer(text, np.uint8)
    out = _SYMBOL_OF_BYTE[data[data & 0xC0 != 0x80]]
    return out[(out != 0) | (np.concatenate([[1], out[:-1]]) != 0)]


def _ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(code, count) of the character n-grams in a task's texts."""
    counts = np.zeros(SYMBOLS ** ORDER, np.int64)
    for batch in batches:
        for text in batch.column(0):
            symbols = _symbols(b" " * (ORDER - 1) + (text.as_py() or b"") + b" ")
            symbols = np.concatenate([np.zeros(ORDER - 2, np.int32), symbols])
            codes = symbols[:len(symbols) - ORDER + 1].copy()
            for i in range(1, ORDER):
                codes = codes * SYMBOLS + symbols[i:len(symbols) - ORDER + 1 + i]
            if len(codes) > 50_000:
                counts += np.bincount(codes, minlength=len(counts))
            else:
                np.add.at(counts, codes, 1)
    found = np.flatnonzero(counts)
    yield pa.record_batch([pa.array(found), pa.array(counts[found])], ["code", "n"])


def character_costs(docs: DataFrame, text_column: str = "text") -> np.ndarray:
    """Cost (negative log probability) of each n-gram's last character.

    Counts every text of ``docs``; shorter histories smooth the longer ones.
    The table has ``SYMBOLS ** ORDER`` entries, whatever the corpus.
    """
    with small_batches(docs.sparkSession):
        counted = (docs.select(F.col(text_column).cast("binary").alias("text")).mapInArrow(_ngrams, "code long, n long")
                   .groupBy("code").agg(F.sum("n").alias("n"))).toArrow()
    counts = np.zeros(SYMBOLS ** ORDER)
    counts[counted["code"].to_numpy()] = counted["n"].to_numpy()
    likely = np.full(SYMBOLS, 1 / SYMBOLS)
    for order in range(1, ORDER + 1):
        seen = counts.reshape(SYMBOLS ** (ORDER - order), -1, SYMBOLS).sum(axis=0)
        likely = (seen + 5 * np.tile(likely.reshape(-1, SYMBOLS), (len(seen) // max(1, likely.size // SYMBOLS), 1))) / (seen.sum(axis=1, keepdims=True) + 5)
    return -np.log(likely).astype(np.float32).ravel()


@dataclass
class ToxicityModel:
    """Character costs, and the weights of restored words and word beginnings."""
    costs: np.ndarray
    words: dict[str, float] = field(default_factory=dict)
    stems: dict[str, float] = field(default_factory=dict)
    intercept: float = 0.0

    def __post_init__(self):
        self._restore = lru_cache(maxsize=100_000)(self.decode)
        self._cost = memoryview(self.costs)  # single entries are read much faster than from the array

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k not in ("_restore", "_cost")}

    def __setstate__(self, state):
        self.__dict__.update(state)
        self.__post_init__()

    def decode(self, noisy: str) -> str:
        """The likeliest plain reading of a lower-case string."""
        keep, costs = SYMBOLS ** (ORDER - 2), self._cost
        paths = {0: (0.0, None)}  # by the last symbols: cost, and the letters as a linked list
        for at, sign in enumerate(noisy):
            again = sign.isalnum() and noisy[at - 1:at] == sign
            if sign.isalpha():
                symbol = ord(sign) - 96 if "a" <= sign <= "z" else 27
                if not again and len(paths) == 1:  # nothing to choose
                    (last, (cost, path)), = paths.items()
                    paths = {last % keep * SYMBOLS + symbol: (cost + costs[last * SYMBOLS + symbol], (path, sign))}
                    continue
                ways = [(sign, symbol, 0.0)]
            else:
                ways = [(" ", 0, KEEP_SIGN if sign in LOOKALIKES else 0.0)]
                ways += [(letter, ord(letter) - 96, DISGUISE) for letter in LOOKALIKES.get(sign, "")]
                if not sign.isalnum():
                    ways.append(("", None, SPREAD))
            if again:
                longer = noisy[at - 2:at - 1] == sign or noisy[at + 1:at + 2] == sign
                ways.append(("", None, REPEAT if longer else DOUBLE))
            ahead: dict = {}
            for last, (cost, path) in paths.items():
                for letter, symbol, price in ways:
                    now, total = last, cost + price
                    if symbol is not None:
                        total += costs[last * SYMBOLS + symbol]
                        now = last % keep * SYMBOLS + symbol
                    if now not in ahead or total < ahead[now][0]:
                        ahead[now] = (total, (path, letter) if letter else path)
            paths = ahead
        _, path = min(((cost + costs[last * SYMBOLS], path) for last, (cost, path) in paths.items()),
                      key=lambda end: end[0])
        letters = []
        while path:
            path, letter = path
            letters.append(letter)
        return "".join(reversed(letters))

    def restored(self, noisy: str) -> str:
        """:meth:`decode`, with results kept by the unclear part of the string.

        Letters further off than an n-gram reaches add the same to every path.
        """
        unclear = [found.span() for found in _UNCLEAR.finditer(noisy)] or [(0, len(noisy))]
        before, after = noisy[:max(0, unclear[0][0] - ORDER + 1)], noisy[unclear[-1][1] + ORDER - 1:]
        if not (before + after).isalpha():
            return self._restore(noisy)
        return before + self._restore(noisy[len(before):len(noisy) - len(after)]) + after

    def restored_words(self, text: str | None) -> set[str]:
        """Distinct words of the text, disguised ones in plain letters.

        Plain words have one reading, so only the others are decoded.  Where
        a sign at the edge or a doubled letter may be meant as it stands, the
        word as written counts too.
        """
        text = (text or "").lower()
        words = set()
        for token in set(text.split()):
            core = token.strip(_EDGE)
            if core.isalpha():
                words.add(core)
                if token.strip(_PLAIN_EDGE) == core and not _REPEATED.search(core):
                    continue
            words.update(self.restored(token.strip(".,;:?\"'()")).split())
        for spread in _SPREAD_WORD.finditer(text):
            signs = "".join(spread.group().split())
            if sum(sign.isalnum() or sign in LOOKALIKES for sign in signs) > 2 and any(map(str.isalnum, signs)):
                words.update(self._restore(" ".join(spread.group().split())).split())
        return words

    def score(self, text: str | None) -> float:
        """Probability that the text is toxic."""
        words = self.restored_words(text)
        stems = {word[:n] for word in words for n in STEMS if len(word) > n}
        total = self.intercept + sum(self.words.get(w, 0.0) for w in words) + sum(self.stems.get(s, 0.0) for s in stems)
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, total))))


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 label_column: str = "toxic", max_labelled: int = MAX_LABELLED, min_texts: int = 3) -> ToxicityModel:
    """Learn the character model from all ``docs`` and the weights from ``labels``.

    ``labels`` marks ids with 1 or 0; of ids marked both ways, 1 counts, and
    null marks or ids are ignored.  The classifier is a logistic regression
    with few non-zero weights, fitted on at most ``max_labelled`` labelled
    texts, those whose ids have the smallest hashes.  It considers all words and
    word beginnings that at least ``min_texts`` of these texts have, but for those too
    rare to get a weight at the classifier's penalty.  With labels
    of one kind only, or no such word, all texts get the same score.
    """
    # Imported here because tasks load this module too and have no use for them.
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import CountVectorizer

    model = ToxicityModel(character_costs(docs, text_column))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Few texts at a time: the words of a whole batch would take far more room than the texts.
        for batch in batches:
            for at in range(0, batch.num_rows, 32):
                part, out = batch.slice(at, 32), []
                for text in part["text"]:
                    words = shared.value.restored_words(text.as_py())
                    out.append(["=" + w for w in words] + list({w[:n] for w in words for n in STEMS if len(w) > n}))
                yield pa.record_batch([part["label"], pa.array(out, pa.list_(pa.string()))], ["label", "features"])

    marked = (labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("double").alias("label")).dropna()
              .groupBy("id").agg(F.max("label").alias("label")).orderBy(F.xxhash64("id"), "id").limit(max_labelled))
    with small_batches(docs.sparkSession):
        rows = materialize(docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
                           .join(F.broadcast(marked), "id").select("label", "text")
                           .mapInArrow(features, "label double, features array<string>"))
    kinds = {r.label: r["count"] for r in rows.groupBy("label").count().collect()}
    if len(kinds) < 2:
        model.intercept = 20.0 if kinds.get(1.0) else -20.0
        return model
    # A word's weight moves the mean loss by less than the word's share of texts.  Where that is no more
    # than the penalty, the best weight is zero, and leaving the word out saves much memory.
    least = max(min_texts, math.floor(PENALTY * sum(kinds.values())) + 1)
    common = rows.select(F.explode("features").alias("f")).groupBy("f").count().where(F.col("count") >= least)
    if common.isEmpty():
        model.intercept = math.log(kinds[1.0] / kinds[0.0])
        return model
    # The labelled texts bound the number of features, so nothing else has to.
    counter = CountVectorizer(inputCol="features", outputCol="vector", binary=True, minDF=least, vocabSize=2**31 - 1).fit(rows)
    vocabulary = counter.vocabulary
    # Equal penalties for all words: one that marks many texts is preferred to many that mark a few.
    # Few rows take part in very many steps, so few tasks are faster than many.
    fitted = LogisticRegression(featuresCol="vector", elasticNetParam=1.0, regParam=PENALTY, standardization=False,
                                maxIter=1000, tol=1e-4).fit(counter.transform(rows).select("label", "vector").coalesce(2))
    coefficients = fitted.coefficients.toArray()
    weights = {vocabulary[i]: float(coefficients[i]) for i in np.flatnonzero(coefficients)}
    model.words = {k[1:]: w for k, w in weights.items() if k[0] == "="}
    model.stems = {k: w for k, w in weights.items() if k[0] != "="}
    model.intercept = float(fitted.intercept)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_column: str = "text") -> DataFrame:
    """Add ``toxicity``, from 0 to 1, for every whole text; a null text is
    empty.  A column of that name is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([shared.value.score(text.as_py()) for text in texts], pa.float64())
    return docs.withColumn("toxicity", score(F.col(text_column)))
