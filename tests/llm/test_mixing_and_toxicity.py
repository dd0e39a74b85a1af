"""Budgets of the source tree, toxicity on held-out texts, and the pipeline."""

import itertools
import json
import random
import tempfile

import pytest

from flowlab.llm import mixing, toxicity


def plain_budgets(leaves, weights, total, max_epochs, depth=0, prefix=()):
    """Fill the children of a node step by step, then go down."""
    children = {}
    for path, tokens in leaves.items():
        if all(weights.get(path[:d + 1], 1) > 0 for d in range(len(path))):
            children.setdefault(path[depth], {})[path] = tokens
    room = {c: sum(own.values()) * max_epochs for c, own in children.items()}
    given = dict.fromkeys(children, 0.0)
    left = min(total, sum(room.values()))
    while left > 1e-9:
        open_ = {c: weights.get((*prefix, c), 1) for c in children if room[c] - given[c] > 1e-9}
        step = min(left / sum(open_.values()), *((room[c] - given[c]) / w for c, w in open_.items()))
        for c, w in open_.items():
            given[c] += step * w
            left -= step * w
    out = {}
    for child, own in children.items():
        if depth + 1 == len(next(iter(own))):
            out[next(iter(own))] = given[child]
        else:
            out |= plain_budgets(own, weights, given[child], max_epochs, depth + 1, (*prefix, child))
    return out


@pytest.mark.parametrize("total", [100.0, 900.0, 3000.0, 1e6])
def test_shortages_go_to_siblings_first(spark, total):
    leaves = {("web", "en", "a"): 500, ("web", "en", "b"): 5, ("web", "de", "a"): 40, ("books", "en", "c"): 60,
              ("books", "fr", "d"): 1, ("books", "fr", None): 20, ("code", "en", "e"): 300, ("code", "en", "off"): 300}
    weights = {("web",): 3, ("code",): 0.5, ("web", "de"): 4, ("code", "en", "off"): 0}
    frame = spark.createDataFrame([(*p, t) for p, t in leaves.items()], "domain string, lang string, source string, tokens long")
    found = {tuple(json.loads(r.leaf)): r.budget for r in mixing.leaf_budgets(frame, ["domain", "lang", "source"], weights, total, 2.0).collect()}
    expected = plain_budgets(leaves, weights, total, 2.0)
    assert found == pytest.approx({p: expected.get(p, 0.0) for p in leaves})


def test_mix_takes_whole_epochs_and_a_prefix(spark):
    docs = [(i, "w " * (1 + i % 5), "big" if i % 3 else "small", i) for i in range(600)]
    docs += [(900, None, "big", 0), (901, "", None, 0), (None, "w w", "small", 0)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, source string, epoch long")
    levels = {"source": "source"}
    run = lambda seed: mixing.mix(frame, levels, {("small",): 3.0}, total=2000.0, max_epochs=5.0, seed=seed)
    rows = run(0).collect()
    assert run(0).columns == frame.columns
    held = lambda source, epoch: sorted(-1 if r.doc_id is None else r.doc_id for r in rows if r.source == source and r.epoch == epoch)
    words = lambda source: sum(len((r.text or "").split()) for r in rows if r.source == source)
    small = [d for d in docs if d[2] == "small"]
    assert held("small", 1) == held("small", 2) == sorted(d[0] if d[0] is not None else -1 for d in small)
    assert 0 < len(held("small", 3)) < len(small) and set(held("small", 3)) < set(held("small", 1))
    assert 1490 <= words("small") <= 1500 and 490 <= words("big") <= 500
    assert {r.doc_id for r in run(1).collect() if r.source == "big"} != {r.doc_id for r in rows if r.source == "big"}
    assert mixing.mix(frame.limit(0), levels, {}).count() == 0


def made_up_texts(n, seed):
    """Invented prose; a fifth of it holds one of a few insults."""
    draw = random.Random(seed)
    word = lambda: "".join(draw.choices(["an", "the", "or", "ti", "re", "ou"], k=draw.randint(1, 4)))
    out = []
    for i in range(n):
        words = [word() for _ in range(draw.randint(5, 80))]
        if i % 5 == 0:
            words.insert(draw.randrange(len(words)), draw.choice(["idiot", "moron", "scum", "blödmann" + word()]))
        out.append((i, " ".join(words), int(i % 5 == 0)))
    return out


@pytest.fixture(scope="module")
def model(spark):
    rows = spark.createDataFrame(made_up_texts(600, 1), "doc_id long, text string, toxic int")
    marks = rows.select("doc_id", "toxic").union(spark.createDataFrame([(None, 1), (3, None), (10_000, 1)], "a long, b int"))
    return toxicity.fit_toxicity(rows.select("doc_id", "text"), marks)


def test_held_out_texts_are_told_apart(spark, model):
    unseen = spark.createDataFrame(made_up_texts(300, 2), "doc_id long, text string, toxic int")
    rows = toxicity.score_toxicity(unseen, model).collect()
    right = sum((r.toxicity >= 0.3) == (r.toxic == 1) for r in rows)
    assert right >= 0.97 * len(rows)


@pytest.mark.parametrize("noisy, plain", [("1d10t", "idiot"), ("m 0 r o n", "moron"), ("m.o.r.o.n", "moron"), ("scuuuum", "scum"), ("$cum", "scum")])
def test_disguised_words_are_restored(model, noisy, plain):
    assert model.decode(noisy) == plain
    assert model.score(f"the an or {noisy} anti") >= 0.3


@pytest.mark.parametrize("noisy, plain", [
    ("!diot", "idiot"), ("*diot!", "idiot"), ("! d i o t", "idiot"), ("$ c u m", "scum"), ("i d ! o t", "idiot"),
    ("m   o   r   o   n", "moron"), ("m\no\nr\no\nn", "moron"), ("idioot", "idiot"), ("scuum", "scum")])
def test_signs_gaps_and_doubled_letters_reach_the_decoder(model, noisy, plain):
    # Made-up disguises of the insults that the model has learned.
    assert plain in model.restored_words(f"the an or {noisy} anti")
    assert model.score(f"the an or {noisy} anti") >= 0.3


def test_words_as_written_count_too(model):
    assert {"trees", "idiot"} <= model.restored_words("Trees! idiot!! (idiot)")


def test_odd_texts_have_scores(spark, model):
    texts = [None, "", " ", "1" * 30_000, "a " * 30_000, "ßüé", "idiot " * 50_000]
    rows = toxicity.score_toxicity(spark.createDataFrame([(t, "old") for t in texts], "text string, toxicity string"), model).collect()
    assert all(0 <= r.toxicity <= 1 for r in rows) and sum(r.toxicity >= 0.3 for r in rows) == 1


def test_labels_of_one_kind_and_no_labels(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    for marks, expected in (([], 0.0), ([(1, 0)], 0.0), ([(1, 1)], 1.0)):
        fitted = toxicity.fit_toxicity(docs, spark.createDataFrame(marks, "doc_id long, toxic int"))
        assert fitted.score("anything") == pytest.approx(expected, abs=1e-6)
    assert toxicity.score_toxicity(docs.limit(0), fitted).count() == 0


def test_rare_words_count_among_very_many_features(spark):
    # Made up: 70,000 words that all texts have, and an insult in a few of them.
    letters = "bcdfghjklmnpqrstvwxz"
    common = " ".join("".join(w) for w in itertools.islice(itertools.product(letters, repeat=4), 70_000))
    rows = [(i, common + (" idiot" if i < 4 else " friend"), int(i < 4)) for i in range(12)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    fitted = toxicity.fit_toxicity(frame.select("doc_id", "text"), frame.select("doc_id", "toxic"))
    assert fitted.score("idiot") > 0.5 > fitted.score("friend")


def test_words_too_rare_for_a_weight_stay_out_of_the_fit(spark, monkeypatch):
    from pyspark.ml.classification import LogisticRegression

    frame = spark.createDataFrame(made_up_texts(600, 1), "doc_id long, text string, toxic int")
    sizes, fit = [], LogisticRegression.fit
    monkeypatch.setattr(LogisticRegression, "fit", lambda self, rows: sizes.append(rows.first()["vector"].size) or fit(self, rows))
    monkeypatch.setattr(toxicity, "PENALTY", 0.01)  # no weight for words of six texts or fewer
    few, many = (toxicity.fit_toxicity(frame.select("doc_id", "text"), frame.select("doc_id", "toxic"), min_texts=n) for n in (1, 7))
    assert sizes[0] == sizes[1]
    assert few.words == pytest.approx(many.words) and few.words["idiot"] > 0


def test_texts_are_counted_a_thousand_at_a_time(spark, monkeypatch):
    count, key = toxicity._ngrams, "spark.sql.execution.arrow.maxRecordsPerBatch"

    def checked(batches):
        def few():
            for batch in batches:
                assert batch.num_rows <= 1000
                yield batch
        return count(few())
    monkeypatch.setattr(toxicity, "_ngrams", checked)
    before = spark.conf.get(key)
    toxicity.character_costs(spark.range(3000).selectExpr("string(id) AS text").coalesce(1))
    assert spark.conf.get(key) == before


def test_no_word_in_enough_texts(spark):
    docs = spark.createDataFrame([(1, "abc"), (2, "def"), (3, "ghi")], "doc_id long, text string")
    fitted = toxicity.fit_toxicity(docs, spark.createDataFrame([(1, 1), (2, 0), (3, 0)], "doc_id long, toxic int"))
    assert fitted.score("abc") == fitted.score("xyz") == pytest.approx(1 / 3)


def test_decoder_finds_the_cheapest_of_all_readings(model):
    for noisy in ("1d10t", "m0r0n", "$c4m", "b3st", "t1l7", "0h", "a5k"):
        ways = [[(c, 0.0)] if c.isalpha() else
                [(" ", toxicity.KEEP_SIGN)] + [(x, toxicity.DISGUISE) for x in toxicity.LOOKALIKES[c]]
                + ([] if c.isalnum() else [("", toxicity.SPREAD)]) for c in noisy]

        def cost(reading):
            codes, total = [0] * toxicity.ORDER, sum(price for _, price in reading)
            for letter in "".join(letter for letter, _ in reading) + " ":
                codes = [*codes[1:], 0 if letter == " " else ord(letter) - 96]
                total += model.costs[sum(c * toxicity.SYMBOLS ** i for i, c in enumerate(reversed(codes)))]
            return total
        best = min(itertools.product(*ways), key=cost)
        assert model.decode(noisy) == "".join(letter for letter, _ in best)


def test_pipeline_on_a_small_corpus(spark, root):
    import corpus_pipeline
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:4]:
        before, docs = docs, stage(spark, docs, root).cache()
        assert docs.columns == before.columns
        assert 0 < docs.count() <= before.count(), name
    assert docs.where("n_chars <> length(text)").count() == 0
    mixed = corpus_pipeline.STAGES[4][1](spark, docs, root)
    assert mixed.columns == [*docs.columns, "epoch"] and mixed.count() > 0


def test_pipeline_keeps_other_columns_and_takes_odd_rows(spark, root):
    import corpus_pipeline
    base = tempfile.mkdtemp(prefix="corpus-")
    docs = spark.read.parquet(f"{root}/documents.parquet").where("doc_id % 5 = 0")
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{root}/{name}.parquet").write.parquet(f"{base}/{name}.parquet")
    extra = ["found", "toxicity", "n_lines", "n_dropped", "row"]
    marked = docs.selectExpr("*", *[f"if(doc_id >= 0, '{c}', null) AS {c}" for c in extra])
    nothing = spark.createDataFrame([(None,) * len(marked.columns)] * 2, marked.schema)
    marked.union(marked.limit(20)).union(nothing).write.parquet(f"{base}/documents.parquet")
    got = corpus_pipeline.run(spark, base)
    assert got.columns == [*marked.columns, "epoch"] and got.count() > 0
    kept = got.where("doc_id is not null")
    assert [tuple(r) for r in kept.select(*extra).distinct().collect()] == [tuple(extra)]
    assert kept.groupBy("doc_id", "epoch").count().where("count > 1").isEmpty()
    marked.limit(0).write.mode("overwrite").parquet(f"{base}/documents.parquet")
    assert corpus_pipeline.run(spark, base).count() == 0
