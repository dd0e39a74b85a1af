from flowlab.plans import models, search


def test_halving_nearly_reaches_the_full_grid_with_fewer_rows(spark, root):
    with models.persisted(models.model_input(spark, root)) as rows:
        train, _ = models.binary_sets(rows)
        found, full = search.halve_lr(train), models.tune_lr(train)
    assert found.visited < 0.5
    assert found.share[found.best] == 1.0
    assert found.metrics[found.best] >= max(full.metrics) - 0.005
    assert abs(found.metrics[found.best] - full.metrics[found.best]) < 1e-9


def test_attack_search_lists_every_candidate_once(spark, root, monkeypatch):
    monkeypatch.setattr(models, "RF_GRID", dict(numTrees=[2, 5], maxDepth=[2, 5]))
    rows = search.search_attack_classifier(spark, root).collect()
    assert [(r["num_trees"], r["max_depth"]) for r in rows] == [(2, 2), (2, 5), (5, 2), (5, 5)]
    assert [r["row_share"] for r in rows if r["chosen"]] == [1.0]
