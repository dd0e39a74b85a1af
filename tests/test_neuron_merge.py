import os
import tempfile

import numpy as np

from flowlab.plans import neuron
from tests.conftest import assert_same


def test_score_neuron(spark, duck, root):
    assert_same(neuron.score_logistic_neuron(spark, root), duck, neuron.SCORE_LOGISTIC_NEURON_SQL)


def test_training_matches_numpy(spark, duck, root):
    got = neuron.logistic_neuron_training(spark, root, epochs=5).orderBy("epoch").collect()
    x = np.array(duck.execute("WITH " + neuron.NEURON_INPUTS_SQL + " SELECT x0, x1, x2, y FROM i").fetchall(),
                 dtype=float)
    X, y = x[:, :3], x[:, 3]
    w, b = np.array([0.1, 0.1, 0.1]), 0.5
    for r in got:
        p = 1 / (1 + np.exp(-(X @ w + b)))
        q = np.clip(p, 1e-7, 1 - 1e-7)
        loss = np.mean(-(y * np.log10(q) + (1 - y) * np.log10(1 - q)))
        w = w + 0.01 * ((y - p)[:, None] * X).mean(0)
        b = b + 0.01 * (y - p).mean()
        assert abs(r["loss"] - loss) < 1e-12
        assert np.allclose([r["w0"], r["w1"], r["w2"], r["bias"]], [*w, b], atol=1e-12)
