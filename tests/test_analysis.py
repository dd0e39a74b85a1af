import math

import numpy as np
import pytest
from flowlab.plans import analysis
from tests.conftest import assert_same

CASES = [
    (analysis.discrete_column_stats, analysis.DISCRETE_COLUMN_STATS_SQL),
    (analysis.discrete_correlation_matrix, analysis.DISCRETE_CORRELATION_MATRIX_SQL),
    (analysis.label_correlations, analysis.LABEL_CORRELATIONS_SQL),
    (analysis.approx_label_correlations, analysis.APPROX_LABEL_CORRELATIONS_SQL),
    (analysis.select_by_correlation, analysis.SELECT_BY_CORRELATION_SQL),
    (analysis.screen_correlation_file, analysis.SCREEN_CORRELATION_FILE_SQL),
    (analysis.describe_continuous, analysis.DESCRIBE_CONTINUOUS_SQL),
    (analysis.max_abs_scale_rates, analysis.MAX_ABS_SCALE_RATES_SQL),
    (analysis.rate_density, analysis.RATE_DENSITY_SQL),
    (analysis.cardinality_screen, analysis.CARDINALITY_SCREEN_SQL),
    (analysis.index_categories, analysis.INDEX_CATEGORIES_SQL),
    (analysis.standardize_pixels, analysis.STANDARDIZE_PIXELS_SQL),
    (analysis.one_hot_labels, analysis.ONE_HOT_LABELS_SQL),
    (analysis.name_image_labels, analysis.NAME_IMAGE_LABELS_SQL),
    (analysis.pixel_array_functions, analysis.PIXEL_ARRAY_FUNCTIONS_SQL),
    (analysis.min_max_scale_ages, analysis.MIN_MAX_SCALE_AGES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, duck, root, job, sql):
    assert_same(job(spark, root), duck, sql, approx=1e-6)


def test_chi_square_against_numpy(spark, duck, root):
    got = {r["feature"]: r for r in analysis.chi_square_categories(spark, root).collect()}
    assert set(got) == {"srcip", "dstip", "proto", "state", "service"}
    from flowlab.plans.profile import CLEAN_ATTACK_SQL
    for f in got:
        fx = f if f != "service" else "CASE WHEN service = '-' THEN 'unused' ELSE service END"
        rows = duck.execute(f"SELECT {fx} AS a, {CLEAN_ATTACK_SQL} AS b, count(*) FROM netflows "
                            f"WHERE {f} IS NOT NULL GROUP BY 1, 2").fetchall()
        ra = sorted({r[0] for r in rows}); rb = sorted({r[1] for r in rows})
        m = np.zeros((len(ra), len(rb)))
        for a, b, n in rows:
            m[ra.index(a), rb.index(b)] = n
        e = m.sum(1, keepdims=True) * m.sum(0, keepdims=True) / m.sum()
        stat = ((m - e) ** 2 / e).sum()
        assert abs(got[f]["statistic"] - stat) <= 1e-6 * max(1, stat)
        assert got[f]["degrees_of_freedom"] == (len(ra) - 1) * (len(rb) - 1)
        assert 0.0 <= got[f]["p_value"] <= 1.0


def test_index_ties_alphabetical(spark):
    from flowlab.operators.features import index_categories
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",), (None,)], "v string")
    got = {r["v"]: r["v_index"] for r in index_categories(df, ["v"]).collect()}
    assert got == {"c": 0.0, "a": 1.0, "b": 2.0, None: 3.0}


def test_standard_scale_training_moments(spark, root):
    rows = analysis.standard_scale_features(spark, root).where("split = 'train'")
    arr = np.array([r["scaled"] for r in rows.collect()])
    assert np.allclose(arr.mean(0), 0, atol=1e-9)
    sd = arr.std(0, ddof=1)
    assert np.all((np.abs(sd - 1) < 1e-9) | (sd == 0))


def test_pca_against_numpy(spark, root):
    scaled = analysis.standard_scale_features(spark, root)
    pcs = analysis.pca_components(spark, root)
    train_rows = scaled.where("split = 'train'").collect()
    s = {r["flow_id"]: r["scaled"] for r in train_rows}
    x = np.array([r["scaled"] for r in train_rows])  # repeats included
    cov = np.cov(x, rowvar=False)
    w, v = np.linalg.eigh(cov)
    v = v[:, np.argsort(w)[::-1][:5]]
    for j in range(5):
        i = np.argmax(np.abs(v[:, j]))
        v[:, j] *= np.sign(v[i, j])
    got = {r["flow_id"]: r["pc"] for r in pcs.where("split = 'train'").collect()}
    for fid in list(s)[:50]:
        assert np.allclose(np.array(got[fid]), np.array(s[fid]) @ v, atol=1e-6)
    var = np.array(list(got.values())).var(0)
    assert var[0] == var.max()


def test_l2_normalize(spark, root):
    rows = analysis.l2_normalize_pixels(spark, root).collect()
    assert rows
    r = rows[0]
    from flowlab.sources.tables import read_table
    img = read_table(spark, root, "images").where(f"image_id = {r['image_id']}").first()
    a = np.array(img["pixels"], dtype=float).reshape(img["height"], img["width"], img["channels"])
    n = np.sqrt((a ** 2).sum(axis=0, keepdims=True))
    expected = np.where(n == 0, 0.0, a / np.where(n == 0, 1, n)).reshape(-1)
    assert np.allclose(np.array(r["pixels"]), expected)
