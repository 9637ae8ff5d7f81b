import numpy as np
import pytest

from sparklab.plans import points as plans

from .oracle import assert_same

CASES = [
    (plans.points_column_summary, plans.POINTS_COLUMN_SUMMARY_SQL),
    (plans.points_matrix_shape, plans.POINTS_MATRIX_SHAPE_SQL),
    (plans.points_entries_transposed, plans.POINTS_ENTRIES_TRANSPOSED_SQL),
    (plans.points_matrix_multiply, plans.POINTS_MATRIX_MULTIPLY_SQL),
    (plans.points_tile_products, plans.POINTS_TILE_PRODUCTS_SQL),
    (plans.points_column_similarities, plans.POINTS_COLUMN_SIMILARITIES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), sql, data_dir)


def _dense(spark, data_dir):
    rows = plans.dense_points(spark, data_dir).orderBy("point_id").collect()
    return rows, np.array([r.x for r in rows])


def test_correlation_matches_numpy(spark, small_dir):
    rows, x = _dense(spark, small_dir)
    got = {(r.i, r.j): r for r in plans.points_correlation_matrix(spark, small_dir).collect()}
    ref = np.corrcoef(x, rowvar=False)
    ranks = np.column_stack([_average_ranks(x[:, c]) for c in range(x.shape[1])])
    rref = np.corrcoef(ranks, rowvar=False)
    for (i, j), r in got.items():
        if np.std(x[:, i]) == 0 or np.std(x[:, j]) == 0:
            assert r.pearson is None
            continue
        assert r.pearson == pytest.approx(ref[i, j], abs=1e-9)
        assert r.spearman == pytest.approx(rref[i, j], abs=1e-9)


def _average_ranks(v):
    order = np.argsort(v, kind="mergesort")
    ranks = np.empty(len(v))
    sv = v[order]
    i = 0
    while i < len(v):
        j = i
        while j + 1 < len(v) and sv[j + 1] == sv[i]:
            j += 1
        ranks[order[i:j + 1]] = (i + j) / 2 + 1
        i = j + 1
    return ranks


def test_svd_reconstructs(spark, small_dir):
    rows, x = _dense(spark, small_dir)
    sig = [r.sigma for r in sorted(plans.points_svd(spark, small_dir).collect(), key=lambda r: r["index"])]
    ref = np.linalg.svd(x, compute_uv=False)[:5]
    assert sig == pytest.approx(list(ref), rel=1e-8)
    u = {r.point_id: r.u for r in spark.table("points_svd_u").collect()}
    v = np.array([r.v for r in sorted(spark.table("points_svd_v").collect(), key=lambda r: r.dim)])
    uu = np.array([u[r.point_id] for r in rows])
    approx = uu @ np.diag(sig) @ v.T
    uf, sf, vf = np.linalg.svd(x, full_matrices=False)
    best = uf[:, :5] @ np.diag(sf[:5]) @ vf[:5]
    assert np.allclose(approx, best, atol=1e-6)
    assert np.allclose(uu.T @ uu, np.eye(5), atol=1e-6)


def test_pca_projection(spark, small_dir):
    rows, x = _dense(spark, small_dir)
    got = {r.point_id: r.projection for r in plans.points_pca(spark, small_dir).collect()}
    cov = np.cov(x, rowvar=False)
    vals, vecs = np.linalg.eigh(cov)
    top = vecs[:, np.argsort(vals)[::-1][:3]]
    proj = x @ top
    mine = np.array([got[r.point_id] for r in rows])
    for c in range(3):
        assert np.allclose(np.abs(mine[:, c]), np.abs(proj[:, c]), atol=1e-6)
    comps = sorted(spark.table("points_pca_components").collect(), key=lambda r: r.component)
    assert [c.variance for c in comps] == pytest.approx(sorted(vals)[::-1][:3], rel=1e-6)


def test_sampled_similarities_close(spark, small_dir):
    exact = {(r.i, r.j): r.cosine for r in plans.points_column_similarities(spark, small_dir).collect()}
    est = plans.points_column_similarities_sampled(spark, small_dir).collect()
    got = {(r.i, r.j): r.cosine for r in est}
    assert len(got) == len(est)
    for pair, c in exact.items():
        if abs(c) >= 0.1:
            assert pair in got
            assert got[pair] == pytest.approx(c, rel=0.2)


def _accuracy(rows, label, pred):
    return sum(1 for r in rows if r[label] == r[pred]) / len(rows)


def _majority(rows, label):
    from collections import Counter
    return Counter(r[label] for r in rows).most_common(1)[0][1] / len(rows)


@pytest.mark.parametrize("job,label,pred", [
    (plans.points_decision_tree, "label", "prediction"),
    (plans.points_random_forest, "label", "prediction"),
    (plans.points_gbt_binary, "y", "prediction"),
    (plans.points_indexed_gbt, "y", "predicted_y"),
    (plans.points_multinomial, "label", "prediction"),
])
def test_classifiers_beat_majority(spark, small_dir, job, label, pred):
    rows = job(spark, small_dir).collect()
    assert rows
    assert _accuracy(rows, label, pred) > _majority(rows, label)


def test_logistic_laws(spark, small_dir):
    rows = plans.points_logistic(spark, small_dir).collect()
    assert all(0 <= r.probability <= 1 and r.prediction == int(r.probability > 0.5) for r in rows)
    saved = {r.point_id: r.probability for r in plans.points_saved_model_scoring(spark, small_dir).collect()}
    assert all(saved[r.point_id] == pytest.approx(r.probability, abs=1e-12) for r in rows)


def test_svm_and_mlp_laws(spark, small_dir):
    svm = plans.points_linear_svm(spark, small_dir).collect()
    assert all(r.prediction == int(r.margin > 0) for r in svm)
    mlp = plans.points_mlp(spark, small_dir).collect()
    acc = _accuracy(mlp, "label", "prediction")
    assert all(r.accuracy == pytest.approx(acc) for r in mlp)


@pytest.mark.parametrize("job,table", [(plans.points_kmeans, "points_kmeans_centres"),
                                       (plans.points_bisecting_kmeans, "points_bisecting_centres")])
def test_clusters_cost(spark, small_dir, job, table):
    rows, x = _dense(spark, small_dir)
    got = {r.point_id: r for r in job(spark, small_dir).collect()}
    centres = np.array([r.centre for r in sorted(spark.table(table).collect(), key=lambda r: r.cluster)])
    cost = sum(float(np.sum((x[k] - centres[got[r.point_id].cluster]) ** 2)) for k, r in enumerate(rows))
    any_row = next(iter(got.values()))
    assert any_row.cost == pytest.approx(cost, rel=1e-6)
    if job is plans.points_kmeans:
        for k, r in enumerate(rows):
            d = ((centres - x[k]) ** 2).sum(axis=1)
            assert d[got[r.point_id].cluster] <= d.min() + 1e-9


def test_indexed_gbt_importances(spark, small_dir):
    plans.points_indexed_gbt(spark, small_dir).collect()
    imp = [r.importance for r in spark.table("points_gbt_importances").collect()]
    assert len(imp) == 20 and all(v >= 0 for v in imp) and sum(imp) == pytest.approx(1.0)


def test_variance_of_large_close_values(spark):
    from sparklab.operators.matrix import column_stats
    values = [1e8, 1e8 + 1, 1e8, 1e8 + 1]
    entries = spark.createDataFrame([(i, 0, v) for i, v in enumerate(values)] + [(0, 1, 3.0)], "i long, j int, value double")
    got = {r.dim: r for r in column_stats(entries, 4, 3).collect()}
    assert got[0].variance == pytest.approx(1 / 3) and got[0]["mean"] == 1e8 + 0.5
    assert (got[1].variance, got[1]["mean"], got[2].variance) == pytest.approx((2.25, 0.75, 0.0))


def test_tiles_match_numpy(spark):
    from sparklab.operators.tiles import from_tiles, multiply_tiles, to_tiles, transpose_tiles
    draw = np.random.default_rng(6)
    a = np.where(draw.random((23, 9)) < 0.4, draw.integers(1, 9, (23, 9)), 0).astype(float)
    b = np.where(draw.random((9, 31)) < 0.4, draw.integers(1, 9, (9, 31)), 0).astype(float)

    def tiled(m):
        return to_tiles(spark.createDataFrame([(int(i), int(j), float(m[i, j])) for i, j in zip(*np.nonzero(m))],
                                              "i bigint, j bigint, value double"), 4)

    def plain(entries, shape):
        out = np.zeros(shape)
        for r in entries.collect():
            assert out[r.i, r.j] == 0
            out[r.i, r.j] = r.value
        return out

    assert max(len(r.value) for r in tiled(a).collect()) <= 16
    assert (plain(from_tiles(transpose_tiles(tiled(a)), 4), (9, 23)) == a.T).all()
    assert (plain(multiply_tiles(tiled(a), tiled(b), 4), (23, 31)) == a @ b).all()
