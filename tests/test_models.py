"""Laws of the operators without a SQL reference: models, panels, calendar, keys,
text rules and the skew-aware join."""

from __future__ import annotations

import datetime

import numpy as np
import pytest
from compare import rows_of
from pyspark.sql import functions as F

from comptoir.functions.text import clean_text, title_case
from comptoir.operators import forecast, keys, segmentation, warehouse


def _points(spark, coords, clusters=None):
    rows = [(i + 1, float(x), float(y)) for i, (x, y) in enumerate(coords)]
    z = spark.createDataFrame(rows, "ID_Client long, a double, b double")
    cl = None
    if clusters is not None:
        cl = spark.createDataFrame([(i + 1, c) for i, c in enumerate(clusters)], "ID_Client long, Cluster int")
    return z, cl


def _brute_silhouette(x, labels):
    n = len(x)
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(-1))
    s = np.zeros(n)
    for i in range(n):
        own = labels == labels[i]
        if own.sum() <= 1:
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, labels == c].mean() for c in set(labels) if c != labels[i])
        s[i] = (b - a) / max(a, b)
    return s.mean()


def test_silhouette_is_euclidean_not_squared(spark):
    coords = [(1, 2), (2, 1), (3, 5), (8, 9), (9, 7), (6, 6)]
    z, cl = _points(spark, coords, [0, 0, 0, 1, 1, 1])
    score = segmentation.silhouette(z, cl, ["a", "b"])
    assert score == pytest.approx(0.560105, abs=1e-6)
    sampled = segmentation.silhouette(z, cl, ["a", "b"], sample_size=100)
    assert sampled == pytest.approx(score, abs=1e-12)


def test_silhouette_matches_brute_force_with_singleton(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(60, 2))
    labels = np.array([i % 3 for i in range(59)] + [3])   # cluster 3 has one member
    z, cl = _points(spark, x.tolist(), labels.tolist())
    score = segmentation.silhouette(z, cl, ["a", "b"])
    assert score == pytest.approx(_brute_silhouette(x, labels), abs=1e-9)


def test_silhouettes_in_small_blocks_match_brute_force(spark):
    rng = np.random.default_rng(8)
    x = rng.normal(size=(90, 2))
    labels = {2: np.arange(90) % 2, 3: (x[:, 0] > 0).astype(int) + (x[:, 1] > 0), 4: np.zeros(90, dtype=int)}
    z, _ = _points(spark, x.tolist())
    clusterings = {k: _points(spark, x.tolist(), v.tolist())[1] for k, v in labels.items()}
    scores = segmentation.silhouettes(z, clusterings, ["a", "b"], block_rows=13)
    assert scores[4] is None
    assert [scores[k] for k in (2, 3)] == pytest.approx([_brute_silhouette(x, labels[k]) for k in (2, 3)], abs=1e-9)


def test_distances_are_summed_for_both_blocks_at_once():
    rng = np.random.default_rng(4)
    x, y = rng.normal(size=(300, 3)), rng.normal(size=(700, 3))
    of_x, of_y = (segmentation._members(rng.integers(0, 2, (n, 1)), [2]) for n in (300, 700))
    distances = np.sqrt(((x[:, None] - y[None]) ** 2).sum(axis=2))
    to_y, to_x = segmentation._both_distance_sums(x, y, of_x, of_y)
    assert np.allclose(to_y, distances @ of_y) and np.allclose(to_x, distances.T @ of_x)


def test_kmeans_recovers_planted_clusters(spark):
    rng = np.random.default_rng(1)
    centres = [(0, 0), (10, 10), (0, 10)]
    coords = [tuple(np.array(centres[i % 3]) + rng.normal(scale=0.3, size=2)) for i in range(90)]
    z, _ = _points(spark, coords)
    vectors = segmentation.feature_vectors(z, ["a", "b"])
    model, _ = segmentation.fit_kmeans(vectors, 3, starts=3)
    got = dict(rows_of(segmentation.assign_clusters(model, vectors)))
    # Points of one blob share a cluster, numbered by their smallest id.
    assert [got[i + 1] for i in range(3)] == [0, 1, 2]
    assert all(got[i + 1] == i % 3 for i in range(90))
    # Each point's own cluster mean is a nearest cluster mean.
    x = np.array(coords)
    lab = np.array([got[i + 1] for i in range(90)])
    means = np.array([x[lab == c].mean(axis=0) for c in range(3)])
    dist = ((x[:, None, :] - means[None]) ** 2).sum(-1)
    assert (dist[np.arange(90), lab] <= dist.min(axis=1) + 1e-12).all()


def test_kmeans_starts_share_their_passes(spark):
    # Three tight groups of points, and one point far away that each start must find.
    rng = np.random.default_rng(4)
    coords = [tuple(np.array([(0, 0), (9, 9), (0, 9)][i % 3]) + rng.normal(scale=0.1, size=2)) for i in range(300)] + [(500.0, 500.0)]
    z, _ = _points(spark, coords)
    vectors = segmentation.feature_vectors(z, ["a", "b"])
    spark.sparkContext.setJobGroup("kmeans-starts", "")
    try:
        centres, cost = segmentation.fit_kmeans(vectors, 4, starts=20)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    x = np.array(coords)
    assert cost == pytest.approx(((x[:, None, :] - centres) ** 2).sum(-1).min(axis=1).sum())
    assert cost < 10 and [500.0, 500.0] in centres.tolist()
    assert 0 < len(spark.sparkContext.statusTracker().getJobIdsForGroup("kmeans-starts")) < 60


def test_pca_matches_eigendecomposition(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(200, 3)) @ np.array([[3, 0, 0], [1, 1, 0], [0, 0.2, 0.5]])
    x = (x - x.mean(0)) / x.std(0)
    z = spark.createDataFrame([(i, *map(float, r)) for i, r in enumerate(x)], "ID_Client long, a double, b double, c double")
    axes = segmentation.principal_axes(z, ["a", "b", "c"])
    vals, vecs = np.linalg.eigh(np.cov(x.T))
    top = vecs[:, np.argsort(vals)[::-1][:2]]
    for j in range(2):
        v = top[:, j] * np.sign(top[np.argmax(np.abs(top[:, j])), j])
        assert np.allclose(axes[:, j], v, atol=1e-6)
    coords = segmentation.pca_coordinates(z, spark.createDataFrame([(i, 0) for i in range(200)],
                                                                  "ID_Client long, Cluster int"), ["a", "b", "c"])
    pcs = np.array([(r["PC1"], r["PC2"]) for r in coords.collect()])
    assert abs(pcs[:, 0].mean()) < 1e-9 and pcs[:, 0].var() >= pcs[:, 1].var()


def _monthly(spark, rows):
    return spark.createDataFrame([(c, datetime.date(2023, m, 1), n) for c, m, n in rows],
                                 "ID_Client long, YearMonth date, Tx_Month_Count long")


def test_training_panel_skips_gaps_and_keeps_target_in_mean(spark):
    panel = rows_of(forecast.training_panel(_monthly(spark, [(1, 1, 2), (1, 3, 1), (1, 6, 1), (2, 1, 5), (2, 2, 5)])))
    assert len(panel) == 1
    c, ym, n, lag1, roll, target = panel[0]
    assert (c, ym, lag1, target) == (1, datetime.date(2023, 6, 1), 1.0, 1.0)
    assert roll == pytest.approx(4 / 3)


def test_next_month_panel_zero_fills_and_leads(spark):
    rows = rows_of(forecast.next_month_panel(_monthly(spark, [(1, 1, 2), (1, 3, 1), (2, 4, 1)])).orderBy("YearMonth"))
    # Customer 1 spans January to April (the latest month of all activity).
    assert [(r[1].month, r[2], r[3], r[5]) for r in rows if r[0] == 1] == [(3, 1, 0.0, 0.0), (4, 0, 1.0, None)]
    assert [r for r in rows if r[0] == 2] == []


@pytest.mark.parametrize("months, expected", [(2, (1, 1)), (3, (1, 2)), (4, (1, 3)), (5, (2, 3))])
def test_temporal_split_rules(spark, months, expected):
    panel = _monthly(spark, [(1, m, 1) for m in range(1, months + 1)])
    splits = [s for _, s in forecast.split_months(panel)]
    assert (splits.count("train"), splits.count("test")) == expected


def test_temporal_split_needs_two_months(spark):
    with pytest.raises(forecast.InsufficientData):
        forecast.split_months(_monthly(spark, [(1, 1, 1)]))
    three = _monthly(spark, [(1, m, 1) for m in (1, 2, 3)])
    with pytest.raises(forecast.InsufficientData):
        forecast.split_months(three, min_months=4)


def test_risk_threshold_and_r2_edges(spark):
    preds = spark.createDataFrame([(1, 1.0), (2, 1.01)], "ID_Client long, Pred_Next_Month_Tx double")
    assert dict((r[0], r[2]) for r in rows_of(forecast.inactivity_risk(preds))) == {1: "Eleve", 2: "Normal"}
    perfect = spark.createDataFrame([(1, datetime.date(2023, 1, 1), 2.0, 2.0)],
                                    "ID_Client long, YearMonth date, Target double, Pred double")
    off = spark.createDataFrame([(1, datetime.date(2023, 1, 1), 2.0, 3.0)],
                                "ID_Client long, YearMonth date, Target double, Pred double")
    assert rows_of(forecast.model_kpis(perfect))[0][1] == 1.0
    assert rows_of(forecast.model_kpis(off))[0][1] == 0.0


def test_forest_predictions_stay_in_training_range(spark):
    rng = np.random.default_rng(5)
    rows = []
    for i in range(300):
        lag = float(rng.integers(1, 6))
        target = float(lag + rng.integers(0, 2))
        rows.append((i, datetime.date(2023, 1 + i % 12, 1), lag, (lag + target) / 2, target))
    train = spark.createDataFrame(rows, "ID_Client long, YearMonth date, Lag1 double, RollMean3 double, Target double")
    model = forecast.fit_forest(train, trees=20)
    scored = {r[0]: r[3] for r in rows_of(forecast.forest_predictions(model, train))}
    targets = [r[4] for r in rows]
    assert len(scored) == len(rows)
    assert all(min(targets) <= p <= max(targets) for p in scored.values())
    by_features = {}
    for c, ym, lag, roll, t in rows:
        by_features.setdefault((lag, roll), set()).add(round(scored[c], 12))
    assert all(len(v) == 1 for v in by_features.values())
    imp = rows_of(forecast.feature_importances(model, spark))
    assert sum(v for _, v in imp) == pytest.approx(1.0)


def test_calendar_parts(spark):
    cal = warehouse.calendar_dim(spark)
    assert cal.count() == 1826 and cal.where("IsWeekend = 1").count() == 521
    got = {r["Date_calendrier"].isoformat(): (r["Week"], r["DayOfWeek"]) for r in cal.collect()}
    expected = {"2023-01-01": (1, 1), "2023-12-31": (53, 1), "2024-02-29": (9, 5), "2027-01-01": (1, 6),
                "2027-01-03": (2, 1)}
    assert {d: got[d] for d in expected} == expected
    first = cal.where("ID_Date = 20230101").first()
    assert (first["DayName"], first["MonthName"]) == ("Sunday", "January")


def test_surrogate_keys_survive_reloads_and_absences(spark):
    def load(rows, register):
        members = spark.createDataFrame(rows, "ID long, v string")
        register = keys.extend_register(members, "ID", "rowid", register)
        return register, sorted(rows_of(keys.with_keys(members, "ID", "rowid", register).select("ID", "rowid", "v")))

    register, dim = load([(5, "a"), (9, "b")], None)
    assert dim == [(5, 1, "a"), (9, 2, "b")]
    register, dim = load([(5, "a2"), (12, "d")], register)   # 9 is absent, and 12 doesn't get its key
    assert dim == [(5, 1, "a2"), (12, 3, "d")]
    register, dim = load([(2, "c"), (5, "a2"), (9, "b")], register)
    assert dim == [(2, 4, "c"), (5, 1, "a2"), (9, 2, "b")]


def test_distributed_numbering_equals_sorted_order(spark):
    df = spark.range(0, 20000).selectExpr("(id * 7919) % 20011 AS k").repartition(13)
    numbered = keys.with_positions(df, ["k"], "pos", start=1)
    got = sorted((r["pos"], r["k"]) for r in numbered.collect())
    assert [k for _, k in got] == sorted(k for _, k in got)
    assert [p for p, _ in got] == list(range(1, 20001))


def test_lookup_splits_hot_keys(spark):
    fact = spark.createDataFrame([(i, 1 if i % 3 else i % 50) for i in range(3000)] + [(9999, None)],
                                 "id long, k long")
    dim = spark.createDataFrame([(k, f"v{k}") for k in range(40)], "k long, v string")
    expected = sorted(rows_of(fact.join(dim, "k", "left").select("id", "k", "v")))
    assert 1 in warehouse.hot_keys(fact, "k", hot_share=0.1, fraction=0.5)
    got = sorted(rows_of(warehouse.lookup(fact, dim, "k", max_broadcast_rows=0, hot_share=0.1)
                         .select("id", "k", "v")))
    assert got == expected


def test_text_rules(spark):
    # Made-up city and country spellings for the test.
    df = spark.createDataFrame([("aix-en-PROVENCE",), ("côte d'ivoire",), ("SAINT-ÉTIENNE",),
                                ("\t Paris  \n",), ("   ",)], "s string")
    got = [r[0] for r in df.select(title_case(clean_text(F.col("s")))).collect()]
    assert got == ["Aix-En-Provence", "Côte D'Ivoire", "Saint-Étienne", "Paris", None]


def test_only_white_space_at_the_edges_is_stripped(spark):
    spaces = "\t\n\x0b\f\r \x1c\x1d\x1e\x1f\x85\xa0\u1680\u2000\u200a\u2028\u2029\u202f\u205f\u3000"
    df = spark.createDataFrame([(f"{spaces}a{spaces}b{spaces}",), ("\u200bc\u180e",), (spaces,), (None,)], "s string")
    assert [r[0] for r in df.select(clean_text("s")).collect()] == [f"a{spaces}b", "\u200bc\u180e", None, None]
    plan = df.select(clean_text("s"))._jdf.queryExecution().toString()
    assert "regexp" not in plan


def test_kmeans_settles_customers_far_from_borders(spark, monkeypatch):
    # With few border customers a task, most are settled between passes; the fits must end as plain Lloyd iterations do.
    rng = np.random.default_rng(6)
    x = rng.normal(size=(3000, 2)) * [3.0, 1.0]
    z, _ = _points(spark, [tuple(p) for p in x])
    vectors = segmentation.feature_vectors(z, ["a", "b"])
    plain = segmentation.fit_kmeans(vectors, 3, starts=4)
    monkeypatch.setattr(segmentation, "KMEANS_BORDER", 800)
    centres, cost = segmentation.fit_kmeans(vectors, 3, starts=4)
    assert np.allclose(centres, plain[0]) and cost == pytest.approx(plain[1])
    own = ((x[:, None] - centres) ** 2).sum(-1).argmin(axis=1)
    assert np.allclose(centres, [x[own == j].mean(axis=0) for j in range(3)])
