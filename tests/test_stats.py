"""Kernel densities against a direct evaluation of the formula."""

import math

import numpy as np
import pytest

from biomecast.operators import stats


def _density_by_hand(scores, pair_scores, points):
    n = len(scores)
    q1, q3 = np.percentile(scores, [25, 75])
    sd = float(np.std(scores, ddof=1))
    iqr = q3 - q1
    h = 0.9 * (min(sd, iqr / 1.34) if iqr > 0 else sd) * n ** -0.2
    lo, hi = min(pair_scores), max(pair_scores)
    out = []
    for p in range(1, points + 1):
        x = lo + (p - 1) * (hi - lo) / (points - 1)
        out.append((x, sum(math.exp(-0.5 * ((x - s) / h) ** 2) for s in scores) / (math.sqrt(2 * math.pi) * n * h)))
    return out


def test_kde_matches_direct_sum(spark, monkeypatch):
    # Small chunks so that one curve's values are summed over several chunks.
    monkeypatch.setattr(stats, "KDE_CHUNK_ROWS", 3)
    rows = []
    pos = [0.91, 0.93, 0.93, 0.97, 0.5, 0.88, 0.93, 0.99]
    neg = [0.2, 0.25, 0.25, 0.4, 0.45, 0.9]
    rows += [("A", "B", "positive", s) for s in pos] + [("A", "B", "negative", s) for s in neg]
    # A class with one distinct value gives no curve; its pair still sets the grid.
    rows += [("B", "A", "positive", 0.7), ("B", "A", "positive", 0.7), ("B", "A", "negative", 0.1),
             ("B", "A", "negative", 0.3), ("B", "A", "negative", 0.35)]
    df = spark.createDataFrame(rows, "biome string, paired_biome string, class string, score double") \
              .repartition(3)
    points = 16
    got = stats.gaussian_kde(df, ["biome", "paired_biome"], ["biome", "paired_biome", "class"], "score",
                             points, resolution=float(1 << 16)).collect()
    curves = {}
    for r in got:
        curves.setdefault((r["biome"], r["paired_biome"], r["class"]), {})[r["point"]] = (r["x"], r["density"])
    assert set(curves) == {("A", "B", "positive"), ("A", "B", "negative"), ("B", "A", "negative")}
    cases = {("A", "B", "positive"): (pos, pos + neg), ("A", "B", "negative"): (neg, pos + neg),
             ("B", "A", "negative"): ([0.1, 0.3, 0.35], [0.7, 0.7, 0.1, 0.3, 0.35])}
    for key, (scores, pair) in cases.items():
        want = _density_by_hand(scores, pair, points)
        assert sorted(curves[key]) == list(range(1, points + 1))
        for p, (x, d) in enumerate(want, start=1):
            assert curves[key][p][0] == pytest.approx(x, abs=1e-12)
            assert curves[key][p][1] == pytest.approx(d, rel=1e-9, abs=1e-12)
