"""Bounded-error summaries hold their stated error against exact answers."""

from __future__ import annotations

import math
import random

from aromalytics.operators.sketches import heavy_hitters
from aromalytics.jobs import JOBS
from compare import duck
from conftest import data_dir

KEY = "lower(regexp_replace(brand, '^\\s+|\\s+$', '', 'g'))"


def test_heavy_hitters_bounds_on_skewed_keys(spark):
    rng = random.Random(7)
    # one key holds a third of the rows, a few are near the thresholds, the rest is a long tail
    values = ["hot"] * 3000 + ["warm"] * 110 + ["edge"] * 60 + ["cool"] * 40 + [None] * 95
    values += [f"tail{rng.randrange(2000)}" for _ in range(9000 - len(values))]
    rng.shuffle(values)
    df = spark.createDataFrame([(v,) for v in values], "k string").repartition(13)
    got = {r.k: r.post_estimate for r in heavy_hitters(df, "k", 0.01, 0.005).collect()}
    n = len(values)
    exact = {}
    for v in values:
        exact[v] = exact.get(v, 0) + 1
    for key, c in exact.items():
        if c >= 0.01 * n:
            assert key in got
    for key, est in got.items():
        assert exact[key] >= 0.005 * n and abs(est - exact[key]) <= 0.005 * n


def test_mention_heavy_hitters_on_log(spark):
    path = data_dir("odd")
    con = duck(path)
    exact = dict(con.execute(f"SELECT {KEY}, count(DISTINCT log_id) FROM sentiment_logs GROUP BY 1").fetchall())
    n = con.execute("SELECT count(DISTINCT log_id) FROM sentiment_logs").fetchall()[0][0]
    got = {r.brand_key: r.post_estimate for r in JOBS["mention_heavy_hitters_approx"](spark, path).collect()}
    assert {k for k, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[k] >= 0.005 * n and abs(e - exact[k]) <= 0.005 * n for k, e in got.items())


def test_reach_estimates_within_bounds(spark):
    path = data_dir("sf0.01")
    exact = dict(duck(path).execute(f"SELECT {KEY}, count(DISTINCT user_id) FROM sentiment_logs "
                                    "WHERE brand IS NOT NULL GROUP BY 1").fetchall())
    got = {r.brand_key: r.reach_estimate for r in JOBS["brand_reach_approx"](spark, path).collect()}
    assert set(got) == set(exact)
    loose = [k for k in exact if abs(got[k] - exact[k]) > max(2, 0.05 * exact[k])]
    assert len(loose) <= 0.05 * len(exact)
    assert all(abs(got[k] - exact[k]) <= max(5, 0.10 * exact[k]) for k in exact)


def test_quantiles_within_rank_error(spark):
    path = data_dir("odd")
    con = duck(path)
    for r in JOBS["sentiment_quantiles_approx"](spark, path).collect():
        cond = "platform IS NULL" if r.platform_key is None else \
            f"lower(regexp_replace(platform, '^\\s+|\\s+$', '', 'g')) = '{r.platform_key}'"
        scores = sorted(x[0] for x in con.execute(
            f"SELECT sentiment_score FROM sentiment_logs WHERE {cond} AND sentiment_score IS NOT NULL "
            "AND NOT isnan(sentiment_score) QUALIFY row_number() OVER (PARTITION BY log_id ORDER BY ingested_at) = 1"
        ).fetchall())
        n = len(scores)
        assert n == r.scored_count
        for q, v in [(0.5, r.p50), (0.9, r.p90)]:
            ranks = [i + 1 for i, s in enumerate(scores) if s == v]
            assert any(abs(rank - math.ceil(q * n)) <= 0.01 * n + 1 for rank in ranks)
