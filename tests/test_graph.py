"""Duplicate clusters against a brute-force union-find; heading matches against known product ids."""

from __future__ import annotations

import collections
import re

from aromalytics.jobs import JOBS
from aromalytics.operators.clusters import product_duplicate_clusters
from aromalytics.sources import schemas
from compare import duck
from conftest import data_dir


def brute_force_clusters(perfumes, observations):
    parent = {p[0]: p[0] for p in perfumes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first = {}

    def link(key, pid):
        if key in first:
            a, b = find(first[key]), find(pid)
            parent[max(a, b)] = min(a, b)
        else:
            first[key] = pid

    for pid, brand, name in perfumes:
        if brand is not None and name is not None:
            link(("n", brand.strip().lower(), name.strip().lower()), pid)
    for name, url in observations:
        m = re.search(r"([0-9]+)\.html", url or "")
        if m and int(m.group(1)) in parent and name != "Unknown":
            link(("h", name.strip().lower()), int(m.group(1)))
    roots = {p: find(p) for p in parent}
    size = collections.Counter(roots.values())
    return {p: (r, size[r]) for p, r in roots.items()}


def test_clusters_on_odd_tables(spark):
    path = data_dir("odd")
    con = duck(path)
    want = brute_force_clusters(con.execute("SELECT product_id, brand, perfume_name FROM perfumes").fetchall(),
                                con.execute("SELECT name, source_url FROM rating_observations").fetchall())
    got = {r.product_id: (r.cluster_id, r.cluster_size) for r in JOBS["product_duplicate_clusters"](spark, path).collect()}
    assert got == want


def test_clusters_follow_long_chains(spark):
    # made-up listings: a chain 1-2-...-12 alternating name links and heading links
    perfumes, observations = [], []
    for i in range(1, 13):
        perfumes.append((i, f"B{(i + 1) // 2}", "X"))
    for i in range(2, 12, 2):
        url = "https://shop.example/p/{}.html"
        observations += [(f"Head {i}", "4.0", "1", url.format(i), "2025-01-01 00:00:00"),
                         (f"Head {i}", "4.0", "1", url.format(i + 1), "2025-01-01 00:00:00")]
    perfumes.append((99, None, "X"))
    p = spark.createDataFrame([r + (None,) * 7 for r in perfumes], schemas.PERFUMES)
    o = spark.createDataFrame(observations + [("Unknown", "", "", "https://shop.example/p/99.html", "x"),
                                              ("Unknown", "", "", "https://shop.example/p/1.html", "x"),
                                              (" head 4 ", "", "", "https://shop.example/p/100.html", "x")],
                              schemas.RATING_OBSERVATIONS)
    got = {r.product_id: (r.cluster_id, r.cluster_size) for r in product_duplicate_clusters(p, o).collect()}
    assert got == {**{i: (1, 12) for i in range(1, 13)}, 99: (99, 1)}


def test_clusters_on_a_long_chain_take_few_rounds(spark, monkeypatch):
    from aromalytics.operators import clusters

    n = 300
    # made-up chain: listing i shares a link key with listing i + 1, numbered against the chain direction
    nodes = spark.createDataFrame([(i,) for i in range(n)], "product_id bigint")
    edges = spark.createDataFrame([(n - 1 - i, f"k{i}") for i in range(n - 1)] +
                                  [(n - 2 - i, f"k{i}") for i in range(n - 1)], "product_id bigint, link_key string")
    rounds = []
    real = clusters.stable_copy
    monkeypatch.setattr(clusters, "stable_copy", lambda df: rounds.append(1) or real(df))
    got = {r.product_id: r.cluster_id for r in clusters.connected_components(nodes, edges).collect()}
    assert got == {i: 0 for i in range(n)}
    assert len(rounds) - 2 <= 3 * (n.bit_length() + 1)


def test_heading_match_recovers_url_ids(spark):
    path = data_dir("sf0.01")
    con = duck(path)
    truth = collections.defaultdict(set)
    for name, url in con.execute("SELECT name, source_url FROM rating_observations").fetchall():
        m = re.search(r"([0-9]+)\.html", url)
        if m and name != "Unknown":
            truth[name] .add(int(m.group(1)))
    matches = JOBS["heading_catalog_match"](spark, path).collect()
    catalogue = {r[0]: (r[1], r[2]) for r in con.execute("SELECT product_id, brand, perfume_name FROM perfumes").fetchall()}

    def same_listing(a, b):
        ka = tuple((x or "").strip().lower() for x in catalogue.get(a, (None, None)))
        kb = tuple((x or "").strip().lower() for x in catalogue.get(b, (None, None)))
        return a == b or (ka == kb and all(ka))

    by_key = {(r.heading_key, r.audience): r for r in matches}
    checked = correct = 0
    for name, ids in truth.items():
        ids = {i for i in ids if i in catalogue}
        if not ids:
            continue
        words = " ".join(name.split()).lower()
        aud = re.search(r" (for women and men|for women|for men)$", words)
        key = (words[:aud.start()] if aud else words, aud.group(1) if aud else None)
        row = by_key[key]
        checked += 1
        correct += any(same_listing(row.product_id, i) for i in ids)
    assert checked > 100 and correct / checked >= 0.95


def test_clusters_with_a_hot_key(spark):
    # made-up catalogue: a third of the listings repeat one brand and name
    rows = [(i, " Acme" if i % 2 else "ACME ", "Rose") for i in range(1, 3001)]
    rows += [(i, f"Brand {i}", f"Name {i}") for i in range(3001, 9001)]
    p = spark.createDataFrame([r + (None,) * 7 for r in rows], schemas.PERFUMES).repartition(8)
    o = spark.createDataFrame([], schemas.RATING_OBSERVATIONS)
    got = {r.product_id: (r.cluster_id, r.cluster_size) for r in product_duplicate_clusters(p, o).collect()}
    assert all(got[i] == (1, 3000) for i in range(1, 3001))
    assert all(got[i] == (i, 1) for i in range(3001, 9001))
