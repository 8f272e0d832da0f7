"""Vector searches and URL verdicts against brute force, on small rows with odd values."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickpath.llm import kdtree, neighbours, url_filter
from clickpath.llm.components import connected_components


@pytest.fixture(scope="module")
def vectors(spark):
    draw = np.random.default_rng(1)
    centers = draw.normal(0, 1, (20, 16))
    rows = [(i, (centers[i % 20] + draw.normal(0, 0.3, 16)).tolist(), 0) for i in range(2000)]
    rows += [(5000 + i, rows[7][1], 0) for i in range(30)]  # one common vector
    rows += [(6000, None, 0), (6100, [float("nan")] * 16, 0), (6200, [0.0] * 16, 0), (None, rows[1][1], 0),
             (6300, [None] * 16, 0), rows[3], (50, [99.0] * 16, 0)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, score int")


def usable(vectors, zero):
    rows = {}
    for r in vectors.collect():
        if (r.vec_id is not None and r.embedding and None not in r.embedding and np.isfinite(r.embedding).all()
                and (zero or any(r.embedding))):
            rows[r.vec_id] = min(r.embedding, rows.get(r.vec_id, r.embedding))
    return np.array(list(rows)), np.array(list(rows.values()))


def test_top_products_are_exact(vectors):
    ids, points = usable(vectors, True)
    points, want = np.floor(256 * points), set()
    for q in np.flatnonzero(ids % 50 == 0):
        score = points @ points[q]
        order = [i for i in np.lexsort((ids, -score)) if i != q][:5]
        want |= {(ids[q], k, ids[i], score[i]) for k, i in enumerate(order, 1)}
    assert {tuple(r) for r in kdtree.top_products(vectors, shard_rows=500).collect()} == want
    assert kdtree.top_products(vectors.limit(0)).count() == 0


def test_neighbours_reach_their_recall(vectors):
    ids, points = usable(vectors, False)
    got, hits, total = {}, 0, 0
    for r in neighbours.nearest_vectors(vectors).collect():
        got.setdefault(r.query_id, {})[r.vec_id] = r.score
    for q in np.flatnonzero(ids % 100 == 0):
        distance = np.sqrt(((points - points[q]) ** 2).sum(axis=1))
        order = [i for i in np.lexsort((ids, distance)) if i != q][:10]
        found = got[ids[q]]
        assert all(np.isclose(s, distance[ids == v][0]) for v, s in found.items())
        hits, total = hits + len(found.keys() & set(ids[order])), total + 10
    assert hits >= 0.9 * total
    assert neighbours.nearest_vectors(vectors.limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3), (300, 300)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)}


def test_url_verdicts(spark):
    rules = spark.createDataFrame([("org", "/", "allow"), ("bad.org", "/x/", "block"), ("spam.net", "/", "block")],
                                  "host string, path string, action string")
    link = '<link rel="canonical" href="{}">'.format
    pages = [(1, "https://A.Bad.org/x/1?q#f", ""), (2, "http://good.org/", link("http://spam.net/a")),
             (3, "http://other.net/p", '<meta http-equiv="refresh" content="0; url=http://spam.net/b">'),
             (4, "http://www.other.net/p/", None), (5, None, None), (6, "no address", ""), (7, "http://free.net/", ""),
             (7, "http://free.net/", "")]
    frame = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, rule string")
    got = sorted(tuple(r) for r in url_filter.judge_urls(frame, rules).fillna("-").collect())
    assert got == [(1, "a.bad.org", "/x/1", "bad.org/x/", "block"), (2, "good.org", "/", "org/", "allow"),
                   (3, "other.net", "/p", "-", "block"), (4, "www.other.net", "/p/", "-", "block"),
                   (5, "", "", "-", "allow"), (6, "", "", "-", "allow"),
                   (7, "free.net", "/", "-", "allow"), (7, "free.net", "/", "-", "allow")]
    assert url_filter.judge_urls(frame.limit(0), rules).count() == 0


def test_links_are_resolved_as_browsers_do(spark):
    from urllib.parse import urljoin
    page = "https://a.net/one/two.html?q=1#top"
    links = ["http://b.net/x", "//b.net/x", "/x", "x.html", "./x", "../x", "../../../x", "x/../y/./z", "?p=2", "..", ".", "x/..", "x?u=a/../b"]
    frame = spark.createDataFrame([(link,) for link in links + ["", "mailto:someone"]], "link string")
    got = {r.link: r.whole for r in frame.select("link", url_filter.resolved(frame["link"], F.lit(page)).alias("whole")).collect()}
    assert got == {link: urljoin(page, link) for link in links} | {"": None, "mailto:someone": None}


def test_blocks_spread_over_relative_links(spark):
    rules = spark.createDataFrame([("bad.net", "/", "block")], "host string, path string, action string")
    link = '<link rel="canonical" href="{}">'.format
    pages = [(1, "http://a.net/f/p", link("//bad.net/q")), (2, "http://a.net/f/s", link("p")), (3, "http://a.net/g/t", link("../f/s.html")),
             (4, "http://a.net/g/u", link("s"))]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = {r.page_id: r.verdict for r in url_filter.judge_urls(frame, rules).collect()}
    assert got == {1: "block", 2: "block", 3: "block", 4: "allow"}
