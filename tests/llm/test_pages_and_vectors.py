"""Archives, address rules and neighbour search on small tables with odd rows."""

from hashlib import sha256

import numpy as np

from starload.llm import archives, neighbours, url_filter


def test_archives_round_trip(spark, tmp_dir):
    body = "<p>é " + "x" * 200
    rows = [(1, "http://a.org/", body), (2, "http://b.org/", body), (3, None, None), (4, "http://c.org/\r\nX: y", "short"),
            (5, "http://d.org/", "short"), (5, "http://d.org/", "short")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    index = archives.write_archives(pages, f"{tmp_dir}/warc")
    got = archives.read_records(index).collect()
    assert len(got) == len(rows)
    for r in got:
        text = {str(i): h or "" for i, _, h in rows}[r.id].encode()
        assert (r.payload_bytes, r.payload_digest) == (len(text), sha256(text).hexdigest())
        assert r.record_type == ("revisit" if r.id == "2" else "response")
    one = archives.read_records(index.where("id = 4")).collect()
    assert len(one) == 1 and bytes(one[0].payload) == b"short"


def test_address_rules(spark):
    rules = [("block", "net", "/"), ("allow", "example.net", "/en/")]
    urls = ["http://X.Example.NET/en/a?q", "https://example.net/de/", "http://notexample.net/en/", "http://a.net", "none", None]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    labelled = spark.createDataFrame([("http://good.org/a", False), ("http://bad.org/b", True)], "url string, blocked boolean")
    got = {r.page_id: r for r in url_filter.filtered(pages, labelled, rules).collect()}
    assert (got[0].host, got[0].path, got[0].rule, got[0].verdict) == ("x.example.net", "/en/a", "example.net/en/", "allow")
    assert [got[i].rule for i in range(1, 6)] == ["net/", "net/", None, None, None]
    assert got[4].host == got[5].path == "" and got[5].verdict in ("allow", "block")


def test_neighbours_recall(spark):
    rng = np.random.default_rng(1)
    x = rng.standard_normal((600, 16)).astype("float32")
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=5).collect()
    hits = 0
    for q in range(0, 600, 20):
        scores = x.astype(float) @ x[q].astype(float)
        scores[q] = -np.inf
        hits += len(set(np.argsort(-scores)[:5].tolist()) & {r.vec_id for r in got if r.query_id == q})
    assert hits >= 0.9 * 150 and all(r.vec_id < 600 for r in got)


def test_neighbours_recall_without_structure():
    for n in (3000, 5000, 10_000):
        x = np.random.default_rng(n).standard_normal((n, 64))
        x /= np.linalg.norm(x, axis=1)[:, None]
        ids, asked = np.arange(n), np.arange(0, n, n // 100)
        hits = 0
        for own, found, _ in neighbours.Forest(x, 1.0).nearest(ids, asked, x[asked], 20, neighbours.REACH):
            scores = x @ x[own[0]]
            scores[own[0]] = -np.inf
            hits += len(np.intersect1d(np.argsort(-scores)[:20], found))
        assert hits >= 0.9 * 20 * len(asked)
