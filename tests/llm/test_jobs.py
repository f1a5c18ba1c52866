"""The jobs over whole tables against plain Python, on invented rows: nulls,
empty texts, ties, repeated texts and one text of over four million characters."""

import os
import re
from collections import Counter, defaultdict
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from starload.llm import jobs, mixing, near_duplicates, quality, repeated_lines, sharding

SYMBOLS = "#*$%&|<>"


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def documents():
    rng = np.random.default_rng(11)
    draw = lambda n: [f"w{i}" for i in rng.integers(0, 5000, n)]
    passage = draw(40)
    texts = [" ".join(draw(int(n))) for n in rng.integers(1, 400, 60)]
    texts += [" ".join(draw(30) + passage + draw(30)) for _ in range(3)]
    texts += [None, "", " \n\t", "a#b $$ <c>\nrow one\nrow one\n\nrow one", texts[0], texts[0], " ".join(draw(3000))]
    texts.append(" ".join(f"long{i % 1000}" for i in range(600_000)))
    sources = ["books", "web", None, "é-mail", "Zines"]
    return [(i, t, None if i % 9 == 0 else "en", sources[i % 5], len(t or "")) for i, t in enumerate(texts)]


PAGES = [
    (1, "http://Shop.Example.NET/en/a?b#c", "x" * 100), (2, "https://example.net/fr/", "x" * 100), (3, "http://a.org/fr/", None),
    (4, "http://example.com/de/x", "x" * 99), (5, "http://example.com?/de/", "x" * 99), (6, None, "é" * 50),
    (7, "no address", "é" * 50), (8, "http://notexample.com/de/", ""), (9, "ftp://x.net", "x" * 100),
]


@pytest.fixture(scope="module")
def folder(spark, documents, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    rng = np.random.default_rng(5)
    vectors = [(i, [float(x) for x in rng.integers(-2, 3, 8)]) for i in range(90)]
    vectors += [(90, None), (91, [0.0] * 8), (100, [float("nan")] + [1.0] * 7), (101, [None] + [1.0] * 7), (120, vectors[3][1])]
    for name, rows, schema in (("documents", documents, "doc_id long, text string, lang string, source string, n_chars long"),
                               ("pages", PAGES, "page_id long, url string, html string"),
                               ("embeddings", vectors, "vec_id long, embedding array<float>")):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_quality_measures(spark, folder, documents):
    got = {r.doc_id: r for r in jobs.document_quality(spark, folder).collect()}
    assert len(got) == len(documents)
    for i, text, *_ in documents:
        found = words(text)
        windows = [tuple(found[k:k + 8]) for k in range(len(found) - 7)]
        times = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if times[w] > 1 for j in range(8)}
        lines = [line for line in (text or "").split("\n") if words(line)]
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(found), sum(map(len, found)), sum((text or "").count(c) for c in SYMBOLS), len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(found) < 20 or 100 * len(repeated) > 30 * len(found))
        assert not (r.base_failed and r.kept)


def test_shards(spark, folder, documents):
    got = jobs.document_shards(spark, folder).collect()
    texts = {i: (t or "").encode() for i, t, *_ in documents}
    assert {r.doc_id: (r["size"], r.text_crc32) for r in got} == {i: (len(t) + 8, crc32(t)) for i, t in texts.items()}
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert set(slots) == set(range(24)) and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_mixture_targets(spark, folder, documents):
    sizes = Counter()
    for _, text, _, source, _ in documents:
        sizes[source] += len(words(text))
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    target, left, open_ = {}, 1.5 * sum(sizes.values()), set(order)
    while True:  # sources that would exceed twice their size stop there, and the rest is dealt again
        share = {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
        full = {s for s in open_ if share[s] > 2 * sizes[s]}
        if not full:
            target |= share
            break
        target |= {s: 2.0 * sizes[s] for s in full}
        left -= sum(2.0 * sizes[s] for s in full)
        open_ -= full
    got = {r.doc_id: r for r in jobs.document_mixture(spark, folder).collect()}
    for i, text, _, source, _ in documents:
        r = got[i]
        assert (r["size"], r.source_size) == (len(words(text)), sizes[source])
        assert r.target == pytest.approx(target[source]) and 0 <= r.taken <= 2 * r["size"]


def test_packed_documents(spark, folder, documents):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces, sequences = {}, defaultdict(list)
    for r in jobs.packed_documents(spark, folder).collect():
        pieces[r.doc_id, r.piece] = (r.start, r.length, r.ids_crc32)
        sequences[r.sequence_id].append((r.offset, r.length))
    expected = {}
    for i, text, *_ in documents:
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        for piece, start in enumerate(range(0, len(ids), 2048)):
            part = ids[start:start + 2048]
            expected[i, piece] = (start, len(part), crc32(part.tobytes()))
    assert pieces == expected
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 2048


def test_passages_removed(spark, folder, documents):
    found = {i: words(t) for i, t, *_ in documents}
    times = Counter(tuple(w[k:k + 35]) for w in found.values() for k in range(len(w) - 34))
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in jobs.passages_removed(spark, folder).collect()}
    for i, own in found.items():
        gone = np.zeros(len(own) + 1, int)
        for k in range(len(own) - 34):
            if times[tuple(own[k:k + 35])] > 1:
                gone[k] += 1
                gone[min(k + 35, len(own))] -= 1
        kept = [w for w, n in zip(own, np.cumsum(gone)) if not n]
        assert got[i] == (len(own), len(own) - len(kept), sha256(" ".join(kept).encode()).hexdigest())


def test_archived_pages(spark, folder):
    got = {r.page_id: tuple(r)[1:] for r in jobs.archived_pages(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to").collect()}
    first = {}
    expected = {}
    for i, _, html in PAGES:
        body = (html or "").encode()
        to = first.setdefault(body, i) if len(body) >= 100 else i
        expected[i] = (len(body), sha256(body).hexdigest(), "response" if to == i else "revisit", None if to == i else to)
    assert got == expected


def test_page_verdicts(spark, folder):
    got = {r.page_id: (r.host, r.path, r.rule) for r in jobs.page_verdicts(spark, folder).collect()}
    assert got == {
        1: ("shop.example.net", "/en/a", "example.net/en/"), 2: ("example.net", "/fr/", "net/"), 3: ("a.org", "/fr/", "org/fr/"),
        4: ("example.com", "/de/x", "example.com/de/"), 5: ("example.com", "", None), 6: ("", "", None), 7: ("", "", None),
        8: ("notexample.com", "/de/", None), 9: ("x.net", "", None)}


def test_nearest_vectors_with_ties(spark, folder):
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").collect()
    usable = {r.vec_id: np.array(r.embedding, float) for r in rows
              if r.embedding and None not in r.embedding and np.isfinite(r.embedding).all() and any(r.embedding)}
    got = defaultdict(list)
    for r in jobs.vector_neighbours(spark, folder).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
    assert dict(got) == {q: sorted(((i, float(v @ usable[q])) for i, v in usable.items() if i != q), key=lambda p: (-p[1], p[0]))[:20]
                         for q in usable if q % 20 == 0}


def test_own_columns_may_have_any_name(spark, folder, documents):
    names = ["row", "gone", "i", "line", "key", "hash", "size", "block", "file", "class", "lang_n", "symbols_per_word_max", "label"]
    docs = (spark.read.parquet(f"{folder}/documents.parquet").where("n_chars < 100000")
            .withColumns({c: F.concat(F.lit(c), "doc_id") for c in [*names, "shard", "slot"]}))
    for result in (quality.judged(docs), quality.kept_documents(docs), repeated_lines.without_repeated_lines(docs),
                   near_duplicates.without_near_duplicates(docs), mixing.mixture(docs), sharding.sharded(docs, 3)):
        assert len(set(result.columns)) == len(result.columns)
        rows = result.select("doc_id", *names).collect()
        assert rows and all(r[c] == f"{c}{r.doc_id}" for r in rows for c in names)


def test_a_rerun_deals_the_same_shards(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id")
    first, again = ({tuple(r) for r in sharding.sharded(docs, 5).collect()} for _ in range(2))
    assert first == again != {tuple(r) for r in sharding.sharded(docs, 5, seed=2).collect()}
