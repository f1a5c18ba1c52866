"""The document operators against brute force on small tables with odd rows."""

import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from starload.llm import mixing, near_duplicates, packing, quality, repeated_lines, sharding, substrings

SCHEMA = "doc_id long, text string, lang string, source string, kept string"


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def rows():
    """Invented texts: random words, copies, edited copies, shared passages, nulls and repeated rows."""
    rng = np.random.default_rng(3)
    word = lambda: "".join(rng.choice(list("abcdefgh"), 4))
    texts = [[word() for _ in range(int(rng.integers(60, 200)))] for _ in range(30)]
    passage = [word() for _ in range(50)]
    out = [" ".join(t) for t in texts]
    out += [out[0], out[0], " ".join(texts[1][:90] + ["changed"] + texts[1][91:])]
    out += [" ".join(t[:40] + passage + t[40:]) for t in texts[5:9]]
    out += ["\n".join(["one line of this text that has ten words here", word(), "tiny"]) for _ in range(4)]
    out += [None, "", "   \n\t ", "a", "same same " * 60, "x" * 5000, "$$ ## " * 40]
    made = [(i, t, None if i % 11 == 0 else "en", None if i % 7 == 0 else f"s{i % 3}", "own") for i, t in enumerate(out)]
    return made + [made[4]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_quality_measures(docs, rows):
    got = {r.doc_id: r for r in quality.judged(docs.drop("kept")).collect()}
    for i, text, *_ in rows:
        w = words(text)
        places = Counter(tuple(w[j:j + 8]) for j in range(len(w) - 7))
        covered = {k for j in range(len(w) - 7) if places[tuple(w[j:j + 8])] > 1 for k in range(j, j + 8)}
        r = got[i]
        assert (r.n_words, r.n_repeat_words) == (len(w), len(covered))
        assert r.base_failed == (len(w) < 20 or 100 * len(covered) > 30 * len(w))
    assert got[0].kept and not got[len(rows) - 2].kept
    assert quality.kept_documents(docs).columns == docs.columns


def test_repeated_passages_are_cut(docs, rows):
    seen = Counter(tuple(w[j:j + 35]) for _, t, *_ in rows for w in [words(t)] for j in range(len(w) - 34))
    got = {r.digest: r for r in substrings.without_repeats(docs).collect()}
    keyed = docs.select("doc_id", substrings.digest("text").alias("d")).collect()
    text_of = {i: t for i, t, *_ in rows}
    for r in keyed:
        w = words(text_of[r.doc_id])
        gone = {k for j in range(len(w) - 34) if seen[tuple(w[j:j + 35])] > 1 for k in range(j, j + 35)}
        left = " ".join(x for k, x in enumerate(w) if k not in gone)
        assert got[r.d].n_removed == len(gone)
        assert got[r.d].kept_sha256 == sha256(left.encode()).hexdigest()


def test_near_duplicates(docs):
    got = near_duplicates.near_duplicate_classes(docs).collect()
    classes = {r.doc_id: r.class_id for r in got}
    assert classes[30] == classes[31] == 0 and classes[32] == 1
    assert all(classes[i] == i for i in range(2, 30))
    assert len({r.class_id for r in got}) == sum(r.is_kept for r in got)
    assert near_duplicates.without_near_duplicates(docs).count() == sum(r.is_kept for r in got)


def test_phrases_of_one_text_alone_are_not_joined():
    single = np.zeros(1 << near_duplicates.COUNTED_BITS - 6, np.uint64)
    counts = np.zeros(len(single), np.int64)
    single[0] = 0b111110  # only this text has the phrases 1 to 5
    phrases = np.arange(1, 21, dtype=np.uint32)
    rare, place = near_duplicates.first_phrases(phrases, single, counts, 0.8)
    assert len(rare) == len(place) == 0  # 15 of at least 20 phrases are too few
    single[0] = 0b110
    counts[0] = 9
    phrases[19] = 64  # in a bucket of rarer phrases
    rare, place = near_duplicates.first_phrases(phrases, single, counts, 0.8)
    assert (rare.tolist(), place.tolist()) == ([64, 3, 4], [2, 3, 4])


def test_near_duplicates_within_a_large_family(spark):
    """Invented texts: one text with six words changed. Only those changed in
    the same six places are alike, and all they share is shared by many."""
    rng = np.random.default_rng(7)
    base = [f"w{i}" for i in range(300)]
    made, places = [], []
    for i in range(300):
        changed = tuple(sorted((5 * rng.choice(np.arange(1, 59), 6, replace=False) + 2).tolist()))
        for j in (i, i + 300):
            made.append((j, " ".join(f"x{j}" if k in changed else w for k, w in enumerate(base))))
            places.append(changed)
    got = near_duplicates.near_duplicate_classes(spark.createDataFrame(made, "doc_id long, text string")).collect()
    first = {}
    for (j, _), changed in zip(made, places):
        first[changed] = min(j, first.get(changed, j))
    assert {r.doc_id: r.class_id for r in got} == {j: first[changed] for (j, _), changed in zip(made, places)}


def test_lines(docs):
    got = {r.doc_id: r for r in repeated_lines.without_repeated_lines(docs).collect()}
    first = got[37]
    assert first["__n_removed"] == 0 and got[38]["__n_removed"] == 1
    assert got[38].text.endswith("\ntiny")  # a short line stays when it repeats alone
    assert got[30].text == "" and got[0].text


def without_copies(texts, least=8):
    """Each text without the lines of runs of ``least`` words that occur earlier, by comparing all runs."""
    lines = [[x for x in (t or "").split("\n") if words(x)] for t in texts]
    seen, gone = set(), [set() for _ in texts]
    for d, own in enumerate(lines):
        for i in range(len(own)):
            for j in range(i + 1, len(own) + 1):
                run = tuple(own[i:j])
                if len(words(" ".join(run))) >= least:
                    gone[d].update(range(i, j) if run in seen else ())
                    seen.add(run)
    out = []
    for t, cut in zip(texts, gone):
        at = iter(range(len(t or "")))
        out.append(t and "\n".join(x for x in t.split("\n") if not (words(x) and next(at) in cut)))
    return out, [len(x) for x in gone]


def test_lines_against_all_runs(spark):
    """Invented lines of one to nine words. The third text joins short runs of
    the first two, each below eight words, and so keeps all of them."""
    a, b, c = "one two three", "four five six", "seven eight nine"
    rng = np.random.default_rng(11)
    pool = [" ".join(f"w{i}{k}" for k in range(n)) for i, n in enumerate([1, 1, 2, 2, 3, 3, 5, 7, 8, 9])] + ["", " \t"]
    texts = [f"{a}\n{b}", f"{b}\n{c}", f"{a}\n{b}\n{c}", None, "", "\n\n"]
    texts += ["\n".join(rng.choice(pool, int(rng.integers(1, 12)))) for _ in range(60)]
    table = spark.createDataFrame([(i, t, "own", i) for i, t in enumerate(texts)], "doc_id long, text string, gone string, row int")
    got = {r.doc_id: r for r in repeated_lines.without_repeated_lines(table).collect()}
    left, removed = without_copies(texts)
    assert [got[i].text for i in range(len(texts))] == left
    assert [got[i]["__n_removed"] for i in range(len(texts))] == removed
    assert got[2].text == texts[2] and sum(removed) > 100
    assert got[5].gone == "own" and got[5].row == 5


def test_shards_are_even_and_gapless(docs):
    got = sharding.sharded(docs, 5).select("shard", "slot").collect()
    sizes = Counter(r.shard for r in got)
    assert max(sizes.values()) - min(sizes.values()) <= 1 and len(got) == docs.count()
    assert all(sorted(r.slot for r in got if r.shard == s) == list(range(n)) for s, n in sizes.items())


def test_matrix_rows_fill_all_room():
    before, room = np.array([0, 5, 17, 20]), np.array([7, 7, 6])
    parts = [sharding.matrix_row(p, before, room, 9) for p in range(3)]
    assert [int(p.sum()) for p in parts] == [5, 12, 3] and (sum(parts) == room).all()
    large = sharding.hypergeometric(np.random.default_rng(1), 3 * 10**9, 10**9, 10**6)
    assert abs(large - 750_000) < 5000


def test_mix_meets_targets(docs):
    got = mixing.mixed(docs).select("source", "__size", "__times", "__target", "__source_size").collect()
    for source in {r.source for r in got}:
        own = [r for r in got if r.source == source]
        taken = sum(r["__size"] * r["__times"] for r in own)
        assert abs(taken - own[0]["__target"]) <= max(r["__size"] for r in own)
    total = sum(r["__size"] for r in got)
    assert sum({r.source: r["__target"] for r in got}.values()) == pytest.approx(1.5 * total)


@pytest.mark.parametrize("sizes, capacity, least", [
    ([3, 4, 6, 7, 2, 8, 6, 5, 2, 3, 6, 8], 12, 5), ([5, 5, 3, 4, 6, 2, 2, 4, 7, 3, 6, 6, 3, 3], 12, 5),
    ([7, 7, 7, 3, 5, 8, 5, 8, 5, 3, 6, 2, 2, 3], 12, 6)])
def test_packing_search_saves_bins(sizes, capacity, least):
    """Best fit needs one bin more than the sizes fill; the search saves it."""
    sizes = np.array(sizes)
    bins = packing.packed_bins(sizes, capacity)
    assert np.bincount(bins, sizes).max() <= capacity
    assert len(packing.best_fit(sizes, capacity)[1]) == least + 1
    assert len(set(bins.tolist())) == least == -(-int(sizes.sum()) // capacity)


def test_packing_search_never_overfills():
    for seed in range(20):
        sizes = np.random.default_rng(seed).integers(1, 1300, 400)
        bins = packing.packed_bins(sizes, 2048)
        assert np.bincount(bins, sizes).max() <= 2048
        assert len(set(bins.tolist())) <= len(packing.best_fit(sizes, 2048)[1])


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    for result in (quality.judged(none), substrings.without_repeats(none), near_duplicates.near_duplicate_classes(none),
                   repeated_lines.without_repeated_lines(none), sharding.sharded(none, 3), mixing.mixed(none)):
        assert result.count() == 0
