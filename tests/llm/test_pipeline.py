"""All stages in a row on invented documents with nulls, copies and junk."""

import numpy as np

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_works_on_what_the_one_before_kept(spark, tmp_dir):
    rng = np.random.default_rng(2)
    text = lambda n: " ".join("".join(rng.choice(list("abcdefghij"), 5)) for _ in range(n))
    clean = [text(int(n)) for n in rng.integers(150, 250, 40)]
    near = clean[0].split()
    near[70] = "changed"
    footer = "this footer line was copied below many of the texts here"
    texts = [*clean, clean[1], " ".join(near), *[f"{text(150)}\n{footer}" for _ in range(4)], None, "", "too short", "same " * 300]
    rows = [(i, t, "en", f"s{i % 2}", len(t or "")) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, tmp_dir).collect(), SCHEMA)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept.append({r.doc_id: r for r in docs.collect()})
    good, lines, different, mixed = kept
    assert not set(good) & {46, 47, 48, 49} and len(good) >= 40
    assert sum(footer in r.text for r in lines.values()) == min(1, len(set(good) & {42, 43, 44, 45}))
    assert all(r.n_chars == len(r.text) for r in lines.values())
    assert len({0, 41} & set(different)) <= 1 and len({1, 40} & set(different)) == 1
    assert set(mixed) <= set(different)
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_dir}/documents.parquet")
    packed = corpus_pipeline.run(spark, tmp_dir)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == set(mixed)
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_dir}/none/documents.parquet")
    assert corpus_pipeline.run(spark, f"{tmp_dir}/none").count() == 0
