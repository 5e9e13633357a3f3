"""The whole pipeline over made-up documents."""

from __future__ import annotations

import corpus_pipeline


def test_stages_work_on_what_is_left(spark, tmp_path):
    text = lambda i: " ".join(f"word{i}x{k * k % 97}y{k}" for k in range(80))
    rows = [(i, text(i), "en", f"s{i % 3}", len(text(i))) for i in range(60)]
    rows += [(100, text(3) + " tail", "en", "s0", 1), (3, text(3), "en", "s0", 1), (101, "short", "en", "s0", 5), (102, None, None, None, None),
             (103, text(103) + " mail me@made-up.org", "de", "s1", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
    out = corpus_pipeline.run(spark, str(tmp_path))
    found = {r.doc_id: r for r in out.collect()}
    assert set(found) <= {*range(60), 103} and len(found) > 40
    assert all(r.ids for r in found.values())
    assert 103 not in found or found[103].text.endswith("mail [EMAIL]")
