"""The whole corpus pipeline on made-up documents with missing and repeated ids."""

import random

import corpus_pipeline


def test_pipeline_on_odd_rows(spark, tmp_path):
    rng = random.Random(6)
    common = ["".join(rng.choice("abcdefghij") for _ in range(6)) for _ in range(800)]
    text = lambda n: " ".join(rng.choice(common) for _ in range(n))
    rows = [(i, text(60), "en", f"src{i % 3}") for i in range(300)]
    copy, item = rows[5][1], text(30)
    rows += [(5, copy, "en", "src0"), (None, copy + " more", "en", "src1"), (6, text(60), "en", "src1"), (None, text(60), None, None)]
    rows += [(400, f"{text(20)} {item} {text(20)}", "en", "src2"), (401, None, "en", "src2"), (402, "", "de", "src2")]
    docs = spark.createDataFrame([(*r, len(r[1] or "")) for r in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, 1, 0) for i in range(0, 300, 2)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    kept = corpus_pipeline.one_of_each_group(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns and kept.count() == len(rows) - 2
    assert kept.where("doc_id = 6").count() == 2 and kept.where(kept.text.startswith(copy)).count() == 1
    assert 400 not in {r.doc_id for r in corpus_pipeline.without_benchmarks(spark, docs, str(tmp_path)).collect()}

    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    ends = sorted((r.start, r.start + r.n_tokens) for r in found)
    assert 200 < len(found) <= len(rows) - 3 and all(a[1] == b[0] for a, b in zip(ends, ends[1:]))
