"""The corpus pipeline over small made-up tables."""

import os

from corpus_pipeline import STAGES, keep_one_of_similar, run
from tests.llm.corpus import frame, texts


def test_every_stage_takes_effect(spark, scratch_dir):
    rows = texts()
    frame(spark, rows).write.parquet(f"{scratch_dir}/documents.parquet")
    plain = dict(rows)
    # Made-up labels: all texts are good. The benchmark holds one document.
    spark.createDataFrame([(i, 1, 0) for i in range(50)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    spark.createDataFrame([(1, plain[30])], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    docs = spark.read.parquet(f"{scratch_dir}/documents.parquet")
    kept = []
    for i, (_, stage) in enumerate(STAGES):
        result = stage(spark, docs, scratch_dir)
        if i < len(STAGES) - 1:
            assert result.dtypes == docs.dtypes
        result.write.parquet(os.path.join(scratch_dir, str(i)))
        docs = spark.read.parquet(os.path.join(scratch_dir, str(i)))
        kept.append({r.doc_id for r in docs.select("doc_id").collect()})
    assert kept[0] == kept[1] == set(plain)
    lines = spark.read.parquet(os.path.join(scratch_dir, "1"))
    assert lines.filter("text LIKE '%Read more HERE%'").count() == 0
    assert lines.filter("n_chars <> length(coalesce(text, ''))").count() == 0
    assert {60, 61, 62} & kept[2] == {60} and not {85, 86} & kept[2]
    assert kept[2] - kept[3] == {30}
    assert run(spark, scratch_dir).count() == docs.count()


def test_texts_that_share_an_id_are_different_documents(spark, scratch_dir):
    plain = [" ".join(f"{name}{k}" for k in range(60)) for name in "abcd"]
    near = plain[0] + " more"
    rows = [(1, plain[0]), (5, near), (5, plain[1]), (7, plain[2]), (7, plain[3]), (7, plain[3]), (8, plain[3]), (9, None), (9, None)]
    kept = keep_one_of_similar(spark, frame(spark, rows), scratch_dir).collect()
    assert sorted((r.doc_id, r.text or "") for r in kept) == [(1, plain[0]), (5, plain[1]), (7, plain[2]), (7, plain[3]), (9, "")]
