from __future__ import annotations

import corpus_pipeline
from meterline.llm import simhash
from meterline.tables import read_table
from tests.llm.rows import docs


def test_one_document_of_each_group_stays_with_its_columns(spark):
    text = " ".join(f"w{k}" for k in range(400))
    texts = [text, text, text + " w400", None, "", "alone", "alone", "no id"]
    frame = docs(spark, texts, [7, 3, 3, 9, 8, 5, 5, None])
    kept = simhash.without_near_duplicates(frame)
    assert kept.columns == frame.columns
    rows = {r.doc_id: r for r in kept.collect()}
    assert set(rows) == {3, 8, 5, None} and kept.count() == 4
    assert rows[5].text == "alone" and rows[5].score == 0.5


def test_stages_on_tables_with_odd_rows(spark, odd_dir, tmp_path):
    start = read_table(spark, odd_dir, "documents")
    for frame in (start, start.limit(0)):
        rows = frame
        for k, (name, stage) in enumerate(corpus_pipeline.STAGES):
            path = f"{tmp_path}/{name}-{frame is start}"
            stage(spark, rows, odd_dir).write.parquet(path)
            made = spark.read.parquet(path)
            if name != "packing":
                assert made.schema.simpleString() == start.schema.simpleString()
                assert made.count() <= rows.count()
                rows = made
        assert made.select("doc_id").distinct().count() == rows.select("doc_id").distinct().count()
