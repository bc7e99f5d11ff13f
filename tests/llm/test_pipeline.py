"""The corpus pipeline keeps the table's columns and every stage takes effect."""

import corpus_pipeline
from conftest import data_dir
from quarry.sources.tables import read_table


def test_stages(spark):
    docs = read_table(spark, data_dir("sf0.01"), "documents")
    columns, left = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.written(stage(spark, docs, data_dir("sf0.01")), name)
        assert docs.columns == columns
        now = docs.count()
        assert now == left if name == "line_dedup" else now < left, name
        left = now
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir("sf0.01"))
    assert packed.select("doc_id").distinct().count() == left
