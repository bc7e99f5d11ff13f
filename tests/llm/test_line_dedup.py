"""Repeated-line removal against SQL and on rows built here."""

import random

import pytest

from conftest import assert_matches_sql, data_dir
from quarry.llm import line_dedup

DOCS = "doc_id bigint, text string, n_chars bigint, pos string"
LONG = "This line is repeated in many places"


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_matches_sql(spark, scale):
    assert_matches_sql(line_dedup.line_dedup_job(spark, data_dir(scale)), line_dedup.LINE_DEDUP_SQL, data_dir(scale))


def test_only_the_last_document_keeps_a_repeated_line(spark):
    rows = [(1, f"a\n{LONG}\nb", 0, "x"), (2, f" {LONG.upper()}\t", 0, "x"), (3, f"{LONG}\n{LONG}\n", 0, None),
            (4, None, None, "x"), (5, "", 0, "x"), (None, f"{LONG}\nc", 0, "x"), (1, f"a\n{LONG}\nb", 0, "x")]
    out = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, DOCS))
    assert out.columns == ["doc_id", "text", "n_chars", "pos"]
    got = sorted((r.doc_id or 0, r.text, r.n_chars) for r in out.collect() if r.text is not None)
    assert got == [(0, f"{LONG}\nc", 0), (1, "a\nb", 3), (1, "a\nb", 3), (2, "", 0), (3, f"{LONG}\n{LONG}\n", 0),
                   (5, "", 0)]


def test_two_documents_are_not_enough_and_short_lines_stay(spark):
    rows = [(i, "nineteen characters\n" + (LONG if i < 2 else "")) for i in range(5)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert line_dedup.dropped_line_bitmaps(docs).count() == 0


def test_lines_beyond_the_first_bitmap_word(spark):
    text = "\n".join([str(i) for i in range(200)] + [LONG])
    docs = spark.createDataFrame([(i, text) for i in range(3)], "doc_id bigint, text string")
    got = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert got[0] == got[1] == text[:-len(LONG) - 1] and got[2] == text


def test_empty_table(spark):
    assert line_dedup.drop_repeated_lines(spark.createDataFrame([], DOCS)).count() == 0


def test_a_line_of_every_document_is_spread_over_tasks(spark):
    """With low skew thresholds and no broadcast, Spark splits the join at a line that all documents share."""
    rng = random.Random(2)
    rows = [(i, f"{LONG}\n" + "\n".join(f"{rng.random():.20f} {rng.random():.20f}" for _ in range(3))) for i in range(20_000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    changed = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
               "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
               "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
               "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k", "spark.sql.shuffle.partitions": "16"}
    before = {name: spark.conf.get(name, None) for name in changed}
    try:
        for name, value in changed.items():
            spark.conf.set(name, value)
        bitmaps = line_dedup.dropped_line_bitmaps(docs)
        assert len(bitmaps.collect()) == 19_999
        assert "skew=true" in bitmaps._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value) if value is not None else spark.conf.unset(name)
