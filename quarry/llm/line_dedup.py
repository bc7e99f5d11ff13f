"""Removal of lines that many documents repeat, with per-document bitmaps.

Long lines are reduced to hashes, range-partitioned by (hash, document) so
that even a line found in a third of all documents spreads over many tasks,
and sorted by document and position.  Each range partition contributes one
row per line hash - its document count and its last document - and only these
small rows meet.  They are then joined to the documents' lines in a way that
Spark can split, so no task needs all documents of a line.  What comes back to a document is a sparse bitmap of its
dropped lines; texts are never shuffled by line.

Everything here is DataFrame functions; no Python runs on the executors.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.storage import written
from quarry.sources.tables import read_table

WHITE_SPACE = " \t\n\x0b\x0c\r"


def line_key(line: Column) -> Column:
    """The line without white space at either end and with A-Z lower-cased."""
    return F.translate(F.btrim(line, F.lit(WHITE_SPACE)), string.ascii_uppercase, string.ascii_lowercase)


def text_lines(text: Column) -> Column:
    """The lines of a text; a null or empty text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def dropped_line_bitmaps(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """Bitmaps of the lines that each document loses: ``doc_id, text_hash, dropped``.

    A line whose key has at least ``min_chars`` characters and occurs in at
    least ``min_docs`` documents stays only in the largest ``doc_id`` that
    holds it.  ``dropped`` maps ``position div 64`` to 64 bits, one per line.
    Documents that lose nothing have no row.  Rows without ``doc_id`` take no
    part; rows that repeat a ``doc_id`` count as one document.
    """
    line = docs.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id"), F.xxhash64("text").alias("text_hash"), F.posexplode(text_lines(F.col("text"))))
    key = line_key(F.col("col"))
    hashed = written(
        line.select("doc_id", "text_hash", F.col("pos"), key.alias("key"))
        .where(F.char_length("key") >= min_chars)
        .select(F.xxhash64("key").alias("hash"), F.hash("key").alias("check"), "doc_id", "text_hash", "pos"),
        "line-hashes")
    by_doc = written(
        hashed.repartitionByRange("hash", "check", "doc_id")
        .sortWithinPartitions("hash", "check", "doc_id", "pos")
        .groupBy("hash", "check", "doc_id").agg(F.collect_list(F.struct("text_hash", "pos")).alias("places")),
        "line-documents")
    # Written, so that Spark can split a line of very many documents when it joins the two tables.
    repeated = written(
        by_doc.groupBy("hash", "check").agg(F.count("*").alias("docs"), F.max("doc_id").alias("keeper"))
        .where(F.col("docs") >= min_docs), "repeated-lines")
    lost = (by_doc.join(repeated, ["hash", "check"]).where(F.col("doc_id") < F.col("keeper"))
            .select("doc_id", F.inline("places")))
    words = lost.groupBy("doc_id", "text_hash", F.expr("pos div 64").cast("int").alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, pos % 64)")).alias("bits"))
    return words.groupBy("doc_id", "text_hash").agg(
        F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("dropped"))


def _kept_lines(docs: DataFrame, min_chars: int, min_docs: int) -> DataFrame:
    """``row`` (the input row), ``lines`` and ``kept`` (arrays of its lines before and after)."""
    maps = dropped_line_bitmaps(docs, min_chars, min_docs)
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), F.col("doc_id").alias("id"),
                       F.xxhash64("text").alias("hash"))
    joined = rows.join(maps, (rows.id == maps.doc_id) & (rows.hash == maps.text_hash), "left")
    lines = text_lines(F.col("row.text"))

    def stays(_, position):
        bits = F.coalesce(F.element_at("dropped", F.floor(position / 64).cast("int")), F.lit(0).cast("long"))
        return F.getbit(bits, position % 64) == 0

    return joined.select("row", lines.alias("lines"),
                         F.when(F.col("dropped").isNull(), lines).otherwise(F.filter(lines, stays)).alias("kept"))


def drop_repeated_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """``docs`` with the repeated lines taken out of ``text``; all columns and rows stay.

    A text that loses no line is unchanged (null stays null); one that loses
    every line becomes empty.  ``n_chars``, if present, follows the text.
    """
    done = _kept_lines(docs, min_chars, min_docs)
    text = F.when(F.size("lines") == F.size("kept"), F.col("row.text")).otherwise(F.array_join("kept", "\n"))
    new = {"text": text}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.when(F.size("lines") == F.size("kept"), F.col("row.n_chars")).otherwise(
            F.char_length(text).cast(docs.schema["n_chars"].dataType))
    return done.select(*[new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def line_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its lines, how many go as repeated, and the digest of what stays."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return _kept_lines(docs, 20, 3).select(
        F.col("row.doc_id").alias("doc_id"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size("kept")).cast("long").alias("n_dropped"),
        F.sha2(F.array_join("kept", "\n"), 256).alias("kept_sha256"))


#: The same result in DuckDB SQL over the table ``documents``.
LINE_DEDUP_SQL = r"""
WITH line AS (
    SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
           generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS pos
    FROM documents),
keyed AS (
    SELECT doc_id, pos, line,
           translate(trim(line, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM line),
repeated AS (
    SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 20
    GROUP BY key HAVING count(DISTINCT doc_id) >= 3),
judged AS (
    SELECT k.doc_id, k.pos, k.line, coalesce(k.doc_id < r.keeper, false) AS gone
    FROM keyed k LEFT JOIN repeated r ON k.key = r.key)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (WHERE gone) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY pos) FILTER (WHERE NOT gone), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""
