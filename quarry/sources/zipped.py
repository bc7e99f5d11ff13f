"""Directories of ZIP archives, each holding delimited text with a header.

Spark's CSV reader does not open archives, so each archive is read inside a
task: the ``binaryFile`` source lists the archives (only their paths are
read, never their bytes), one task opens each archive through
``pyarrow.fs`` - the same code reads local, HDFS or object-store paths - and
parses its member in bounded chunks with pandas.  Archives are processed in
parallel and no archive passes through the Spark driver.
"""

from __future__ import annotations

import csv
import io
import zipfile

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StringType, StructField, StructType

CHUNK_ROWS = 10_000


def _open_uri(uri: str):
    from pyarrow import fs as pafs

    if uri.startswith("file:") and not uri.startswith("file://"):
        uri = "file://" + uri[len("file:"):]
    filesystem, path = pafs.FileSystem.from_uri(uri)
    return filesystem.open_input_file(path)


def _member(archive: zipfile.ZipFile, uri: str) -> zipfile.ZipInfo:
    members = [m for m in archive.infolist() if not m.is_dir()]
    if len(members) != 1:
        raise ValueError(f"{uri}: expected one file inside the archive, found {len(members)}")
    return members[0]


def _header(stream, sep: str, encoding: str) -> list[str]:
    text = io.TextIOWrapper(stream, encoding=encoding, newline="")
    return next(csv.reader(text, delimiter=sep, quotechar='"'))


def _archive_header(uri: str, sep: str, encoding: str) -> list[str]:
    with _open_uri(uri) as raw, zipfile.ZipFile(raw) as archive:
        with archive.open(_member(archive, uri)) as stream:
            return _header(stream, sep, encoding)


def read_zipped_csv(spark: SparkSession, path: str, sep: str = ",", columns: list[str] | None = None,
                    encoding: str = "utf-8", glob: str = "*.zip") -> DataFrame:
    """Read every archive under ``path`` into one DataFrame of text columns.

    Each archive holds one headed, delimited file.  All columns are read as
    strings; an empty field becomes NULL.  ``columns`` fixes the expected
    header; when omitted it is taken from the first archive.  A task fails
    when an archive's header differs, so a mismatched file never slips in.
    """
    listing = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
               .option("recursiveFileLookup", True).load(path).select("path"))
    if columns is None:
        first = listing.orderBy("path").limit(1).collect()
        if not first:
            raise FileNotFoundError(f"no archives matching {glob} under {path}")
        columns = _archive_header(first[0]["path"], sep, encoding)
    expected = list(columns)
    schema = StructType([StructField(c, StringType(), True) for c in expected])

    def parse(batches):
        for batch in batches:
            for uri in batch["path"]:
                with _open_uri(uri) as raw, zipfile.ZipFile(raw) as archive:
                    member = _member(archive, uri)
                    with archive.open(member) as stream:
                        header = _header(stream, sep, encoding)
                    if header != expected:
                        raise ValueError(f"{uri}: header {header} differs from {expected}")
                    with archive.open(member) as stream:
                        chunks = pd.read_csv(stream, sep=sep, quotechar='"', dtype=str, encoding=encoding,
                                             keep_default_na=False, na_values=[""], header=0,
                                             chunksize=CHUNK_ROWS)
                        for chunk in chunks:
                            chunk.columns = expected
                            yield chunk.astype(object).where(chunk.notna(), None)

    # The scan already deals archives to tasks by their size; a shuffle of short paths would merge them into one.
    return listing.mapInPandas(parse, schema)
