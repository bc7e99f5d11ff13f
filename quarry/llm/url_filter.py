"""URL filtering with a weighted vocabulary and host rules.

An Aho-Corasick automaton finds every vocabulary term in one pass over a URL.
A term counts only between boundaries (characters that are not letters or
digits), so ``Essex`` does not hit ``sex``.  One strict term rejects a URL;
soft terms reject it when several different ones occur.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import read_table

#: One of these is enough to reject a URL.
STRICT_TERMS = ("porn", "xxx", "hentai", "camgirls", "escorts", "viagra", "cialis", "cheap-pills", "spam-farm",
                "online-casino", "warez", "malware")
#: Several different ones of these reject a URL.
SOFT_TERMS = ("adult", "bet", "betting", "bonus", "casino", "cheap", "crack", "dating", "farm", "free", "hot", "keygen",
              "loan", "nude", "pharmacy", "pills", "poker", "replica", "sex", "spam", "torrent", "webcam", "win")
#: Host and path rules with their verdicts; the longest rule that fits wins.
HOST_RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Iterable[tuple[str, str]]) -> Column:
    """``struct(rule, verdict)`` of the longest rule that fits, or null.

    A rule ``host/path`` fits its host and all subdomains when the path of the
    URL starts with the rule's path.
    """
    fits = []
    for rule, verdict in sorted(rules, key=lambda r: (-len(r[0]), r[0])):
        domain, slash, rest = rule.partition("/")
        same_site = (host == domain) | F.endswith(host, F.lit("." + domain))
        fits.append(F.when(same_site & F.startswith(path, F.lit(slash + rest)),
                           F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule:string,verdict:string>")


def build_automaton(strict: Iterable[str], soft: Iterable[str]) -> ahocorasick.Automaton:
    """An automaton over lower-cased terms; a term in both lists is strict."""
    terms = {t.lower(): False for t in soft if t} | {t.lower(): True for t in strict if t}
    automaton = ahocorasick.Automaton()
    for term, is_strict in terms.items():
        automaton.add_word(term, (term, is_strict))
    if terms:
        automaton.make_automaton()
    return automaton


def count_terms(automaton: ahocorasick.Automaton, url: str | None) -> tuple[int, int]:
    """Different strict and soft terms that occur in ``url`` between boundaries."""
    if not url or not len(automaton):
        return 0, 0
    url = url.lower()
    found = set()
    for end, (term, is_strict) in automaton.iter(url):
        begin = end - len(term) + 1
        if not (begin and url[begin - 1].isalnum()) and not url[end + 1:end + 2].isalnum():
            found.add((term, is_strict))
    strict = sum(is_strict for _, is_strict in found)
    return strict, len(found) - strict


def judge_urls(pages: DataFrame, strict: Iterable[str] = STRICT_TERMS, soft: Iterable[str] = SOFT_TERMS,
               rules: Iterable[tuple[str, str]] = HOST_RULES, min_soft: int = 2) -> DataFrame:
    """``page_id, host, path, rule, verdict, strict_terms, soft_terms`` for every row of ``pages``.

    The verdict is that of the longest fitting rule; without one, ``block`` if
    a strict term or at least ``min_soft`` different soft terms occur, else
    ``allow``.  A null URL has an empty host and path and is allowed.
    """
    strict, soft, rules = tuple(strict), tuple(soft), tuple(rules)
    id_type = pages.schema["page_id"].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = build_automaton(strict, soft)
        for batch in batches:
            hits = [count_terms(automaton, url) for url in batch.column("url").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array([h[0] for h in hits], pa.int32()),
                 pa.array([h[1] for h in hits], pa.int32())], ["page_id", "url", "strict_terms", "soft_terms"])

    counted = pages.select("page_id", "url").mapInArrow(
        count, f"page_id {id_type}, url string, strict_terms int, soft_terms int")
    parts = counted.withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    by_terms = F.when((F.col("strict_terms") > 0) | (F.col("soft_terms") >= min_soft), "block").otherwise("allow")
    return parts.withColumn("fit", matching_rule(F.col("host"), F.col("path"), rules)).select(
        "page_id", "host", "path", F.col("fit.rule").alias("rule"),
        F.coalesce(F.col("fit.verdict"), by_terms).alias("verdict"), "strict_terms", "soft_terms")


def url_filter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every page's URL."""
    return judge_urls(read_table(spark, data_dir, "pages"))
