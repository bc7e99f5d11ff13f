"""URL verdicts on URLs made up for the test."""

from quarry.llm.url_filter import build_automaton, count_terms, judge_urls

URLS = [
    (1, "http://WWW.Example.NET/en/a?x=/de/", "www.example.net", "/en/a", "example.net/en/", "allow"),
    (2, "http://other.net/en/", "other.net", "/en/", "net/", "block"),
    (3, "http://other.net", "other.net", "", None, "allow"),
    (4, "https://a.example.com/de/1#top", "a.example.com", "/de/1", "example.com/de/", "block"),
    (5, "https://myexample.com/de/1", "myexample.com", "/de/1", None, "allow"),
    (6, "https://x.org/fr/viagra", "x.org", "/fr/viagra", "org/fr/", "allow"),
    (7, "https://x.org/viagra", "x.org", "/viagra", None, "block"),
    (8, "https://x.org/cheap", "x.org", "/cheap", None, "allow"),
    (9, "https://x.org/cheap/cheap", "x.org", "/cheap/cheap", None, "allow"),
    (10, "https://x.org/cheap/loan", "x.org", "/cheap/loan", None, "block"),
    (11, None, "", "", None, "allow"), (12, "", "", "", None, "allow"), (13, "no-scheme.net/", "", "", None, "allow"),
    (14, "a://b?c://d/e", "b", "", None, "allow"),
]


def test_verdicts(spark):
    pages = spark.createDataFrame([u[:2] for u in URLS] + [URLS[0][:2]], "page_id bigint, url string")
    got = sorted([(r.page_id, r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages).collect()], key=lambda r: r[0])
    assert got == sorted([(u[0], *u[2:]) for u in [*URLS, URLS[0]]], key=lambda r: r[0])
    assert judge_urls(pages.where("false")).count() == 0


def test_boundaries():
    automaton = build_automaton(["sex"], ["hot", "win"])
    assert count_terms(automaton, "essex.uk/hotel/window") == (0, 0)
    assert count_terms(automaton, "x/SEX_hot-win-hot") == (1, 2)
    assert count_terms(build_automaton([], []), "sex") == (0, 0)
