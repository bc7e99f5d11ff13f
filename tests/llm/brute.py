"""Plain definitions that the corpus operators are held against on small rows."""

import re


def words(text, pattern=r"[^\x20\x09-\x0d]+"):
    return re.findall(pattern, text or "")


def ascii_lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def ngrams(seq, n):
    return [tuple(seq[i:i + n]) for i in range(len(seq) - n + 1)]
