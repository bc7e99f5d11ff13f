"""Fingerprints: edited texts, likeness against plain sets, equal texts."""

import hashlib
import random

import numpy as np

from quarry.llm.fingerprints import changed_paragraphs, edited_fingerprints, likeness, paragraph_digests


def paragraphs(text):
    return {p for p in text.replace(". ", ".\n").split("\n") if p}


def jaccard(a, b):
    a, b = paragraphs(a), paragraphs(b)
    return len(a & b) / len(a | b) if a | b else 1.0


def test_every_text_against_its_edit_and_the_next(spark):
    rng = random.Random(2)
    docs = [(i * 5, "\n".join(f"p{rng.randrange(40)} é." for _ in range(rng.choice([0, 1, 3, 30, 400])))) for i in range(80)]
    docs += [(1000, None), (1001, docs[9][1]), (-4, "𝄞" * 7)]
    frame = spark.createDataFrame(docs, "doc_id bigint, text string").repartition(5)
    got = {r.doc_id: r for r in edited_fingerprints(frame).collect()}
    order = sorted(((d, t or "") for d, t in docs), reverse=True)
    assert len(got) == len(order)
    for (doc, text), (_, following) in zip(order, order[1:] + order[:1]):
        half = len(text) // 2
        edited = text[:len(text) - half] + following[:half]
        row = got[doc]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert np.isclose(row.near_edited, jaccard(text, edited)) and np.isclose(row.near_next, jaccard(text, following))
        assert (row.fingerprint == row.edited_fingerprint) == (paragraphs(text) == paragraphs(edited))
    assert got[1001].fingerprint == got[45].fingerprint


def test_large_differences_are_retried():
    left, right = "\n".join(map(str, range(5000))), "\n".join(map(str, range(1000, 9000)))
    assert np.allclose(likeness(paragraph_digests([left, ""]), paragraph_digests([right, ""])), [4000 / 9000, 1])


def test_unchanged_half_is_recognised_without_full_stops():
    rng = random.Random(5)
    letters = "".join(rng.choice("abcdefgh ") for _ in range(4000))
    for text in (letters, "WORD " * 400, "".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(2000)),
                 "".join(f"{i} 漢字。" for i in range(300)), "".join(f"BUY {i} NOW!! " for i in range(300))):
        edited = text[:len(text) // 2] + "another text " * (len(text) // 26)
        late = "x" + text  # an insertion moves all that follows
        before = paragraph_digests([text])
        assert likeness(before, paragraph_digests([edited]))[0] > 0.2
        assert text.startswith("WORD") or likeness(before, paragraph_digests([late]))[0] > 0.5


def test_one_row_no_rows_and_missing_ids(spark):
    docs = spark.createDataFrame([(None, "a\nb"), (None, "c")], "doc_id bigint, text string")
    assert edited_fingerprints(docs).count() == 2
    assert [r.near_next for r in edited_fingerprints(docs.limit(1)).collect()] == [1.0]
    assert edited_fingerprints(docs.where("false")).count() == 0


def test_changed_paragraphs_between_versions(spark):
    """Against plain set differences, with more changes than the smallest sketch can give back."""
    rng = random.Random(8)
    lines = [f"line {i}" for i in range(400)]
    old = [(i, "\n".join(rng.sample(lines, rng.randrange(1, 200)))) for i in range(30)]
    new = [(i, "\n".join(text.split("\n")[rng.randrange(5):] + rng.sample(lines, rng.choice([0, 1, 150])))) for i, text in old]
    old += [(100, None), (101, "gone"), (102, "same\nsame"), (103, "")]
    new += [(100, "came"), (102, "same"), (103, None), (104, "Fresh. Text")]
    before, after = dict(old), dict(new)
    want = set()
    for i in before.keys() | after.keys():
        a, b = (set((version.get(i) or "").replace(". ", ".\n").split("\n")) - {""} for version in (before, after))
        want |= {(i, part, "removed") for part in a - b} | {(i, part, "added") for part in b - a}
    frames = [spark.createDataFrame(rows, "doc_id bigint, text string") for rows in (old, new)]
    got = [(r.doc_id, r.paragraph, r.change) for r in changed_paragraphs(*frames).collect()]
    assert len(got) == len(want) > 500 and set(got) == want
    assert changed_paragraphs(frames[0], frames[0]).count() == 0
