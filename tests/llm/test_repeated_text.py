"""Removal of repeated text against a plain search, on small texts made up here."""

import random

import pytest

from panelcast.llm import repeated_text


def plain_removal(rows, length):
    """Kept bytes and removed spans of each (id, text), by looking every string up."""
    seen, out = set(), {}
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is None, r[0])):
        data = (text or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - length + 1):
            if data[i : i + length] in seen:
                gone[i : i + length] = [True] * length
            seen.add(data[i : i + length])
        edges = [i for i in range(len(data) + 1) if (gone[i] if i < len(data) else False) != (gone[i - 1] if i else False)]
        out[doc_id] = (bytes(b for b, g in zip(data, gone) if not g), list(zip(edges[::2], edges[1::2])))
    return out


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("abcdé") for _ in range(rng.randint(1, 7)))
    passages = [" ".join(word() for _ in range(n)) for n in (15, 30, 60, 200)]
    texts = [None, "", " ", "a" * 5000, "ab" * 900, "\0" * 300, "x" + "\0" * 200, " " * 99, " " * 100, "short"]
    for _ in range(150):
        parts = [rng.choice(passages) if rng.random() < 0.5 else " ".join(word() for _ in range(rng.randint(1, 40))) for _ in range(rng.randint(1, 5))]
        text = " ".join(parts)
        if rng.random() < 0.5 and len(text) > 9:
            at = rng.randrange(len(text))
            text = text[:at] + "Z" + text[at + 1 :]
        texts.append(text)
    texts.append("".join(rng.choice("abcdefgh") for _ in range(600_000)) + passages[3] + passages[2] * 3000)  # longer than one piece
    return list(enumerate(texts + texts[40:60])) + [(None, passages[3])]


@pytest.mark.parametrize("length, crowded", [(100, 4000), (100, 1), (64, 4000)])
def test_removal_equals_a_plain_search(spark, rows, monkeypatch, length, crowded):
    monkeypatch.setattr(repeated_text, "CROWDED", crowded)
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, spans string, place int")
    got = {r.doc_id: (bytes(r.kept), [(s.start, s.end) for s in r.spans]) for r in repeated_text.remove_repeats(docs.repartition(5), length).collect()}
    assert got == plain_removal(rows, length)


def test_rows_that_share_an_id_and_empty_tables(spark):
    text = "made up text without any repeats, long enough to hold more than one hundred bytes of it, as one would expect here"
    docs = spark.createDataFrame([(1, text), (1, text), (1, text + " and more"), (2, text)], "doc_id long, text string")
    kept = sorted(len(r.kept) for r in repeated_text.remove_repeats(docs).collect())
    n = len(text)  # the two equal rows stay or go together
    assert kept in ([0, len(" and more"), n, n], [0, 0, 0, n + len(" and more")])
    assert repeated_text.remove_repeats(docs.limit(0)).count() == 0
