"""Grouping of spelling variants against a comparison of all pairs, on words made up here."""

import random
from collections import Counter

import pytest
import regex

from panelcast.llm import spelling_groups


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)) :] == b[i + 1 :]


def plain_groups(words):
    out, form = {}, {}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    for w, n in words.items():
        best = min(near[w], key=lambda v: (-words[v], v), default=None)
        if best and words[best] >= 2 * n:
            form[w] = best
        out[w] = (form.get(w), n, len(near[w]), words[form[w]] if w in form else None)
    for w in words:
        root = w
        while root in form:
            root = form[root]
        out[w] += (root,)
    return out


@pytest.mark.parametrize("block", [3000, 15])
def test_groups_equal_a_comparison_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(spelling_groups, "BLOCK_WORDS", block)
    rng = random.Random(2)
    words = {"a" * 3000: 9, "a" * 2999: 3}
    for i in range(60):
        word = "".join(rng.choice("abcéÿ") for _ in range(rng.randint(1, 9)))
        for step in range(8):
            words[word] = rng.choice([3, 6, 12, 24, 50, 100, 200]) * (step + 1)
            at = rng.randrange(len(word))
            word = word[:at] + rng.choice(["", "a", "ÿ", word[at] + "b"]) + word[at + 1 :] or "b"
    rows = spelling_groups.group_variants(spark.createDataFrame(list(words.items()), "word string, n long")).collect()
    assert {r.word: (r.form, r.n, r.n_near, r.form_n, r.root) for r in rows} == plain_groups(words)
    assert len(rows) == len(words)


def test_words_of_texts_are_counted(spark):
    texts = [None, "", "Straße STRASSE strasse 12", "naïve naïve-NAïVE x", "strasse, Ärger ärger ärger ärger", "a" * 70_000] * 2
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    want = Counter(w for t in texts for w in regex.findall("[a-zÀ-ÿ]+", regex.sub("[A-Z]", lambda m: m[0].lower(), t or "")) if len(w) >= 5)
    assert dict(map(tuple, spelling_groups.count_words(docs).collect())) == {w: n for w, n in want.items() if n >= 3}
    assert spelling_groups.group_variants(spelling_groups.count_words(docs.limit(0))).count() == 0
