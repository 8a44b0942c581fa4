"""Which texts are compared as possible copies, on small rows made up here."""

import random
from collections import Counter

import pytest

from panelcast.llm import jaccard_join
from panelcast.llm.components import connected_components

from .test_text_operators import brute_groups, documents


def overlapping_texts(n=80, length=200, step=60):
    """Each text shares about half of its words with the next one, too few for a link."""
    rng = random.Random(5)
    words = [f"w{rng.randrange(10**9)}" for _ in range(n * step + length)]
    return [" ".join(words[i * step : i * step + length]) for i in range(n)]


def test_texts_that_share_passages_are_not_chained_into_one_group(spark):
    rows = documents(spark, overlapping_texts()).select("doc_id", "text")
    links = jaccard_join._candidate_links(jaccard_join._index_lists(rows, 4, 85))
    sizes = Counter(r.component for r in connected_components(links).collect())
    assert max(sizes.values(), default=1) <= 20


@pytest.mark.parametrize("words, percent", [(4, 85), (5, 80)])
def test_lists_longer_than_counted_ones_lose_no_link(spark, monkeypatch, words, percent):
    monkeypatch.setattr(jaccard_join, "LONG_LIST", 3)
    rng = random.Random(8)
    texts = overlapping_texts(12)
    for base in (texts[0], texts[5], "one two three four five six seven"):
        for _ in range(15):
            changed = base.split(" ")
            for _ in range(rng.randrange(6)):
                changed[rng.randrange(len(changed))] = f"x{rng.randrange(40)}"
            texts.append(" ".join(changed))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.link_groups(documents(spark, texts), words=words, percent=percent).collect()}
    assert got == brute_groups(texts, words, percent)
