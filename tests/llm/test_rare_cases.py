"""Rare domains meet their own target, and windows whose hashes collide are told apart."""

import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from panelcast.llm import quality_rules
from panelcast.llm.mixing import _rates, fit_rates


def test_a_rare_domain_meets_its_own_target(spark):
    rng = np.random.default_rng(3)
    toxic = np.where(np.arange(20000) % 2000 == 0, 0.9, rng.uniform(0, 0.0004, 20000))  # made-up posteriors
    posteriors = np.stack([1 - toxic, toxic], axis=1)
    rows = spark.createDataFrame([(100, p.tolist()) for p in posteriors], "n_tokens long, posteriors array<double>")
    held = 100 * posteriors.sum(axis=0)
    targets = held * [0.99, 0.4]
    got = 100 * _rates(posteriors, fit_rates(rows, targets), 1.0) @ posteriors
    assert (np.abs(got - targets) <= 0.011 * targets).all()


def _repeat_words(text):
    words = text.split()
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    seen = Counter(windows)
    return len({i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)})


def test_repeats_are_counted_by_words_when_hashes_collide(spark, monkeypatch):
    rng = random.Random(4)
    texts = [" ".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(n)) for n in (0, 1, 3, 4, 50, 200, 400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    expected = {i: _repeat_words(t) for i, t in enumerate(texts)}
    count = lambda: {r.doc_id: r.n_repeat_words for r in quality_rules.text_statistics(docs).collect()}
    assert count() == expected
    whole = F.xxhash64
    # keeps 14 bits below the sign, so that some of the windows of a text collide
    monkeypatch.setattr(quality_rules.F, "xxhash64", lambda *words: F.shiftleft(whole(*words), 50))
    assert count() == expected
