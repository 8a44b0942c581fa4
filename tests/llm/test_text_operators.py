"""Text operators against brute force, the tokenizer libraries and exact round trips, on small rows made up here."""

import os
import random
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from panelcast.llm import bpe_automaton, collision_search, discriminant, jaccard_join, mixing, quality_rules, secret_ledger, stages, token_archive, token_counts, toxicity
from panelcast.session import new_work_dir

ODD_TEXTS = [None, "", " \n\t", "a", "é ß  x\n\n y", "The " * 3000, "same text here\nsame text here", "x<|endoftext|>y"]


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark, texts):
    """Documents with a repeated row, and columns named like ones the operators make."""
    rows = [(i, t, "spans", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, blob string, component int")


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_groups(texts, words, percent):
    sets = []
    for text in texts:
        w = words_of(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(w[i : i + words]) for i in range(max(1, len(w) - words + 1))} if w else set())
    label = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return {i: (len(s), label[i]) for i, s in enumerate(sets)}


@pytest.mark.parametrize("words, percent", [(4, 85), (5, 80), (2, 60)])
def test_jaccard_groups_equal_brute_force(spark, words, percent):
    rng = random.Random(words)
    pool = [f"w{i}" for i in range(300)]
    bases = [[rng.choice(pool) for _ in range(n)] for n in (6, 12, 40, 150)]
    texts = list(ODD_TEXTS)
    for _ in range(250):
        text = list(rng.choice(bases))
        for _ in range(rng.choice([0, 1, 1, 2, 4])):
            text[rng.randrange(len(text))] = rng.choice(pool)
        texts.append(" ".join(text))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.link_groups(documents(spark, texts), words=words, percent=percent).collect()}
    assert got == brute_groups(texts, words, percent)


def test_jaccard_groups_over_several_blocks_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_ELEMENTS", 600)
    rng = random.Random(3)
    base = [f"w{i}" for i in range(60)]
    texts = []
    for _ in range(150):
        text = list(base)
        for _ in range(rng.choice([1, 2, 3])):
            text[rng.randrange(len(text))] = f"x{rng.randrange(40)}"
        texts.append(" ".join(text))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.link_groups(documents(spark, texts)).collect()}
    assert got == brute_groups(texts, 4, 85)


def test_copies_add_no_rows_to_index_lists(spark):
    text = " ".join(f"w{i}" for i in range(50))
    lists = lambda n: jaccard_join._index_lists(documents(spark, [text] * n).coalesce(1), 4, 85).count()
    assert lists(500) == lists(1) > 0


def test_overlaps_count_only_elements_that_the_index_holds():
    rng = np.random.default_rng(2)
    sets = [np.unique(rng.integers(0, 60, 20)).astype(np.uint64) for _ in range(40)]
    index = jaccard_join.OverlapIndex(sets[:3])
    for own in sets:
        assert index.count(own).tolist() == [len(np.intersect1d(own, x)) for x in sets[:3]]


def test_statistics_equal_a_plain_count(spark):
    texts = [*ODD_TEXTS, "a b c d a b c e", "a a a a a", "# x | y\n\nz\nz \nz"]
    for row in quality_rules.judge_quality(documents(spark, texts)).collect():
        w = words_of(texts[row.doc_id])
        windows = [tuple(w[i : i + 3]) for i in range(len(w) - 2)]
        counts = {x: windows.count(x) for x in set(windows)}
        repeated = {j for i, x in enumerate(windows) if counts[x] > 1 for j in (i, i + 1, i + 2)}
        lines = [x for x in (texts[row.doc_id] or "").split("\n") if words_of(x)]
        assert (row.n_words, row.word_chars, row.n_repeat_words, row.n_dup_lines) == (len(w), sum(map(len, w)), len(repeated), len(lines) - len(set(lines)))
        assert row.base_failed == (len(w) < 50 or 100 * len(repeated) > 50 * len(w))


def test_ledger_scans_each_content_once_and_redacts(spark):
    # made-up credentials
    key = "AKIA" + "ABCDEFGH12345678"
    texts = [f'é password = "hunter2222" and {key}', "hex " + "0a" * 12 + " end", "token: abc", *ODD_TEXTS]
    docs = documents(spark, [*texts, texts[0]])
    path = f"{new_work_dir(spark, 'ledger-test')}/ledger"
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in secret_ledger.scan_versions(docs, path).collect()}
    assert found[0] == [("assign", 2, 24), ("access", 30, 50)] == found[len(texts)]
    assert found[1] == [("hex", 4, 28)] and not any(found[i] for i in range(2, len(texts)))
    scanned = secret_ledger.open_ledger(spark, path).count()
    clean = {r.doc_id: r.text for r in secret_ledger.redact_documents(docs, path).collect()}
    assert secret_ledger.open_ledger(spark, path).count() == scanned
    assert clean[0] == 'é [secret]" and [secret]' and clean[3] is None


def test_new_version_of_a_rule_is_not_screened_by_the_old_one(spark):
    # a made-up key
    docs = documents(spark, ["key " + "0A" * 8 + " end"])
    path = f"{new_work_dir(spark, 'ledger-test')}/ledger"
    assert secret_ledger.scan_versions(docs, path).first().spans == []
    wider = (secret_ledger.SecretRule("hex", 2, r"[0-9a-fA-F]{2,}", 0, 16),)
    assert [(s.start, s.end) for s in secret_ledger.scan_versions(docs, path, rules=wider).first().spans] == [(4, 20)]


def test_automaton_equals_the_tokenizer_library(spark):
    library = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    rng = random.Random(5)
    bits = ["a", "th", "ing", "er", "  ", "\n", "'s", "é", "99", "!!", " the", "=", "ß", "😀", " "]
    texts = ODD_TEXTS + ["".join(rng.choice(bits) for _ in range(rng.randint(1, 14))) for _ in range(1500)]
    rows = bpe_automaton.decode_tokens(bpe_automaton.encode_texts(documents(spark, texts), vocabulary("byte_bpe_50k.json")), vocabulary("byte_bpe_50k.json")).collect()
    for row in rows:
        assert row.token_ids == library.encode(row.text or "", add_special_tokens=False).ids
        assert row.decoded == (row.text or "")


def test_archive_gives_back_the_library_ids(spark):
    library = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    path = f"{new_work_dir(spark, 'archive-test')}/shards"
    token_archive.write_archive(documents(spark, ODD_TEXTS), path, vocabulary("word_bpe_49k.json"))
    start = 0
    for row in token_archive.read_archive(spark, path).orderBy("doc_id").collect():
        ids = np.array([*library.encode(ODD_TEXTS[row.doc_id] or "", add_special_tokens=False).ids, 1], "<u4")
        assert (row.start, row.n_tokens, zlib.crc32(row.token_ids)) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_grammar_reads_any_slice():
    ids = np.random.default_rng(0).integers(0, 9, 5000).astype(np.uint16)
    rules, symbols = token_archive.compress_ids(ids, 10)
    grammar = token_archive.Grammar(rules, 10)
    assert len(symbols) < len(ids) and (grammar.expand(symbols) == ids).all()
    assert all((grammar.slice(symbols, a, a + 37) == ids[a : a + 37]).all() for a in range(0, 4900, 61))


def test_section_counts_sum_to_the_tokens_of_the_text(spark):
    library = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    library.encode_special_tokens = True
    texts = [*ODD_TEXTS, "a" + " " * 2_000_000 + "b"]
    got = token_counts.section_tokens(documents(spark, texts), vocabulary("byte_bpe_50k.json")).groupBy("doc_id").sum("n_tokens").collect()
    assert dict(map(tuple, got)) == {i: len(library.encode(t).ids) for i, t in enumerate(texts) if t}


def test_crossing_token_goes_to_the_section_with_most_of_it():
    lengths, starts, ends = np.array([2, 4, 2]), np.array([0, 3]), np.array([3, 8])
    assert token_counts.count_by_section(lengths, starts, ends, "most").tolist() == [1, 2, 0]
    assert token_counts.count_by_section(lengths, starts, ends, "start").tolist() == [2, 1, 0]


def test_neighbours_reach_recall_and_skip_unusable_vectors(spark):
    x = np.random.default_rng(1).standard_normal((1500, 24))
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(1500, None), (1501, [0.0] * 24), (1502, [float("nan")] * 24), (7, x[7].tolist())]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = collision_search.nearest_neighbours(vectors, vectors.filter("vec_id % 50 = 0")).collect()
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    hits = sum(r.vec_id in np.argsort(-(unit @ unit[r.query_id]))[1:6] for r in got)
    assert len(got) == 150 and hits >= 135


@pytest.fixture(scope="module")
def judged(spark):
    """Made-up texts: plain ones, ones full of marks, and ones with insults."""
    rng = random.Random(9)
    pool = ["".join(rng.choice("abcdefghilmnoprst") for _ in range(rng.randint(2, 8))) for _ in range(200)]
    rows, labels = [], []
    for i in range(600):
        words = [rng.choice(pool) for _ in range(rng.randint(60, 120))]
        kind = i % 3
        words = [w + "%%" for w in words] if kind == 1 else words
        if kind == 2:
            words[rng.randrange(len(words))] = "idiot"
            words[rng.randrange(len(words))] = "moron"
        rows.append((i, " ".join(words) + "."))
        labels.append((i, int(kind != 1), int(kind == 2)))
    docs = spark.createDataFrame([*rows, (600, None), (601, "")], "doc_id long, text string")
    return docs, spark.createDataFrame([*labels, (600, None, None)], "doc_id long, quality int, toxic int")


@pytest.mark.parametrize("score, label", [(discriminant.score_quality, "quality"), (toxicity.score_toxicity, "toxic")])
def test_classifiers_on_held_out_rows(judged, score, label):
    docs, labels = judged
    scored = score(docs, labels)
    assert scored.count() == 602 and scored.filter("score is null or score not between 0 and 1").isEmpty()
    rows = scored.join(labels, "doc_id").filter("held_out and quality is not null").collect()
    assert sum(r.predicted == r[label] for r in rows) >= 0.95 * len(rows)
    assert score(docs, labels.limit(0)).count() == 602 and score(docs.limit(0), labels).count() == 0


def test_mix_meets_its_targets(judged):
    docs, labels = judged
    rated = mixing.mix_to_targets(docs, labels, mixing.label_domain(), {"clean": 0.8, "poor": 0.1, "toxic": 0.1}).collect()
    tokens = {d: sum(r.rate * r.n_tokens * r.posteriors[d] for r in rated) for d in ("clean", "poor", "toxic")}
    assert len(rated) == 602 and abs(tokens["clean"] / sum(tokens.values()) - 0.8) < 0.02


def test_scarce_domains_do_not_shrink_clean_text(spark, tmp_path):
    # made-up texts, six of 1,500 full of marks
    rng = random.Random(4)
    pool = ["".join(rng.choice("abcdefghilmnoprst") for _ in range(6)) for _ in range(200)]
    rows = [(i, " ".join(rng.choice(pool) + "%%" * (i < 6) for _ in range(60))) for i in range(1500)]
    spark.createDataFrame([(i, int(i >= 6), 0) for i in range(1500)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    kept = stages.mix_domains(spark, spark.createDataFrame(rows, "doc_id long, text string"), str(tmp_path))
    assert kept.filter("doc_id >= 6").count() == 1494


def test_shares_are_upper_limits_beside_a_whole_domain():
    share = np.array([0.98, 0.01, 0.01])
    assert mixing.domain_targets(np.array([1000.0, 1.0, 0.0]), share, 0).tolist() == [1000, 1, 0]
    targets = mixing.domain_targets(np.array([1000.0, 500.0, 2.0]), share, 0)
    assert targets[0] == 1000 and targets[2] == 2 and abs(targets[1] / targets.sum() - 0.01) < 1e-6


def test_stages_tell_rows_apart_that_share_an_id_or_have_none(spark, tmp_path):
    # made-up texts; the last two of each id are near copies
    rng = random.Random(6)
    plain = lambda: " ".join("".join(rng.choice("abcdefghilmnoprst") for _ in range(5)) for _ in range(80)) + "."
    rows = [(i, t) for i in (7, None) for one, two in [(plain(), plain())] for t in (one, two, two + " end")]
    docs = spark.createDataFrame([*rows, rows[0], (None, "too short"), (7, "too short")], "doc_id long, text string")
    good = stages.keep_good_quality(spark, docs, "")
    assert sorted(r.text for r in good.collect()) == sorted(t for _, t in [*rows, rows[0]])
    kept = sorted(r.text.removesuffix(" end") for r in stages.keep_one_of_each_group(spark, good, "").collect())
    assert kept == sorted({t.removesuffix(" end") for _, t in rows})


def test_word_memory_is_bounded_by_bytes():
    from panelcast.llm.word_cache import WordCache

    cache = WordCache(str.encode, room=50_000, longest=20)
    for i in range(3000):
        words = ["the", f"w{i}", "x" * 2000 + str(i)]  # made-up words, a third of them without a blank for long
        assert cache.join(words) == "".join(words).encode()
    assert "the" in {**cache.recent, **cache.older} and len(cache.recent) + len(cache.older) < 700
    assert max(map(len, {**cache.recent, **cache.older})) <= 20


def test_round_trip_in_one_pass_equals_two(spark):
    path = vocabulary("byte_bpe_50k.json")
    docs = documents(spark, ODD_TEXTS)
    one = bpe_automaton.encode_texts(docs, path, decoded_column="decoded")
    two = bpe_automaton.decode_tokens(bpe_automaton.encode_texts(docs, path), path)
    assert one.orderBy("doc_id").collect() == two.orderBy("doc_id").collect()
