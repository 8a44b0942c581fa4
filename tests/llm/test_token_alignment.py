"""Alignment of two tokenizers against a set of shared offsets, on texts made up here."""

import hashlib
import os
import random
from collections import Counter
from itertools import accumulate

import sentencepiece
from tokenizers import Tokenizer

from panelcast.llm import token_alignment
from panelcast.llm.bpe_automaton import byte_letters

TEXTS = [None, "", " ", "a", "  two  blanks ", "é ß\n\n\ty", "x<|endoftext|>y <s> </s>", "▁ is no blank", "ünïcödé 😀 text", "The quick brown fox, " * 40, " " * 1_200_000 + "a", "internationalization of tokenizers"]


def test_groups_are_cut_at_shared_offsets():
    rng = random.Random(1)
    for _ in range(3000):
        n, p = rng.randint(1, 60), rng.choice([0.1, 0.5, 0.9, 0.97])
        a, b = (sorted({x for x in range(n) if rng.random() < p} | {n}) for _ in range(2))
        sizes = token_alignment.group_sizes(a, b)
        assert [[ends[i - 1] for i in accumulate(s)] for ends, s in zip((a, b), sizes)] == [sorted({*a} & {*b})] * 2


def test_documents_equal_the_libraries(spark, tmp_path):
    folder = os.environ["TOKENIZER_DIR"]
    spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, n_a int").write.parquet(str(tmp_path / "documents.parquet"))
    byte = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    byte.encode_special_tokens = True
    piece = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    letters, links, rows = byte_letters(), {}, {}
    for i, text in enumerate(TEXTS):
        a = byte.encode(" " + text, add_special_tokens=False).ids if text else []
        b = piece.encode(text) if text else []
        a_bytes = [bytes(letters[c] for c in byte.id_to_token(x)) for x in a]
        b_bytes = [bytes([int(p[3:5], 16)]) if len(p := piece.id_to_piece(x)) == 6 and p.startswith("<0x") else p.replace("▁", " ").encode() for x in b]
        if not text or b"".join(a_bytes) != b"".join(b_bytes):
            links[i], rows[i] = [], (0, 0, "")
            continue
        a_ends, b_ends = (dict(zip(accumulate(map(len, x)), ids)) for x, ids in ((a_bytes, a), (b_bytes, b)))
        groups, low = [], 0
        for end in sorted({*a_ends} & {*b_ends}):
            groups.append("|".join(",".join(str(x) for e, x in ends.items() if low < e <= end) for ends in (a_ends, b_ends)) if len(text) < 10_000 else "")
            low = end
        links[i] = [(a_ends[e], b_ends[e]) for e in sorted({*a_ends} & {*b_ends})]
        rows[i] = (len(a), len(b), hashlib.sha256(";".join(groups).encode()).hexdigest() if len(text) < 10_000 else None)
    counts = Counter(x for pairs in links.values() for x in pairs)
    best = {b: max(n for (_, y), n in counts.items() if y == b) for _, b in counts}
    got = {r.doc_id: r for r in token_alignment.document_alignment(spark, str(tmp_path)).collect()}
    for i, pairs in links.items():
        row = got[i]
        assert (row.n_a, row.n_b) == rows[i][:2] and rows[i][2] in (row.groups_sha256, None)
        assert (row.n_groups, row.n_links) == (len(pairs), len(pairs))
        assert (row.count_sum, row.n_best) == (sum(counts[x] for x in pairs), sum(counts[x] == best[x[1]] for x in pairs))
    spark.createDataFrame([], "doc_id long, text string").write.parquet(str(tmp_path / "none" / "documents.parquet"))
    assert token_alignment.document_alignment(spark, str(tmp_path / "none")).count() == 0
