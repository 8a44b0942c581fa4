"""Byte-level BPE of texts in which nothing is special: a special token's string counts as ordinary text."""

from __future__ import annotations

import json
import re

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from .bpe_automaton import WORD_PATTERN, byte_letters

# The fast library's pattern search recurses over white space, so texts with longer runs go to the other one.
_LONG_BLANK = re.compile(r"\s{20000}")


class PlainEncoder:
    """Encodes with a ``tokenizers`` file whose merges are in the order of their ids."""

    def __init__(self, tokenizer_json: str):
        letters = byte_letters()
        parsed = json.loads(tokenizer_json)
        special = {t["content"] for t in parsed["added_tokens"]}
        ranks = {bytes(letters[c] for c in token): i for token, i in parsed["model"]["vocab"].items() if token not in special}
        self.labels = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.labels[i] = token
        self._fast = tiktoken.Encoding("plain", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._steady = Tokenizer.from_str(tokenizer_json)
        self._steady.encode_special_tokens = True
        self._steady.no_truncation()
        self._steady.no_padding()

    def encode(self, text: str) -> np.ndarray:
        if _LONG_BLANK.search(text):
            return np.array(self._steady.encode(text, add_special_tokens=False).ids, np.uint32)
        return self._fast.encode_to_numpy(text, disallowed_special=())
