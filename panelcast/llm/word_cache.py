"""A bounded memory of encoded words, for encoders that meet the same words again and again."""

from __future__ import annotations

from collections.abc import Callable


class WordCache:
    """Joins the encodings of words, and remembers those of short ones.

    New words fill one table; once it holds about ``room`` bytes it takes the place of the
    table before it, from which words still in use move over. So frequent words stay,
    and memory stays below twice ``room`` whatever the texts hold.
    """

    def __init__(self, encode: Callable[[str], bytes], room: int = 24 << 20, longest: int = 40):
        self.encode, self.room, self.longest = encode, room, longest
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.used = 0

    def join(self, words: list[str]) -> bytes:
        """The encodings of ``words``, one after the other."""
        return b"".join([self._some(words[at : at + 50_000]) for at in range(0, len(words), 50_000)])

    def _some(self, words: list[str]) -> bytes:
        recent, older, long = self.recent, self.older, {}
        for word in set(words).difference(recent):
            ids = older.get(word)
            if ids is None:
                ids = self.encode(word)
            if len(word) > self.longest:
                long[word] = ids
            else:
                recent[word] = ids
                self.used += 170 + len(word) + len(ids)  # with the objects' own size
        out = b"".join([long[w] if w in long else recent[w] for w in words] if long else [recent[w] for w in words])
        if self.used > self.room:
            self.recent, self.older, self.used = {}, recent, 0
        return out
