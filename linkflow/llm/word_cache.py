"""A bounded memory of what a process has computed for words that recur."""

from __future__ import annotations


class WordCache(dict):
    """``cache[word]`` is ``compute(word)``, kept from the second time that a word comes up.

    Most distinct words of a corpus occur once, so waiting for a second sighting keeps the room for
    words that pay. Sightings are marked by hash in a fixed table; a clash only keeps a word early."""

    limit = 200_000
    longest = 64

    def __init__(self):
        super().__init__()
        self._seen = bytearray(1 << 22)

    def compute(self, word):
        raise NotImplementedError

    def __missing__(self, word):
        value = self.compute(word)
        place = hash(word) & (1 << 22) - 1
        if not self._seen[place]:
            self._seen[place] = 1
        elif len(self) < self.limit and len(word) <= self.longest:
            self[word] = value
        return value
