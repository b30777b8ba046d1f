"""Token ids of whole texts, encoding each distinct word once.

The vocabularies for which this is right split texts at white space and between
letters, digits and punctuation before they merge. A text is cut at such places
where both neighbours are ASCII, the tokenizer encodes each distinct piece, and
the ids are put together again. The ids equal those of the whole text.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np

from flightlens.llm import texts

#: Distinct words that are remembered; beyond it, remembering starts anew.
REMEMBERED = 1_500_000
_TOGETHER = 500

_every_byte = np.arange(256)
# 0 white space, 1 letters, 2 digits, 3 other ASCII, 4 bytes that are never parted from their neighbours
_KINDS = np.full(256, 3, np.uint8)
_KINDS[~texts.SPACED] = 0
_KINDS[[x for x in range(128) if chr(x).isalpha()]] = 1
_KINDS[48:58] = 2
_KINDS[(_every_byte >= 128) | (_every_byte == ord("'"))] = 4


class Encoder:
    """Encodes texts with one tokenizer and remembers the words it has seen."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        # tasks fill the cores already, so the library's own threads only add work
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True  # words are ordinary text; control strings are known from the start
        self.control = {x.content.encode(): k for k, x in self.tokenizer.get_added_tokens_decoder().items()}
        self.zero, = self.tokenizer.encode("0", add_special_tokens=False).ids
        self._forget()

    def _forget(self) -> None:
        """Remember nothing but the control strings."""
        strings = [texts.LOWER[np.frombuffer(x, np.uint8)] for x in self.control]
        keys = np.array([texts.Fingerprints(x).of(np.array([0]), np.array([len(x)]))[0] for x in strings], np.uint64)
        order = np.argsort(keys)
        self.keys, self.ids = keys[order], np.array(list(self.control.values()), np.uint32)[order]
        self.first, self.count = np.arange(len(keys)), np.ones(len(keys), np.int64)

    def _control_spans(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int]]:
        """Where the vocabulary's control strings stand inside texts."""
        whole = data.tobytes()
        for string in self.control:
            at = whole.find(string)
            while at >= 0:
                end = at + len(string)
                if np.searchsorted(offsets, at, "right") == np.searchsorted(offsets, end - 1, "right"):
                    yield at, end
                at = whole.find(string, end)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the ``len + 1`` places where each text's ids begin.

        Control strings of the vocabulary, such as ``<|endoftext|>``, get their own ids.
        """
        control = list(self._control_spans(data, offsets))
        data = texts.LOWER[data]
        kinds = _KINDS[data]
        cut = np.ones(len(data) + 1, bool)
        left, right = kinds[:-1], kinds[1:]
        cut[1:-1] = ((left != right) & (left != 4) & (right != 4)) | (left == 2) & (right == 2) | (left == 0) | (right == 0)
        cut[offsets] = True
        for start, end in control:
            cut[start + 1:end] = False
            cut[[start, end]] = True
        edges = np.flatnonzero(cut)
        filled = kinds[edges[:-1]] > 0
        starts, ends = edges[:-1][filled], edges[1:][filled]
        keys, sample, word = np.unique(texts.Fingerprints(data).of(starts, ends), return_index=True, return_inverse=True)
        self._learn(keys, data, starts[sample], ends[sample])
        at = np.searchsorted(self.keys, keys)[word]
        count = self.count[at]
        begin = np.concatenate([[0], np.cumsum(count)])
        ids = self.ids[np.repeat(self.first[at] - begin[:-1], count) + np.arange(begin[-1])]
        return ids, begin[np.searchsorted(starts, offsets)]

    def _learn(self, keys: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        if len(self.keys) > REMEMBERED:
            self._forget()
        at = np.searchsorted(self.keys, keys)
        known = np.zeros(len(keys), bool)
        inside = at < len(self.keys)
        known[inside] = self.keys[at[inside]] == keys[inside]
        new = np.flatnonzero(~known)
        if not len(new):
            return
        whole = data.tobytes()
        words = [whole[a:b].decode("utf-8", "replace") for a, b in zip(starts[new], ends[new])]
        ids, count = self._encoded(words)
        first = len(self.ids) + np.cumsum(count) - count
        at = at[new]
        self.keys, self.first, self.count = (np.insert(old, at, more) for old, more in (
            (self.keys, keys[new]), (self.first, first), (self.count, count)))
        self.ids = np.concatenate([self.ids, ids])

    def _encoded(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row and how many each has.

        Many words are encoded at once, parted by a zero, which never merges
        with its neighbours. Words that have a zero themselves go alone.
        """
        lines, sizes, plain = [], [], 0
        for k, word in enumerate([*words, "0"]):
            if "0" in word or k - plain == _TOGETHER:
                if k > plain:
                    lines.append(" 0 ".join(words[plain:k]))
                    sizes.append(k - plain)
                plain = k
            if "0" in word and k < len(words):
                lines.append(word)
                sizes.append(1)
                plain = k + 1
        found, counts = [], []
        for line, size in zip(self.tokenizer.encode_batch_fast(lines, add_special_tokens=False), sizes):
            ids = np.array(line.ids, np.uint32)
            if size > 1:
                parting = np.flatnonzero(ids == self.zero)
                counts.append(np.diff(np.concatenate([[-1], parting, [len(ids)]])) - 1)
                ids = ids[ids != self.zero]
            else:
                counts.append([len(ids)])
            found.append(ids)
        return np.concatenate(found), np.concatenate(counts).astype(np.int64)


@lru_cache(maxsize=2)
def encoder(definition: str) -> Encoder:
    """The encoder of a tokenizer's JSON definition; a Python worker keeps it between tasks."""
    return Encoder(definition)
