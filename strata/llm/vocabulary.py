"""Token ids of whole texts with a word-level cache."""

from __future__ import annotations

import re
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: Between an ASCII letter or digit and ASCII punctuation no token spans both sides.
#: The pattern begins with the rarer side, which is found faster.
_BORDER = re.compile(rb"[!-/:-@\[-`{-~](?<=[0-9A-Za-z].)")
#: The same after any letter.
_LETTER_BORDER = re.compile(r"(?<=[^\W\d_])(?=[!-/:-@\[-`{-~])")


class WordTokenizer:
    """Encode texts by a tokenizer file that lower-cases, drops white space and
    marks word ends, such as ``word_bpe_49k.json``.

    Such a tokenizer treats every word alone, so each distinct word is encoded once
    per worker and then looked up. Ids are the same as those of encoding the whole
    text (special tokens are only recognised, never added)."""

    def __init__(self, path: str, most_words: int = 1_000_000):
        self.tokenizer = Tokenizer.from_file(path)
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        if not suffix:
            raise ValueError(f"{path} doesn't mark word ends")
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.ends_word[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith(suffix)]] = True
        self.most_words = most_words
        self.ids: dict[bytes, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        split = pc.ascii_split_whitespace(pa.array([self._spaced(text) for text in texts], pa.large_string()))
        words = split.values.dictionary_encode()
        distinct = words.dictionary.cast(pa.large_binary()).to_pylist()
        missing = set(distinct) - self.ids.keys()
        if len(self.ids) + len(missing) > self.most_words:
            self.ids = {word: self.ids[word] for word in set(distinct) - missing}
        self._learn(missing)
        ids = pa.array([self.ids[word] for word in distinct], pa.large_binary()).take(words.indices)
        ends = np.frombuffer(ids.buffers()[1], np.int64)[split.offsets.to_numpy()].tolist() if len(ids) else [0] * (len(texts) + 1)
        data = memoryview(ids.buffers()[2] or b"")
        return [bytes(data[a:b]) for a, b in zip(ends[:-1], ends[1:])]

    def _spaced(self, text: str) -> bytes:
        raw = text.encode()
        # A special token's string holds punctuation and is case-sensitive: leave such texts as they are.
        return raw if b"<|" in raw else _BORDER.sub(rb" \g<0>", raw.lower())

    def _learn(self, words: set[bytes]) -> None:
        rest = iter(words)
        while group := {w.decode(): w for w in islice(rest, 2048)}:
            # Most words are letters only. They need no cutting and are encoded many at once.
            self._learn_letters({text: word for text, word in group.items() if text.isalpha()})
            parts = {text: _LETTER_BORDER.sub(" ", text).split(" ") for text, word in group.items() if word not in self.ids}
            if any("<|" in text for text in parts):
                parts |= {text: [text] for text in parts if "<|" in text}
            new = {p: p.encode() for some in parts.values() for p in some}
            self._learn_letters({p: word for p, word in new.items() if word not in self.ids and p.isalpha()})
            self.ids.update((word, self._one(p).tobytes()) for p, word in new.items() if word not in self.ids)
            self.ids.update((group[text], b"".join(self.ids[new[p]] for p in some)) for text, some in parts.items())

    def _learn_letters(self, words: dict[str, bytes]) -> None:
        """Encode words of letters as one text, unless its ids don't show where each ends."""
        ids = self._one(" ".join(words))
        ends = 4 * (np.flatnonzero(self.ends_word[ids]) + 1)
        if len(ends) == len(words):
            ends, data = ends.tolist(), ids.tobytes()
            self.ids.update(zip(words.values(), map(data.__getitem__, map(slice, [0, *ends], ends))))

    def _one(self, text: str) -> np.ndarray:
        # Without the places of tokens in the text, which take longer than the ids.
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")


_LOADED: dict[str, WordTokenizer] = {}


def load(path: str) -> WordTokenizer:
    """The worker's tokenizer for ``path``; its cache outlives a task."""
    if path not in _LOADED:
        _LOADED[path] = WordTokenizer(path)
    return _LOADED[path]
