"""Token ids of many texts with a tokenizer that never joins text across white space.

Words repeat far more often than texts do. Each word is therefore encoded once per worker and its ids are looked up
afterwards. New words are encoded many at a time, which costs half as much as one by one. All else is done on whole
columns of words, because a corpus has too many different ones to touch each in Python."""

from __future__ import annotations

import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: Bytes of words and ids that are remembered. Longer words than LONGEST are not: text without spaces has only such.
REMEMBERED = 24 << 20
LONGEST = 40
#: New words that are encoded as one text.
JOINED = 100

#: A full stop or comma between a Latin letter and white space is a token of its own. (The dotted capital I is left out:
#: its lower case ends with a combining dot, which would join the full stop.)
_STOP = r"([A-Za-zÀ-ÖØ-öø-įı-ɏ])([.,])( |\n|\z)"


@dataclass
class Words:
    """Words with the ids of each, one after the other in ``ids``."""

    words: pa.Array
    size: np.ndarray
    ids: np.ndarray

    def of(self, place: np.ndarray) -> np.ndarray:
        """The ids of the words at these places, joined."""
        begin, length = (np.cumsum(self.size) - self.size)[place], self.size[place]
        return self.ids[np.repeat(begin - np.cumsum(length) + length, length) + np.arange(length.sum())]

    def at(self, place: np.ndarray) -> Words:
        """The words at these places, with their ids."""
        return Words(self.words.take(pa.array(place)), self.size[place], self.of(place))

    def with_(self, other: Words) -> Words:
        return Words(pa.concat_arrays([self.words, other.words]), np.append(self.size, other.size), np.append(self.ids, other.ids))


NONE = Words(pa.array([], pa.string()), np.zeros(0, np.int64), np.zeros(0, "<u4"))


class WordEncoder:
    """Encodes texts to little-endian 32-bit ids. Texts are cut at spaces and line feeds, which no token spans."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.known = NONE
        self.mark, self.mark_id = self._find_mark()

    def _find_mark(self) -> tuple[str | None, int]:
        """A rare word that is one token. It stands between new words and shows where the ids of each end."""
        for token, number in sorted(self.tokenizer.get_vocab().items(), key=lambda entry: -entry[1])[:2000]:
            word = token.removesuffix("</w>")
            if word.isascii() and word.isalpha() and self.tokenizer.encode(word, add_special_tokens=False).ids == [number]:
                return word, number
        return None, -1

    def __call__(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text; none for a null one."""
        texts = pc.replace_substring_regex(pc.fill_null(texts, ""), _STOP, r"\1 \2\3")
        words = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        named = words.flatten().dictionary_encode()
        # The few words at hand are hashed, and the many known ones looked up among them; none of the known is copied.
        at = pc.index_in(self.known.words, named.dictionary)
        held = np.flatnonzero(at.is_valid().to_numpy(zero_copy_only=False))
        place = np.full(len(named.dictionary), -1, np.int64)
        place[at.drop_null().to_numpy()] = np.arange(len(held))
        new = self._encode(named.dictionary.filter(pa.array(place < 0)))
        place[place < 0] = len(held) + np.arange(len(new.size))
        every = self.known.at(held).with_(new)
        place = place[named.indices.to_numpy()]
        ids = every.of(place).tobytes()
        end = np.concatenate([[0], np.cumsum(every.size[place])])
        cuts = (4 * end[np.concatenate([[0], np.cumsum(words.value_lengths().to_numpy())])]).tolist()
        self._remember(new)
        return [ids[a:b] for a, b in zip(cuts, cuts[1:])]

    def _remember(self, new: Words) -> None:
        if not len(new.size):
            return
        short = pc.less_equal(pc.binary_length(new.words), LONGEST)
        place = np.flatnonzero(short.to_numpy(zero_copy_only=False))
        new = Words(new.words.filter(short), new.size[place], new.of(place))
        if self.known.words.nbytes + self.known.ids.nbytes > REMEMBERED:
            self.known = NONE
        self.known = self.known.with_(new)

    def _encode(self, words: pa.Array) -> Words:
        if not len(words):
            return NONE
        cuts = np.append(np.arange(0, len(words), JOINED), len(words))
        texts = pc.binary_join(pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), words), f" {self.mark} ").to_pylist() if self.mark else []
        size, ids = [], []
        together = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False) if texts else [None] * (len(cuts) - 1)
        for begin, end, found in zip(cuts, cuts[1:], together):
            own = np.array(found.ids if found else [], "<u4")
            marks = np.flatnonzero(own == self.mark_id)
            if found and len(marks) == end - begin - 1:
                size.append(np.diff(np.concatenate([[-1], marks, [len(own)]])) - 1)
                ids.append(np.delete(own, marks))
            else:  # a word holds the mark
                alone = [np.array(e.ids, "<u4") for e in self.tokenizer.encode_batch_fast(words[begin:end].to_pylist(), add_special_tokens=False)]
                size.append(np.array([len(i) for i in alone]))
                ids += alone
        return Words(words, np.concatenate(size).astype(np.int64), np.concatenate(ids).astype("<u4"))


_encoders: dict[int, WordEncoder] = {}


def encoder(definition: str) -> WordEncoder:
    """The worker's encoder for a tokenizer, kept from task to task.

    Each task has one core, so threads of the tokenizer would only cost memory."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    key = hash(definition)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = WordEncoder(definition)
    return _encoders[key]
