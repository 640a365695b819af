"""Token ids of whole texts, computed batch by batch on the executors."""

from __future__ import annotations

import codecs
import os
import re
from array import array
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Characters handed to the tokenizer at once; bounds the memory of its result.
CHUNK_CHARS = 500_000
#: Bytes of text split into words at once; a longer text is split alone.
SPLIT_BYTES = 8_000_000
#: Words whose ids a task remembers; with more, it starts afresh.
MEMORY_WORDS = 1_000_000
#: Written between words that are encoded together; it has one id of its own.
BETWEEN = "|"

#: How byte-level models write each byte: as that Latin-1 character, or a letter from U+0100 on if it isn't printable.
_UNPRINTABLE = [b for b in range(256) if b <= 0x20 or 0x7F <= b <= 0xA0 or b == 0xAD]
_BYTE_LETTERS = "".join(chr(0x100 + _UNPRINTABLE.index(b) if b in _UNPRINTABLE else b) for b in range(256))

_BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")


class TextEncoder:
    """A tokenizer that encodes repeated words once.

    That is right where ids ignore spaces and the case of A-Z, and part a word
    from a comma or full stop after it, which is tried out first. Other
    tokenizers get the texts as they are.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._known: dict[str, bytes] = {"": b""}
        whole, *parts = self._encoded(["Is it  SO, 12 3?\nit's.", "is", "it", "so", ",", "12", "3?", "it's", "."])
        self._by_word = whole == b"".join(parts)
        self._plain = self._by_bytes = False
        for kind, tried in (("_plain", ["thoroughly", "isnt", "q"]), ("_by_bytes", ["Étiononque", "größe", "àíñ", "слово", "東京"])):
            setattr(self, kind, list(self._alone(tried).values()) == self._encoded(tried))
        self._between = np.frombuffer(self._encoded([BETWEEN])[0], dtype="<u4")

    def _encoded(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, dtype="<u4").tobytes() for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _whole(self, text: str) -> bytes:
        """Encode a text in long parts that begin with a single space, where no token crosses."""
        cuts = [0]
        while len(text) - cuts[-1] > CHUNK_CHARS and (space := _BETWEEN_WORDS.search(text, cuts[-1] + CHUNK_CHARS)):
            cuts.append(space.start())
        return b"".join(self._encoded([text[a:b]])[0] for a, b in pairwise([*cuts, len(text)]))

    def _alone(self, words: list[str]) -> dict[str, bytes]:
        """Ids by the model alone, for those words of letters that stay so when normalised."""
        text, normalizer = " ".join(words), self._tokenizer.normalizer
        text = normalizer.normalize_str(text) if normalizer else text
        spelled = codecs.charmap_decode(text.encode(), "strict", _BYTE_LETTERS)[0].split(_BYTE_LETTERS[0x20])
        tokenize = self._tokenizer.model.tokenize
        return {
            word: array("I", [token.id for token in tokenize(letters)]).tobytes()
            for word, normal, letters in zip(words, text.split(" "), spelled, strict=True)
            if normal.isalpha()
        }

    def _learn(self, words: list[str]) -> None:
        """Encode new words: those of letters by the model alone, others together, as a call costs more than a word."""
        known = self._known
        ended = [word for word in words if word[-1] in ",." and word[:-1].isalpha()]
        new = {word[:-1] for word in ended}.union(words).difference(ended)
        new = [word for word in new if word not in known]
        letters = [w for w in new if w.isalpha() and (self._plain if w.isascii() else self._by_bytes)]
        known.update(self._alone(letters) if letters else {})
        other = [word for word in new if word not in known]
        other = [*set(other), ",", "."]
        own = [w for w in other if BETWEEN in w] if len(self._between) == 1 else other
        known.update(zip(own, self._encoded(own), strict=True))
        rest = [w for w in other if w not in known]
        for i in range(0, len(rest), 10_000):
            some = rest[i : i + 10_000]
            ids = self._encoded([f" {BETWEEN} ".join(some)])[0]
            cuts = np.flatnonzero(np.frombuffer(ids, dtype="<u4") == self._between[0]).tolist()
            ends = [*cuts, len(ids) // 4]
            starts = [0, *(c + 1 for c in cuts)]
            known.update(zip(some, (ids[4 * a : 4 * b] for a, b in zip(starts, ends, strict=True)), strict=True))
        for word in ended:
            known[word] = known[word[:-1]] + known[word[-1]]

    def ids(self, texts: pa.Array, end_id: int) -> Iterator[np.ndarray]:
        """The ids of each text in order, closed by ``end_id``; null counts as empty."""
        end = np.array([end_id], dtype="<u4")
        if not self._by_word:
            for text in texts:
                yield np.concatenate([np.frombuffer(self._whole(text.as_py() or ""), dtype="<u4"), end])
            return
        sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        first = 0
        while first < len(texts):
            before = sizes[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(sizes, before + SPLIT_BYTES, side="right")))
            yield from self._by_words(texts.slice(first, last - first), end)
            first = last

    def _by_words(self, texts: pa.Array, end: np.ndarray) -> Iterator[np.ndarray]:
        """Look up each different word once, then lay out the ids of all words by number."""
        one_line = pc.replace_substring(pc.fill_null(texts.cast(pa.large_string()), ""), "\n", " ")
        # Lower-casing comes second, as Arrow gets it wrong for slices of an array.
        split = pc.split_pattern(pc.ascii_lower(one_line), " ")
        coded = split.flatten().dictionary_encode()
        words = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self._known) + len(words) > MEMORY_WORDS:
            self._known = {"": b""}
        found = list(map(self._known.get, words))
        if new := [i for i, ids in enumerate(found) if ids is None]:
            self._learn([words[i] for i in new])
            for i in new:
                found[i] = self._known[words[i]]
        table = np.frombuffer(b"".join(found), dtype="<u4")
        lengths = np.fromiter(map(len, found), dtype=np.int64, count=len(found)) // 4
        starts = np.cumsum(lengths) - lengths
        word = coded.indices.to_numpy()
        length = lengths[word]
        ends = np.concatenate([[0], np.cumsum(length)])
        ids = table[np.repeat(starts[word] - ends[:-1], length) + np.arange(ends[-1])]
        bounds = ends[split.offsets.to_numpy() - split.offsets[0].as_py()]
        for a, b in pairwise(bounds.tolist()):
            yield np.concatenate([ids[a:b], end])
