"""Token ids of whole texts, by a tokenizer file of the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

ID = np.dtype("<u4")
#: When a Python worker has met so many words, it forgets those not used since it last had; at about 150 bytes each.
MEMORY_WORDS = 400_000
#: Separators to Python that are no white space to the tokenizers' patterns, or the other way round.
_UNSURE_SPACE = re.compile(r"[\x1c-\x1f\u180e]")
#: A run of letters and the marks after it, if any; tokenizers always part them there.
_LETTERS_MARKS = re.compile(r"([^\W\d_]+)([.,;:!?$%&*#]*)")


class TextEncoder:
    """Encodes texts into little-endian 32-bit ids, remembering the words it has met.

    Tokenizers that drop white space treat each word by itself, so a word seen
    before needs no second run of the tokenizer. Others encode each text whole.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker per core already
        from tokenizers import Tokenizer

        self.tokenizer, self.known, self.older = Tokenizer.from_file(path), {}, {}
        suffix = json.loads(self.tokenizer.to_str())["model"].get("end_of_word_suffix")
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        if suffix:
            self.ends_word[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        self.by_word = self._ids(["One  two,\n3 four."])[0] == b"".join(self._ids(["One", "two,", "3", "four."]))

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, ID).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _word_ids(self, words: list[str]) -> list[bytes]:
        """The ids of each word. Runs of letters go in one text, parted at the tokens that end a word."""
        ids = np.frombuffer(self._ids([" ".join(words)])[0], ID)
        ends = ID.itemsize * (np.flatnonzero(self.ends_word[ids]) + 1)
        if len(ends) != len(words):
            return self._ids(words)
        whole, at = ids.tobytes(), [0, *ends.tolist()]
        return [whole[a:b] for a, b in zip(at, at[1:])]

    def _unknown(self, words: set[str]) -> list[str]:
        """The words without remembered ids; those remembered from before are carried over."""
        new = [w for w in words if w not in self.known]
        self.known.update((w, self.older[w]) for w in new if w in self.older)
        return [w for w in new if w not in self.known]

    def _learn(self, words: list[str]) -> None:
        parts, letters_only, others = {}, set(), set()
        for word in words:
            m = _LETTERS_MARKS.fullmatch(word)
            if m:
                letters, marks = m.groups()
                if self.lower and letters.isascii():
                    letters = letters.lower()
                parts[word] = letters, marks
                letters_only.add(letters)
                others.add(marks)
            else:
                others.add(word)
        for new, ids in ((letters_only, self._word_ids), (others, self._ids)):
            if new := self._unknown(new):
                self.known.update(zip(new, ids(new)))
        for word, (letters, marks) in parts.items():
            self.known[word] = self.known[letters] + self.known[marks]

    @property
    def lower(self) -> bool:
        """Whether capitals make no difference to the ids."""
        if not hasattr(self, "_lower"):
            self._lower = self._ids(["QUICK Brown"]) == self._ids(["quick brown"])
        return self._lower

    def encode(self, text: str) -> bytes:
        if not self.by_word or _UNSURE_SPACE.search(text):
            return self._ids([text])[0]
        words = text.split()
        try:
            return b"".join([self.known[w] for w in words])
        except KeyError:
            if len(self.known) > MEMORY_WORDS:
                self.known, self.older = {}, self.known
            self._learn(self._unknown(set(words)))
            return b"".join([self.known[w] for w in words])


_encoders: dict[str, TextEncoder] = {}


def encoder(path: str) -> TextEncoder:
    """This process's encoder for a tokenizer file; Spark reuses its Python workers."""
    if path not in _encoders:
        _encoders[path] = TextEncoder(path)
    return _encoders[path]


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def text_slices(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """Short slices of Arrow batches, so that only a few texts are unpacked at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def by_slice(function: Callable[[pa.RecordBatch], pa.RecordBatch]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function for ``mapInArrow`` from a function of a short slice of rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            yield function(part)
    return run
