"""Language identification by character models with interpolated Kneser-Ney smoothing.

For each language a model of the letter that follows the last few is trained. A
text gets the language whose model needs the fewest nats per letter. All models
share sorted arrays of n-gram hashes, one per order, beside which lie each
language's log probabilities with the lower orders mixed in. Most letters thus
take a single look-up for all languages; only n-grams that no language has seen
go on to shorter ones. A text that even its best language finds far more
surprising than the texts it was calibrated on is rejected.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from changeflow.llm.shingles import mixed, numbers, text_chunks

ORDER = 4
#: Labelled documents that the models learn from, over all languages.
SAMPLE_DOCUMENTS = 2000
#: Characters that one of them gives at most, in so many pieces. Prediction always reads whole texts.
SAMPLE_CHARS, SAMPLE_PIECES = 50_000, 50
#: Characters of one text that are taken at once.
PIECE_CHARS = 1 << 20
#: Letters that a model has never seen share their probability evenly over so many.
ALPHABET = 1 << 16
UNKNOWN = "und"
#: Numbers of characters, as powers of two, for which it is known how surprising a text may be.
LENGTHS = range(3, 15)
_BREAK = "\0" * (ORDER - 1)
_FACTORS = numbers(ORDER, 9)
_letters = np.zeros(0, bool)


def letter_codes(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower-case letters as code points, any run of other characters as one space.

    Also returns where each text begins, and its number of letters. Between and
    around texts lie breaks that n-grams see as such.
    """
    global _letters
    if not len(_letters):
        _letters = np.array([chr(c).isalpha() for c in range(0x110000)])
    texts = [t.lower() for t in texts]
    codes = np.frombuffer((_BREAK + "".join(t + _BREAK for t in texts)).encode("utf-32-le", "replace"), np.uint32)
    starts = len(_BREAK) + np.concatenate([[0], np.cumsum([len(t) + len(_BREAK) for t in texts])])
    letter = _letters[codes]
    codes = np.where(letter | (codes == 0), codes, 32)
    keep = codes != 32
    keep[1:] |= codes[:-1] != 32
    count = np.concatenate([[0], np.cumsum(letter)])
    return codes[keep].astype(np.uint64), np.concatenate([[0], np.cumsum(keep)])[starts], np.diff(count[starts])


def gram_hashes(codes: np.ndarray, n: int, at: np.ndarray | None = None) -> np.ndarray:
    """The hash of the ``n`` letters from each position on, or from the positions ``at``."""
    take = (lambda k: codes[k : len(codes) - n + 1 + k]) if at is None else (lambda k: codes[at + k])
    return mixed(sum(take(k) * _FACTORS[k] for k in range(n)) + np.uint64(n))


def find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The place of each wanted hash in the sorted ``keys``, and whether it is there."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


class LanguageModels:
    """The models of all languages, and what their scores were calibrated to."""

    def __init__(self, texts: dict[str, list[str]]):
        self.languages = sorted(texts)
        counted = [self._count(letter_codes(texts[name])[0]) for name in self.languages]
        self.keys, self.log_p, self.log_rest = [None], [None], []
        p = np.full((len(counted), 1), 1 / ALPHABET)
        for n in range(1, ORDER + 1):
            every = [np.concatenate([c[n][k] for c in counted]) for k in range(3)]
            keys, first = np.unique(every[0], return_index=True)
            context, suffix = every[1][first], every[2][first]
            to_context, to_suffix = ((find(self.keys[n - 1], h)[0] if n > 1 else np.zeros(len(keys), np.int64)) for h in (context, suffix))
            rest, lower, p = np.ones((len(counted), p.shape[1])), p, np.zeros((len(counted), len(keys)))
            for i, c in enumerate(counted):
                own, own_context, _, count = c[n]
                ones, twos = (count == 1).sum(), (count == 2).sum()
                discount = ones / (ones + 2 * twos) if ones and twos else 0.5
                _, group = np.unique(own_context, return_inverse=True)
                total, kinds = np.bincount(group, count), np.bincount(group)
                at = np.searchsorted(keys, own)
                rest[i, to_context[at]] = (discount * kinds / total)[group]
                p[i] = rest[i, to_context] * lower[i, to_suffix]
                p[i, at] += (count - discount) / total[group]
            self.keys.append(keys)
            self.log_p.append(np.log(p).astype(np.float32))
            self.log_rest.append(np.log(rest).astype(np.float32))
        self.scale, self.usual, self.limit = 1.0, np.zeros(len(counted)), np.full((len(counted), len(LENGTHS)), np.inf)

    @staticmethod
    def _count(codes: np.ndarray) -> dict[int, tuple[np.ndarray, ...]]:
        """For each order its n-grams: hash, hashes of context and suffix, and count.

        Only the highest order counts occurrences; the lower ones count the
        different letters that come before an n-gram.
        """
        found, at, n = {}, np.arange(len(codes) - ORDER + 1), ORDER
        while n:
            keys, first, count = np.unique(gram_hashes(codes, n, at), return_index=True, return_counts=True)
            at = at[first]
            shorter = [gram_hashes(codes, n - 1, x) if n > 1 else np.zeros(len(at), np.uint64) for x in (at, at + 1)]
            found[n] = keys, *shorter, count
            at, n = at + 1, n - 1
        return found

    def nats(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """For each text, the nats per letter that each language needs, and its number of letters."""
        total, letters = np.zeros((len(self.languages), len(texts))), np.zeros(len(texts), np.int64)
        pieces = [(i, t[k : k + PIECE_CHARS]) for i, t in enumerate(texts) for k in range(0, len(t), PIECE_CHARS)]
        held = 0
        run: list[tuple[int, str]] = []
        for piece in [*pieces, None]:
            if run and (piece is None or held + len(piece[1]) > PIECE_CHARS):
                of = np.array([i for i, _ in run])
                sums, count = self._sums([t for _, t in run])
                np.add.at(total, (slice(None), of), sums)
                np.add.at(letters, of, count)
                run, held = [], 0
            if piece:
                run.append(piece)
                held += len(piece[1])
        return -total / np.maximum(letters, 1), letters

    def _sums(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        codes, starts, letters = letter_codes(texts)
        out = np.zeros((len(self.languages), len(texts)))
        at, n = np.arange(len(codes) - ORDER + 1), ORDER  # n-grams, told by the place of their first letter
        of = np.searchsorted(starts, at + ORDER - 1, "right") - 1
        while len(at):
            if n == 0:
                out -= math.log(ALPHABET) * np.bincount(of, minlength=len(texts))
                break
            place, there = find(self.keys[n], gram_hashes(codes, n, at if n < ORDER else None))
            for i, log_p in enumerate(self.log_p[n]):
                out[i] += np.bincount(of, np.where(there, log_p[place], 0), len(texts))
            at, of = at[~there], of[~there]
            before, there = find(self.keys[n - 1], gram_hashes(codes, n - 1, at)) if n > 1 else (np.zeros(len(at), np.int64), True)
            for i, log_rest in enumerate(self.log_rest[n - 1]):
                out[i] += np.bincount(of, np.where(there, log_rest[before], 0), len(texts))
            at, n = at + 1, n - 1
        return out, letters

    def calibrate(self, texts: list[str], languages: list[str]) -> None:
        """Fit, on texts that weren't trained on, how sure a lead is and how surprising a text may be."""
        nats, letters = self.nats(texts)
        true = np.array([self.languages.index(x) for x in languages])
        known = np.flatnonzero(letters)
        if not len(known):
            return
        nats, letters, true = nats[:, known], letters[known], true[known]
        loss = {s: -np.log(np.maximum(self._shares(nats, s)[true, np.arange(len(true))], 1e-12)).mean() for s in 2.0 ** np.arange(-3, 8)}
        self.scale = min(loss, key=loss.get)
        best = nats.argmin(axis=0)
        for i in range(len(self.languages)):
            if (best == i).any():
                self.usual[i] = np.median(nats[i, best == i])
        for k, length in enumerate(LENGTHS):
            above, best, letters = self._above(*self.nats([t[: 1 << length] for t in texts]))
            above, best = above[letters > 0], best[letters > 0]
            for i in np.unique(best):
                # A language with few texts takes the deviations of all.
                self.limit[i, k] = 3 * np.quantile(above[best == i] if (best == i).sum() >= 20 else above, 0.99)

    def _above(self, nats: np.ndarray, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """How far each text lies above what is usual for its best language, that language, and the letters."""
        best = nats.argmin(axis=0)
        return nats[best, np.arange(len(best))] - self.usual[best], best, letters

    @staticmethod
    def _shares(nats: np.ndarray, scale: float) -> np.ndarray:
        x = np.exp(-scale * (nats - nats.min(axis=0)))
        return x / x.sum(axis=0)

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """For each text its language, how sure that is (0 to 1), and whether it is rejected.

        A text is rejected if it has no letter, or if its nats per letter lie
        above what is usual for its language by more than three times what 99 %
        of the calibration's texts, cut to its length, stay below.
        """
        nats, letters = self.nats([t or "" for t in texts])
        above, best, _ = self._above(nats, letters)
        each, size = np.arange(len(texts)), np.log2(np.maximum(letters, 1))
        odd = above > self.limit[best, np.clip(size.astype(int) - LENGTHS[0], 0, len(LENGTHS) - 1)]
        score = np.where(letters > 0, self._shares(nats, self.scale)[best, each], 0.0)
        return [self.languages[b] if n else UNKNOWN for b, n in zip(best, letters)], score, odd | (letters == 0)


def sampled_text(text: Column) -> Column:
    """A text as it is, or if it is long, pieces from its beginning to its end."""
    size = SAMPLE_CHARS // SAMPLE_PIECES
    start = lambda k: F.floor((F.length(text) - size) * k / (SAMPLE_PIECES - 1)).cast("int") + 1
    pieces = F.transform(F.sequence(F.lit(0), F.lit(SAMPLE_PIECES - 1)), lambda k: F.substring(text, start(k), F.lit(size)))
    return F.when(F.length(text) <= SAMPLE_CHARS, text).otherwise(F.array_join(pieces, " "))


def train(labelled: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> LanguageModels | None:
    """Models from a table with doc_id, text and lang, rows with a null left out; None if no row is left.

    At most about ``sample_documents`` rows are collected, spread evenly over
    the languages and picked by a hash of their id. A fifth of them calibrates.
    """
    labelled = labelled.where("text IS NOT NULL AND lang IS NOT NULL AND doc_id IS NOT NULL")
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    picked = F.lit(False)
    for lang, n in counts.items():
        picked |= (F.col("lang") == lang) & (draw < math.ceil(1_000_000 * min(1, sample_documents / len(counts) / n)))
    rows = sorted((r["doc_id"], r["text"], r["lang"]) for r in labelled.where(picked).select("doc_id", sampled_text(F.col("text")).alias("text"), "lang").collect())
    return _fit(rows) if rows else None


def _fit(rows: list[tuple[int, str, str]]) -> LanguageModels:
    turn: dict[str, int] = {}
    texts: dict[str, list[str]] = {}
    kept_back = []
    for _, text, lang in rows:
        turn[lang] = turn.get(lang, 0) + 1
        if turn[lang] % 5:
            texts.setdefault(lang, []).append(text)
        else:
            kept_back.append((text, lang))
    models = LanguageModels(texts)
    if kept_back:
        models.calibrate(*map(list, zip(*kept_back)))
    return models


def identify(docs: DataFrame, models: LanguageModels | None) -> DataFrame:
    """``docs`` with three more columns, in place of any of these names: lang_pred, score and rejected.

    Texts that are null or have no letter are ``und``, with the score 0, and
    rejected. Without models that holds for all.
    """
    docs = docs.drop("lang_pred", "score", "rejected")
    schema = StructType(list(docs.schema.fields)).add("lang_pred", "string").add("score", "double").add("rejected", "boolean")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _, _ in text_chunks(batches):
            texts = rows["text"].to_pylist()
            found = models.predict(texts) if models else ([UNKNOWN] * len(texts), np.zeros(len(texts)), np.ones(len(texts), bool))
            yield pa.RecordBatch.from_arrays([*rows.columns, *map(pa.array, found)], schema.names)

    return docs.mapInArrow(predict, schema)
