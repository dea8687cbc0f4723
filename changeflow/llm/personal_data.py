"""Personal data in texts: patterns for the usual forms, and a sequence model for the others.

Four kinds are looked for: e-mail addresses, IP addresses, card numbers and phone
numbers. Patterns find the forms that are written as usual. A linear-chain
conditional random field then labels the words around anything with a digit or
a bracket by their shape, and so finds numbers and addresses that are spaced,
masked or garbled. Its spans must pass the same arithmetic checks as those of
the patterns, and never replace one of them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from changeflow.llm.shingles import text_chunks

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, int]  # kind (its place in KINDS), start, end

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# No match starts inside a run of digits, so long runs are tried once.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")
_MARKED = re.compile(r"[0-9@\[(]")
_WORD = re.compile(r"[^\x20\x09-\x0D]+")


def is_card(digits: str) -> bool:
    """Whether 13 to 19 digits pass the Luhn check."""
    if not 13 <= len(digits) <= 19:
        return False
    twice = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in twice)) % 10 == 0


def is_ip(parts: list[str]) -> bool:
    """Whether these are four numbers up to 255."""
    return len(parts) == 4 and all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in parts)


def pattern_spans(text: str) -> list[Span]:
    """The spans of the patterns, by kind and start; those of one kind don't overlap."""
    out, end = [], 0
    for m in _DOMAIN.finditer(text):
        start = m.start()
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            end = m.end()
            out.append((0, start, end))
    out += [(1, *m.span()) for m in _IP.finditer(text) if is_ip(m[0].split("."))]
    out += [(2, *m.span()) for m in _CARD.finditer(text) if m.end() - m.start() >= 13 and is_card(_NOT_DIGIT.sub("", m[0]))]
    return out + [(3, *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_NOT_DIGIT.sub("", m[0])) <= 15]


#: Labelled lines to learn from, made up for this purpose: {kind:span}. The rest of a line is no personal data.
EXAMPLES = """
call {phone:(017) 555-7713} today
or {phone:017-555-7713} at noon
fax {phone:(0211) 555 0142} until five
her number {phone:017.555.7713} is new
ring {phone:0171/5550123} please
mobile {phone:0171 5550123} only
office {phone:030 5550 1234} or mail
{phone:(555) 555-0199} is mine
line {phone:+1$$$ (168)### 555-5254***} and more
night {phone:+1%%% (974)&&& 555-3436!!} if urgent
abroad {phone:0049 171 5550123} works
text {phone:555 010 9944} instead
{phone:(487)*** 555-7209%%%} was the old one
write {email:jane.doe [at] mail.example.com} now
to {email:jane.doe(at)mail.example.com} or so
from {email:jane [at] example [dot] com} again
{email:j.doe (at) example (dot) org} answers
ask {email:jane.55 @ mail4.example.com} first
see {email:office[at]example[dot]net} there
mail {email:the.23$$$ @ mail3.example.com} soon
host {ip:10[.]0[.]12[.]1} was down
from {ip:192[.]168[.]7[.]20} at night
block {ip:172(.)16(.)254(.)3} there
card {card:4111.1111.1111.1111} expired
paid with {card:4111/1111/1111/1111} once
use {card:5500_0000_0000_0004} here
no {card:4012.8888.8888.1881} is lost
on 2026-03-02 we met
at 12:30 or 14:45 then
cost 1,200.50 or 99 in all
book 978-3-16-148410-0 is out
about 3.14159 or 2.71828 of it
version 1.2.3 and 10.4 too
page 12 of 340 is blank
order 20391833 was sent
see [1] and [23] for more
as shown (see 4) before
number 9807915762804490 is a stock code
years 1999 2004 2012 were dry
rows 100 200 300 400 were cut
in (2019) and (2020) both
token "d03c80004c73dc9e548fee51b23b527780d4f20" leaked
sizes 10x20x30 and 4x4 fit
from 1914-1918 and 1939-1945 there
section 4.2.1.3 says so
won 3-1 and 2-0 away
part 555-A7 fits
it [sic] was (as ever) late
room 101 or 102 (left) is free
price 12.50 24.90 and 36.00 each
scores @ home were 10 11 12
"""

#: Words of a long run that are labelled at once, and how many more on both sides: more than any span has,
#: since even a card number written digit by digit has 19.
PIECE, OVERLAP = 128, 32

STATES = ["O"] + [f"{edge}-{kind}" for kind in KINDS for edge in "BI"]


@lru_cache(1 << 16)
def shape(word: str) -> str:
    """A word's shape: letters as a, digits as their number, other characters as they are."""
    word = re.sub(r"[$%&#*!,;:?\"']+$", "", word)
    word = re.sub(r"(?i)[\[(]at[\])]", "@@", word)
    word = re.sub(r"(?i)[\[(](dot|\.)[\])]", "..", word)
    word = re.sub(r"[^\W\d_]+", "a", word)
    return re.sub(r"[0-9]+", lambda m: str(min(len(m[0]), 9)), word)[:40]


@lru_cache(1 << 16)
def features(word: str) -> tuple[str, ...]:
    """What the model knows of a word: its shape, the marks in it and its number of digits."""
    form, digits = shape(word), _NOT_DIGIT.sub("", word)
    marks = "".join(sorted(set(re.sub(r"[a0-9]", "", form))))
    return (f"shape {form}", f"marks {marks}", f"digits {min(len(digits), 20)}", f"card {is_card(digits)}", f"marks {marks} groups {len(re.findall('[0-9]+', form))}")


class ShapeModel:
    """A linear-chain conditional random field over the shapes of words and their neighbours."""

    def __init__(self, lines: list[tuple[list[str], list[str]]], rounds: int = 300, penalty: float = 0.02):
        self.ids: dict[str, int] = {}
        for words, _ in lines:
            for name in {f for row in self._names(words) for f in row}:
                self.ids.setdefault(name, len(self.ids))
        self.weights = np.zeros((len(self.ids) + 1, len(STATES)))  # the last row is for unknown features
        self.moves = np.zeros((len(STATES), len(STATES)))
        # A span's inner words follow its first word or each other.
        self.barred = np.array([[b[0] == "I" and a[1:] != b[1:] for b in STATES] for a in STATES])
        self._train(lines, rounds, penalty)

    @staticmethod
    def _names(words: list[str]) -> list[list[str]]:
        own = [features(w) for w in words]
        near = [("",), *own, ("",)]
        return [[*own[i], f"before {near[i][0]}", f"after {near[i + 2][0]}"] for i in range(len(words))]

    def _rows(self, words: list[str]) -> np.ndarray:
        return np.array([[self.ids.get(f, len(self.ids)) for f in row] for row in self._names(words)])

    def _train(self, lines: list[tuple[list[str], list[str]]], rounds: int, penalty: float) -> None:
        """Climb the likelihood of the labels, all lines at once, with a penalty on large weights."""
        n, longest = len(lines), max(len(words) for words, _ in lines)
        width = self._rows(lines[0][0]).shape[1]
        rows, label, there = np.full((longest, n, width), len(self.ids)), np.zeros((longest, n), int), np.zeros((longest, n), bool)
        for i, (words, labels) in enumerate(lines):
            rows[: len(words), i], there[: len(words), i] = self._rows(words), True
            label[: len(words), i] = [STATES.index(x) for x in labels]
        seen = [np.full(w.shape, 1e-3) for w in (self.weights, self.moves)]
        for _ in range(rounds):
            emit = np.exp(self.weights[rows].sum(axis=2)) * np.where(there[..., None], 1, 0)
            emit[~there, 0] = 1  # lines are filled up with words outside of spans
            move = np.where(self.barred, 0, np.exp(self.moves))
            ahead, back = np.empty_like(emit), np.ones_like(emit)
            ahead[0] = emit[0] * move[0]
            for t in range(longest):
                if t:
                    ahead[t] = ahead[t - 1] @ move * emit[t]
                ahead[t] /= ahead[t].sum(axis=1, keepdims=True)
            for t in range(longest - 2, -1, -1):
                back[t] = (back[t + 1] * emit[t + 1]) @ move.T
                back[t] /= back[t].sum(axis=1, keepdims=True)
            mine = ahead * back
            mine /= mine.sum(axis=2, keepdims=True)
            wrong = (np.eye(len(STATES))[label] - mine) * there[..., None]
            slope, turn = np.zeros_like(self.weights), np.zeros_like(self.moves)
            np.add.at(slope, rows, wrong[:, :, None, :])
            for t in range(1, longest):
                both = ahead[t - 1][:, :, None] * move * (emit[t] * back[t])[:, None, :]
                both *= there[t][:, None, None] / both.sum(axis=(1, 2), keepdims=True)
                turn -= both.sum(axis=0)
                np.add.at(turn, (label[t - 1][there[t]], label[t][there[t]]), 1)
            for w, g, s in ((self.weights, slope, seen[0]), (self.moves, turn, seen[1])):
                g -= penalty * w
                s += g * g
                w += 0.3 * g / np.sqrt(s)
            self.weights[-1] = 0

    def label(self, runs: list[list[str]]) -> list[np.ndarray]:
        """The best states of each run of words, by Viterbi over all runs at once, place by place."""
        order = sorted(range(len(runs)), key=lambda i: -len(runs[i]))
        lengths = np.array([len(runs[i]) for i in order])
        open_at = [int((lengths > t).sum()) for t in range(lengths[0] if len(lengths) else 0)]
        rows = [self.weights[self._rows(runs[i])].sum(axis=1) for i in order]
        move = np.where(self.barred, -np.inf, self.moves)
        best, came = np.zeros((len(runs), len(STATES))), []
        for t, n in enumerate(open_at):
            emit = np.stack([rows[i][t] for i in range(n)])
            paths = best[:n, :, None] + move if t else np.broadcast_to(move[0][None, None, :], (n, 1, len(STATES)))
            came.append(paths.argmax(axis=1).astype(np.int8))
            best[:n] = paths.max(axis=1) + emit
        out, state = [np.zeros(n, int) for n in lengths], best.argmax(axis=1)
        for t in range(len(open_at) - 1, -1, -1):
            for i in range(open_at[t]):
                out[i][t] = state[i]
            state[: open_at[t]] = came[t][np.arange(open_at[t]), state[: open_at[t]]]
        return [out[k] for k in np.argsort(order)]


def labelled_lines(table: str) -> list[tuple[list[str], list[str]]]:
    """The words of each line with their states, from lines marked as in ``EXAMPLES``."""
    out = []
    for line in table.strip().splitlines():
        words, labels = [], []
        for kind, span, plain in re.findall(r"\{(\w+):(.*?)\}|([^{}]+)", line):
            found = (span or plain).split()
            words += found
            labels += [f"{'I' if i else 'B'}-{kind}" if kind else "O" for i in range(len(found))]
        out.append((words, labels))
    return out


def _passes(kind: int, text: str) -> bool:
    """Whether a span of the model has the numbers or parts that its kind needs."""
    if kind == 0:
        return bool(re.search(r"(?i)@|[\[(]at[\])]", text) and re.search(r"(?i)\w(\.|\s*[\[(]dot[\])]\s*)\w", text))
    digits = _NOT_DIGIT.sub("", text)
    return is_ip(re.findall("[0-9]+", text)) if kind == 1 else is_card(digits) if kind == 2 else 9 <= len(digits) <= 15


def model_spans(model: ShapeModel, texts: list[str]) -> list[list[Span]]:
    """The model's spans in each text.

    Only words next to a digit, a bracket or an at sign can be in a span. So
    each run of such words is labelled by itself. Long runs are labelled in pieces
    with ``OVERLAP`` more words on both sides; a span is taken from the piece in
    which it starts.
    """
    runs, places = [], []
    for i, text in enumerate(texts):
        if not _MARKED.search(text):
            continue
        words = [m.span() for m in _WORD.finditer(text)]
        marked = np.array([bool(_MARKED.search(text, a, b)) for a, b in words])
        near = marked.copy()
        near[1:] |= marked[:-1]
        near[:-1] |= marked[1:]
        at = np.flatnonzero(near)
        for run in np.split(at, np.flatnonzero(np.diff(at) > 1) + 1):
            for k in range(0, len(run), PIECE):
                low = max(0, k - OVERLAP)
                piece = [words[w] for w in run[low : k + PIECE + OVERLAP]]
                runs.append([text[slice(*w)] for w in piece])
                places.append((i, piece, range(k - low, k - low + PIECE)))
    out: list[list[Span]] = [[] for _ in texts]
    for (i, words, own), states in zip(places, model.label(runs)):
        starts = [t for t, s in enumerate(states) if s % 2 and t in own]
        for t in starts:
            end = t + 1
            while end < len(states) and states[end] == states[t] + 1:
                end += 1
            a, b = words[t][0], words[end - 1][1]
            core = re.search(r"[\w+(\[].*[\w)\]]", texts[i][a:b], re.S)
            kind = int(states[t]) // 2
            if core and _passes(kind, core[0]) and (not out[i] or out[i][-1][2] <= a + core.start()):
                out[i].append((kind, a + core.start(), a + core.end()))
    return out


def find_personal_data(docs: DataFrame, examples: str = EXAMPLES) -> DataFrame:
    """The personal data of each row of ``docs``: doc_id, pattern_spans and all_spans.

    Spans are arrays of (kind, start, end), counted in code points, by kind and
    start. All spans are those of the patterns and what the model adds beside
    them. Null texts count as empty and have none.
    """
    model = ShapeModel(labelled_lines(examples))
    spans = "array<struct<kind:string,start:long,end:long>>"

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        as_rows = lambda found: pa.array([[{"kind": KINDS[k], "start": a, "end": b} for k, a, b in spans] for spans in found], kind)
        for rows, _, _ in text_chunks(batches):
            texts = [t or "" for t in rows["text"].to_pylist()]
            base = [pattern_spans(t) for t in texts]
            more = [[x for x in new if all(x[2] <= a or b <= x[1] for _, a, b in old)] for new, old in zip(model_spans(model, texts), base)]
            yield pa.RecordBatch.from_arrays([rows["doc_id"], as_rows(base), as_rows([sorted(a + b) for a, b in zip(base, more)])], ["doc_id", "pattern_spans", "all_spans"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(find, f"doc_id long, pattern_spans {spans}, all_spans {spans}")
