"""Licences named or quoted in documents, found through a suffix automaton of their wording.

The automaton holds every run of words that occurs in any licence text.  Reading a document word by
word, it knows the longest such run that ends at each word (the matching statistics).  A short name is
found where that run ends with it.  A longer notice is found by chaining long runs that stand in the
notice's own order, so words may be changed, added or left out between them.

A word is a run of letters, digits and non-ASCII characters; only A-Z are lower-cased.  The automaton
grows with the licence texts alone, and each document is read once, in place.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from socialrank.llm.licence_texts import NAMES, NOTICES
from socialrank.llm.words import chunks, read_words

#: Runs of fewer words are too common to be part of a notice.
LONG = 4

#: Words between two runs of the same notice, at most.
GAP = 30

_SPAN = pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("covered", pa.float64())])


class Span(NamedTuple):
    """Words ``start`` to ``end`` (exclusive) hold the share ``covered`` of the wording for ``label``."""

    label: str
    start: int
    end: int
    covered: float


class SuffixAutomaton:
    """All runs of symbols that occur in the texts added.

    State 0 is the empty run.  ``length`` is that of a state's longest run, ``link`` leads to the state
    of its longest ending that occurs in more places.
    """

    def __init__(self) -> None:
        self.steps: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]

    def _state(self, length: int, steps: dict[int, int], link: int) -> int:
        self.steps.append(steps)
        self.length.append(length)
        self.link.append(link)
        return len(self.link) - 1

    def _part(self, state: int, symbol: int) -> int:
        """The state for the longest run of ``state`` followed by ``symbol``, split from longer ones if need be."""
        target = self.steps[state][symbol]
        if self.length[target] == self.length[state] + 1:
            return target
        part = self._state(self.length[state] + 1, dict(self.steps[target]), self.link[target])
        self.link[target] = part
        while state >= 0 and self.steps[state].get(symbol) == target:
            self.steps[state][symbol] = part
            state = self.link[state]
        return part

    def add(self, text: Sequence[int]) -> list[int]:
        """Add a text; returns the state of each of its beginnings, valid until the next is added."""
        last = 0
        for symbol in text:
            if symbol in self.steps[last]:
                last = self._part(last, symbol)
                continue
            new = self._state(self.length[last] + 1, {}, 0)
            state = last
            while state >= 0 and symbol not in self.steps[state]:
                self.steps[state][symbol] = new
                state = self.link[state]
            if state >= 0:
                self.link[new] = self._part(state, symbol)
            last = new
        return self.walk(text)

    def walk(self, text: Sequence[int]) -> list[int]:
        """States passed while reading a run that occurs in the texts."""
        states, state = [], 0
        for symbol in text:
            state = self.steps[state][symbol]
            states.append(state)
        return states

    def statistics(self, text: Sequence[int]) -> Iterator[tuple[int, int]]:
        """For each symbol, the state and length of the longest run that ends there."""
        state = length = 0
        for symbol in text:
            while state and symbol not in self.steps[state]:
                state = self.link[state]
                length = self.length[state]
            if symbol in self.steps[state]:
                state = self.steps[state][symbol]
                length += 1
            yield state, length


class _Chain(NamedTuple):
    start: int
    end: int
    reached: int
    covered: int


class LicenceTexts:
    """The automaton of names and notices, with what each state means for them."""

    def __init__(self, names: Sequence[tuple[str, str]], notices: Sequence[tuple[str, str]], min_covered: float) -> None:
        self.min_covered = min_covered
        self.labels = [label for label, _ in [*names, *notices]]
        found = read_words(pa.array([text for _, text in [*names, *notices]], pa.string()), signs_part=True)
        self.words = np.unique(found.hashes)
        symbols = np.searchsorted(self.words, found.hashes)
        texts = [symbols[a:b].tolist() for a, b in zip(found.bounds[:-1], found.bounds[1:], strict=True)]
        self.sizes = [len(text) for text in texts]
        if min(self.sizes, default=2) < 2:
            raise ValueError("a licence's wording needs two words at least")
        pairs = {a * len(self.words) + b for text in texts for a, b in zip(text, text[1:])}
        self.pairs = np.array(sorted(pairs), np.int64)
        self.automaton = SuffixAutomaton()
        for text in texts:
            self.automaton.add(text)
        self.names: list[list[int]] = [[] for _ in self.automaton.link]
        self.places: list[list[tuple[int, int]]] = [[] for _ in self.automaton.link]
        for n, text in enumerate(texts):
            states = self.automaton.walk(text)
            if n < len(names):
                self.names[states[-1]].append(n)
            else:
                # a state that stands for a whole beginning leads, by its links, to all that end at the same word
                for end, state in enumerate(states, 1):
                    while state > 0:
                        self.places[state].append((n, end))
                        state = self.automaton.link[state]
        for state in sorted(range(1, len(self.names)), key=self.automaton.length.__getitem__):
            self.names[state] = self.names[state] + self.names[self.automaton.link[state]]

    def runs(self, hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Symbols of all words, and where stretches begin and end whose neighbours all stand together in some licence.

        Outside of them no run of two words or more can match.
        """
        if len(hashes) < 2 or not len(self.words):
            return hashes, np.zeros(0, np.int64), np.zeros(0, np.int64)
        symbols = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        known = self.words[symbols] == hashes
        together = known[1:] & known[:-1]
        inner = bounds[(bounds > 0) & (bounds < len(hashes))]
        together[inner - 1] = False
        at = np.flatnonzero(together)
        codes = symbols[at] * len(self.words) + symbols[at + 1]
        at = at[self.pairs[np.minimum(np.searchsorted(self.pairs, codes), len(self.pairs) - 1)] == codes]
        if not len(at):
            return symbols, at, at
        opens = np.flatnonzero(np.diff(at, prepend=-2) > 1)
        shuts = np.append(opens[1:], len(at)) - 1
        return symbols, at[opens], at[shuts] + 2

    def spans(self, stretches: Iterator[tuple[int, list[int]]]) -> list[Span]:
        """Names and notices in one document, given its stretches with the number of their first word."""
        found: list[Span] = []
        chains: dict[int, list[_Chain]] = {}
        whole: dict[int, _Chain] = {}
        for first, symbols in stretches:
            before = (0, 0)
            for end, (state, run) in enumerate(self.automaton.statistics(symbols), first + 1):
                for n in self.names[state]:
                    if self.sizes[n] <= run:
                        found.append(Span(self.labels[n], end - self.sizes[n], end, 1.0))
                if run <= before[1]:
                    self._extend(chains, whole, found, end - 1, *before)
                before = (state, run)
            self._extend(chains, whole, found, first + len(symbols), *before)
        found += [self._span(n, chain) for n, chain in whole.items()]
        return sorted(set(found), key=lambda s: (s.start, s.end, s.label))

    def _span(self, n: int, chain: _Chain) -> Span:
        return Span(self.labels[n], chain.start, chain.end, chain.covered / self.sizes[n])

    def _extend(self, chains: dict[int, list[_Chain]], whole: dict[int, _Chain], found: list[Span], end: int, state: int, run: int) -> None:
        """Let a run that can't be longer go on with the chains of all notices that it is part of."""
        if run < LONG:
            return
        start = end - run
        for n, reached in self.places[state]:
            nearby = [c for c in chains.get(n, ()) if c.end >= start - GAP]
            best = _Chain(start, end, reached, run)
            for c in nearby:
                new = min(run, end - c.end, reached - c.reached)
                if new > 0 and c.covered + new > best.covered:
                    best = _Chain(c.start, end, reached, c.covered + new)
            # of chains that are as far in the notice, only the one that covers most can matter
            chains[n] = [c for c in nearby if c.reached != reached or c.covered > best.covered] + [best]
            if best.covered >= self.min_covered * self.sizes[n]:
                last = whole.get(n)
                if last and last.end <= best.start:
                    found.append(self._span(n, last))
                    last = None
                if not last or best.covered > last.covered:
                    whole[n] = best


def scan_licences(
    docs: DataFrame,
    names: Sequence[tuple[str, str]] = NAMES,
    notices: Sequence[tuple[str, str]] = NOTICES,
    min_covered: float = 0.6,
) -> DataFrame:
    """Licences in ``docs`` (doc_id, text): doc_id, n_words and licences, one row per row of ``docs``.

    ``names`` and ``notices`` are pairs of a label and its wording.  ``licences`` lists the places in
    order: label, start and end (words from 0, end exclusive) and covered, the share of the wording
    found there.  Names have to be whole; of a notice, ``min_covered`` is enough.  Places of different
    wordings may overlap.  Null and empty texts have no words and no places; repeated rows and rows
    without a doc_id are treated like any other.  Other columns are left out.
    """
    texts = LicenceTexts(names, notices, min_covered)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[Span] = []
            sizes, counts = [], []
            for _, part in chunks(batch["text"]):
                hashes, bounds = read_words(part, signs_part=True)
                sizes.append(np.diff(bounds))
                symbols, starts, ends = texts.runs(hashes, bounds)
                owner = np.searchsorted(bounds, starts, "right") - 1
                edges = np.searchsorted(owner, np.arange(len(part) + 1))
                for row in range(len(part)):
                    a, b = edges[row], edges[row + 1]
                    zero = int(bounds[row])
                    stretches = ((int(s) - zero, symbols[s:e].tolist()) for s, e in zip(starts[a:b], ends[a:b], strict=True))
                    spans = texts.spans(stretches) if b > a else []
                    found += spans
                    counts.append(len(spans))
            places = pa.StructArray.from_arrays(
                [pa.array([s[k] for s in found], _SPAN[k].type) for k in range(4)], fields=list(_SPAN)
            )
            bounds_of = pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    pa.array(np.concatenate([np.zeros(0, np.int64), *sizes])),
                    pa.ListArray.from_arrays(bounds_of, places),
                ],
                names=["doc_id", "n_words", "licences"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    spans = "array<struct<label:string,start:bigint,end:bigint,covered:double>>"
    slim = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return slim.mapInArrow(scan, f"doc_id {kind}, n_words bigint, licences {spans}")
