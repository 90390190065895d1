"""Periodic runs of words, found on a grammar-compressed text.

A run is a stretch of words that repeats with some smallest period, at least twice and over 12 words or more, and
that no neighbouring word extends. Runs are found in these steps:

1. Words outside any six-word sequence that returns in the same text can't belong to a run and are set aside.
2. Re-Pair compresses the rest: adjacent symbols that occur together often become one new symbol, the most frequent
   pairs first, until no pair returns. What remains of each stretch is then joined pairwise into one symbol.
3. Every run crosses the middle of the smallest symbol that holds it. So each symbol's middle is searched once,
   however often the symbol occurs, and the runs found are moved to all places where the derivation puts it.
4. Of those, the ones that a neighbouring word extends are parts of longer runs found elsewhere, and go.

Null and empty texts have no runs. Each row is handled on its own, so repeated rows and ids stay as they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxoffice.llm.kept_words import joined
from boxoffice.llm.prefix_tree import ranges
from boxoffice.llm.wordhash import EXACT_VALUES, hash_words, mix, running_hash, span_hash, text_chunks

LEAST_WORDS = 12
GRAM = LEAST_WORDS // 2
RUNS = "doc_id bigint, n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"


def returning(words: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Whether each word lies in a six-word sequence that occurs at least twice in its text."""
    count = max(0, len(words) - GRAM + 1)
    grams = texts[:count].astype(np.uint64)
    for k in range(GRAM):
        grams = mix(grams + words[k : k + count])
    order = np.argsort(grams, kind="stable")
    same = grams[order[1:]] == grams[order[:-1]]
    twice = np.zeros(count, dtype=bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    twice &= texts[:count] == texts[GRAM - 1 :]
    marks = np.zeros(len(words) + 1, dtype=np.int64)
    marks[:count] += twice
    marks[GRAM : GRAM + count] -= twice
    return np.cumsum(marks[:-1]) > 0


class Grammar:
    """Symbols that each stand for two others. Symbols below ``n_plain`` are single words."""

    def __init__(self, words: np.ndarray, stretch: np.ndarray) -> None:
        """``stretch`` numbers the stretches in ``words``; no symbol reaches over their ends."""
        self.n_plain = int(words.max()) + 1
        self.symbols, self.stretch, self.starts = words, stretch, np.arange(len(words))
        self.left, self.right, self.first = (np.zeros(0, dtype=np.int64) for _ in range(3))
        self.sizes = np.ones(self.n_plain, dtype=np.int64)
        while self.replace_frequent():
            pass
        while self.join_rest():
            pass

    def replace(self, chosen: np.ndarray) -> None:
        """Replace the symbols at ``chosen`` and after them by one for each distinct pair."""
        pairs = np.stack((self.symbols[chosen], self.symbols[chosen + 1]))
        codes, places, numbers = np.unique(pairs[0] * len(self.sizes) + pairs[1], return_index=True, return_inverse=True)
        self.left, self.right = np.concatenate((self.left, pairs[0][places])), np.concatenate((self.right, pairs[1][places]))
        self.first = np.concatenate((self.first, self.starts[chosen][places]))
        self.symbols = self.symbols.copy()
        self.symbols[chosen] = len(self.sizes) + numbers
        self.sizes = np.concatenate((self.sizes, self.sizes[pairs[0][places]] + self.sizes[pairs[1][places]]))
        stays = np.ones(len(self.symbols), dtype=bool)
        stays[chosen + 1] = False
        self.symbols, self.stretch, self.starts = self.symbols[stays], self.stretch[stays], self.starts[stays]

    def replace_frequent(self) -> bool:
        """Replace returning pairs wherever they are more frequent than the pairs that overlap them."""
        inside = self.stretch[1:] == self.stretch[:-1]
        codes = np.where(inside, self.symbols[:-1] * len(self.sizes) + self.symbols[1:], -1)
        _, numbers, counts = np.unique(codes, return_inverse=True, return_counts=True)
        ranks = np.empty(len(counts), dtype=np.int64)
        ranks[np.argsort(-counts, kind="stable")] = np.arange(len(counts))
        ranks = np.where(inside & (counts[numbers] > 1), ranks[numbers], len(counts))
        # Pairs of one symbol with itself overlap their likes: of such a row every second one is taken.
        opens = np.flatnonzero(np.concatenate(([True], ranks[1:] != ranks[:-1])))[: len(ranks)]
        lengths = np.diff(np.append(opens, len(ranks)))
        edges = np.concatenate(([len(counts) + 1], ranks[opens], [len(counts) + 1]))
        best = (edges[1:-1] < edges[:-2]) & (edges[1:-1] < edges[2:]) & (edges[1:-1] < len(counts))
        chosen = np.repeat(opens[best], (lengths[best] + 1) // 2) + 2 * ranges(np.zeros(best.sum(), np.int64), (lengths[best] + 1) // 2)
        if len(chosen):
            self.replace(chosen)
        return 64 * len(chosen) > len(ranks)  # the few left are joined with the rest

    def join_rest(self) -> bool:
        """Join the neighbours of each stretch in twos."""
        opens = np.flatnonzero(np.concatenate(([True], self.stretch[1:] != self.stretch[:-1])))
        lengths = np.diff(np.append(opens, len(self.stretch)))
        chosen = np.repeat(opens, lengths // 2) + 2 * ranges(np.zeros(len(opens), np.int64), lengths // 2)
        if len(chosen):
            self.replace(chosen)
        return len(chosen) > 0

    def occurrences(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """All joined symbols of the derivation and where they start, level by level."""
        symbols, starts = self.symbols, self.starts
        while True:
            joint = symbols >= self.n_plain
            symbols, starts = symbols[joint], starts[joint]
            if not len(symbols):
                return
            yield symbols, starts
            left, right = self.left[symbols - self.n_plain], self.right[symbols - self.n_plain]
            symbols, starts = np.concatenate((left, right)), np.concatenate((starts, starts + self.sizes[left]))


def matching(sums: np.ndarray, one: np.ndarray, two: np.ndarray, most: np.ndarray, back: bool = False) -> np.ndarray:
    """How many words from places ``one`` and ``two`` on (or before them) are equal, ``most`` at the highest."""
    found = np.zeros(len(one), dtype=np.int64)
    step = 1 << int(most.max()).bit_length() if len(most) else 0
    while step := step >> 1:
        rows = np.flatnonzero(found + step <= most)
        shift = -found[rows] - step if back else found[rows]
        a, b = one[rows] + shift, two[rows] + shift
        found[rows[span_hash(sums, a, a + step) == span_hash(sums, b, b + step)]] += step
    return found


def crossing(grammar: Grammar, words: np.ndarray, sums: np.ndarray, part: slice) -> np.ndarray:
    """Runs over the middle of some symbols, within each symbol's words: rows of symbol, offset, length and period."""
    begins = grammar.first[part]
    middles = begins + grammar.sizes[grammar.left[part]]
    closes = begins + grammar.sizes[grammar.n_plain :][part]
    found = []
    for ahead in (True, False):  # the middle is compared with the words one period after it, then before it
        room = closes - middles if ahead else middles - begins
        owner = np.repeat(np.arange(len(begins)), room)
        period = ranges(np.ones(len(room), np.int64), room)
        # At least six words match around the middle, so three of them on one side of it do.
        here, there = middles[owner], middles[owner] + (period if ahead else -period)
        likely = np.zeros(len(owner), dtype=bool)
        for side in ((0, 1, 2), (-1, -2, -3)):
            rows = np.arange(len(owner))
            for k in side:
                rows = rows[words[here[rows] + k] == words[there[rows] + k]]
            likely[rows] = True
        owner, period, here, there = owner[likely], period[likely], here[likely], there[likely]
        low, high = np.minimum(here, there), np.maximum(here, there)
        before = matching(sums, low, high, low - begins[owner], back=True)
        after = matching(sums, low, high, closes[owner] - high)
        length = before + after + period
        run = (before + after >= period) & (length >= LEAST_WORDS)
        found.append(np.stack((owner, low - before - begins[owner], length, period))[:, run])
    rows = np.concatenate(found, axis=1)
    rows[0] += part.start
    rows = rows[:, np.lexsort(rows[::-1])]
    return rows[:, np.append(True, (rows[:3, 1:] != rows[:3, :-1]).any(axis=0))[: rows.shape[1]]]  # smallest period


def find_runs(hashes: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """All runs in a row of texts' words: start, length and period, in order of start, then period."""
    places = np.flatnonzero(returning(hashes, texts))
    if not len(places):
        return np.zeros((3, 0), dtype=np.int64)
    breaks = (np.diff(places) > 1) | (np.diff(texts[places]) > 0)
    stretch = np.concatenate(([0], np.cumsum(breaks)))
    _, words = np.unique(hashes[places], return_inverse=True)
    grammar = Grammar(words, stretch)

    # The same words with a mark of its own at both ends of each stretch, so that no match goes over an end.
    shift = 3 * (stretch + 1)
    marked = np.arange(len(words) + 3 * (stretch[-1] + 2)) + len(words)
    at = np.arange(len(words)) + shift
    marked[at] = words
    grammar.first = at[grammar.first]
    sums = running_hash(mix(marked.astype(np.uint64)))

    sizes = np.cumsum(grammar.sizes[grammar.n_plain :])
    runs, first = [], 0
    while first < len(sizes):  # in parts of bounded work
        last = max(first + 1, int(np.searchsorted(sizes, (sizes[first - 1] if first else 0) + (1 << 20))))
        runs.append(crossing(grammar, marked, sums, slice(first, last)))
        first = last
    owner, offset, length, period = np.concatenate(runs, axis=1) if runs else np.zeros((4, 0), dtype=np.int64)
    counts = np.bincount(owner, minlength=len(sizes))
    opens = np.cumsum(counts) - counts

    found = []
    for symbols, starts in grammar.occurrences():
        own = symbols - grammar.n_plain
        rows = ranges(opens[own], counts[own])
        start = np.repeat(at[starts], counts[own]) + offset[rows]
        end = start + length[rows]
        whole = (marked[start - 1] != marked[start - 1 + period[rows]]) & (marked[end] != marked[end - period[rows]])
        found.append(np.stack((start, length[rows], period[rows]))[:, whole])
    start, length, period = np.unique(np.concatenate(found, axis=1), axis=1) if found else np.zeros((3, 0), np.int64)
    least = np.append(True, (start[1:] != start[:-1]) | (length[1:] != length[:-1]))[: len(start)]
    start, length, period = start[least], length[least], period[least]
    start = places[np.searchsorted(at, start)]
    return np.stack((start, length, period))[:, np.lexsort((period, start))]


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Each row's doc_id, n_words, runs (start, length and period in words, by start, then period) and collapsed text.

    The collapsed text keeps one period of every run, and one space between words.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, bounds in text_chunks(batch["text"]):
                hashes, first, starts, ends = hash_words(data, bounds, EXACT_VALUES)
                texts = np.repeat(np.arange(len(first) - 1), np.diff(first))
                start, length, period = find_runs(hashes, texts)
                marks = np.zeros(len(hashes) + 1, dtype=np.int64)
                np.add.at(marks, start + period, 1)
                np.add.at(marks, start + length, -1)
                lists = pa.ListArray.from_arrays(
                    pa.array(np.searchsorted(start, first), pa.int32()),
                    pa.StructArray.from_arrays([pa.array(start - first[texts[start]]), pa.array(length), pa.array(period)],
                                               ["start", "length", "period"]))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(row, len(first) - 1), pa.array(np.diff(first)), lists,
                     joined(data, starts, ends, first, np.cumsum(marks[:-1]) == 0).cast(pa.string())],
                    ["doc_id", "n_words", "runs", "collapsed"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(find, RUNS)


def run_figures(docs: DataFrame) -> DataFrame:
    """Each row's number of runs, its longest run (ties: smallest start, then period) and digests of runs and text."""
    found = periodic_runs(docs)
    lines = F.transform("runs", lambda run: F.concat_ws(",", run["start"], run["length"], run["period"]))
    best = F.array_max(F.transform("runs", lambda run: F.struct(run["length"], -run["start"], -run["period"])))
    return found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), best.alias("best"),
                        F.sha2(F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise("")), 256).alias("runs_sha256"),
                        F.sha2("collapsed", 256).alias("collapsed_sha256")).select(
        "doc_id", "n_runs", (-F.col("best.col2")).alias("start"), F.col("best.length").alias("length"), (-F.col("best.col3")).alias("period"),
        F.expr("1000 * best.length div -best.col3").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
