"""Find word sequences that repeat back to back, such as looping boilerplate, and cut them to one copy.

A run is a stretch of consecutive words with smallest period q (words q apart are
identical) that holds at least ``copies`` periods and ``shortest`` words and that no
neighbouring word extends.

A suffix automaton takes up the words of a text.  Its suffix links form a tree in which
the way from the root to a prefix passes all endings of that prefix.  The words are then
appended once more, in order: each one walks from its prefix to the root and recolours the
way with its own position, as the access operation of a link-cut tree.  The way falls into
segments of one colour each.  A segment's colour is where its endings stood last, so the
difference to the new position is a period, and the segment's greatest length tells how
far the repetition reaches back.  Where the length covers the period, the text holds a
square; further words extend it to its run.

Only stretches that can hold a run are given to the automaton.  Past a run's first period,
every three words in a row have occurred at most one period before.  So a stretch of such
triples bounds the periods that fit into it, and texts without any need no automaton.

Null and empty texts hold no runs and collapse to an empty text.  Repeated rows each keep
their own result.  A text is processed in one piece; memory grows with its longest
repetitive stretch.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.batches import slices

COPIES = 4
SHORTEST = 6
RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def _automaton(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """(suffix link, greatest length, state of each prefix) of the words' suffix automaton; state 1 is the root."""
    steps, link, length, prefixes = [{}, {}], [0, 0], [0, 0], []
    last = 1
    for n, word in enumerate(words, 1):
        new = len(steps)
        steps.append({})
        link.append(1)
        length.append(n)
        state = last
        while state and word not in steps[state]:
            steps[state][word] = new
            state = link[state]
        if state:
            target = steps[state][word]
            if length[target] != length[state] + 1:
                # Endings up to this length now occur in more places than longer ones: they get a state of their own.
                clone = len(steps)
                steps.append(dict(steps[target]))
                link.append(link[target])
                length.append(length[state] + 1)
                link[target] = clone
                while state and steps[state].get(word) == target:
                    steps[state][word] = clone
                    state = link[state]
                target = clone
            link[new] = target
        prefixes.append(new)
        last = new
    return link, length, prefixes


class _Ways:
    """The tree of suffix links, cut into ways of one colour, each held as a splay tree ordered by depth."""

    def __init__(self, link: list[int]):
        self.above, self.upper, self.lower = list(link), [0] * len(link), [0] * len(link)
        #: Valid at the top of each splay tree, for the whole way; -1 before the first visit.
        self.colour = [-1] * len(link)

    def _is_top(self, node: int) -> bool:
        above = self.above[node]
        return not above or (self.upper[above] != node and self.lower[above] != node)

    def _rotate(self, node: int) -> None:
        above, upper, lower = self.above, self.upper, self.lower
        parent = above[node]
        if self._is_top(parent):
            self.colour[node] = self.colour[parent]
        elif upper[above[parent]] == parent:
            upper[above[parent]] = node
        else:
            lower[above[parent]] = node
        above[node] = above[parent]
        near, far = (upper, lower) if upper[parent] == node else (lower, upper)
        near[parent] = far[node]
        if far[node]:
            above[far[node]] = parent
        far[node] = parent
        above[parent] = node

    def _splay(self, node: int) -> None:
        while not self._is_top(node):
            parent = self.above[node]
            if not self._is_top(parent):
                straight = (self.upper[parent] == node) == (self.upper[self.above[parent]] == parent)
                self._rotate(parent if straight else node)
            self._rotate(node)

    def access(self, node: int, colour: int) -> list[tuple[int, int]]:
        """Recolour the way from ``node`` to the root; the (deepest node, old colour) of each segment on it."""
        segments, below, at = [], 0, node
        while at:
            self._splay(at)
            segments.append((at, self.colour[at]))
            if self.lower[at]:
                self.colour[self.lower[at]] = self.colour[at]
            self.lower[at] = below
            below, at = at, self.above[at]
        self._splay(node)
        self.colour[node] = colour
        return segments


def _stretches(words: np.ndarray, copies: int) -> list[tuple[int, int]]:
    """Disjoint (start, end) parts of the text that hold all its runs whole."""
    if len(words) < 3:
        return []
    kinds = int(words.max()) + 1
    triples = words[:-2] * kinds + words[1:-1]
    if kinds**3 >= 2**63:
        triples = np.unique(triples, return_inverse=True)[1]
    triples = triples * kinds + words[2:]
    order = np.argsort(triples, kind="stable")
    repeated = triples[order[1:]] == triples[order[:-1]]
    back = np.zeros(len(triples), dtype=np.int64)
    back[order[1:][repeated]] = (order[1:] - order[:-1])[repeated]
    fits = back > 0
    # A run of period q has at least (copies - 1) * q - 2 such triples in a row, so longer ways back break a stretch.
    for _ in range(3):
        edges = np.flatnonzero(np.diff(fits, prepend=False, append=False))
        starts, ends = edges[0::2], edges[1::2]
        longest = (ends - starts + 2) // (copies - 1)
        if not len(starts):
            return []
        fits[fits] = back[fits] <= np.repeat(longest, ends - starts)
    found = []
    for start, end, period in zip(starts.tolist(), ends.tolist(), longest.tolist()):
        if period:
            start = max(0, start - period)
            while found and start < found[-1][1]:
                start = min(start, found.pop()[0])
            found.append((start, end + 2))
    return found


def find_runs(words: list, copies: int = COPIES, shortest: int = SHORTEST) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run of at least ``copies`` (two or more) periods and ``shortest`` words, in order."""
    codes: dict = {}
    numbers = [codes.setdefault(w, len(codes)) for w in words]
    if len(numbers) - len(codes) < shortest // 2:
        return []
    runs = {}
    for start, end in _stretches(np.array(numbers, dtype=np.int64), copies) if copies > 2 else [(0, len(numbers))]:
        link, length, prefixes = _automaton(numbers[start:end])
        ways = _Ways(link)
        for at, state in enumerate(prefixes):
            for node, last in ways.access(state, at):
                period, reach = at - last, length[node]
                if last >= 0 and reach >= (copies - 1) * period and reach + period >= shortest:
                    runs[start + at + 1 - reach - period, period] = reach + period
    return sorted((start, reached, period) for (start, period), reached in runs.items())


def collapse(words: list, runs: list[tuple[int, int, int]]) -> list:
    """The words that no run contains after its first period."""
    keep = np.ones(len(words), dtype=bool)
    for start, length, period in runs:
        keep[start + period : start + length] = False
    return [w for w, kept in zip(words, keep.tolist()) if kept] if runs else words


def collapse_runs(docs: DataFrame, copies: int = COPIES, shortest: int = SHORTEST) -> DataFrame:
    """(doc_id, runs, collapsed) per row: its runs and its text with each run cut to one period.

    ``docs`` holds doc_id and text.  Words are what white space separates; ``collapsed``
    joins the kept ones by single spaces.
    """
    if copies < 2:
        raise ValueError("a run repeats its words at least once: copies must be 2 or more")

    def find(batches):
        for batch in slices(batches, "text"):
            runs, kept = [], []
            for text in batch["text"].cast(pa.binary()).to_pylist():
                words = (text or b"").split()
                found = find_runs(words, copies, shortest)
                runs.append([dict(zip(("start", "length", "period"), run)) for run in found])
                kept.append(b" ".join(collapse(words, found)))
            run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(runs, pa.list_(run)), pa.array(kept, pa.binary()).cast(pa.string())],
                ["doc_id", "runs", "collapsed"])

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(find, f"doc_id {doc_id}, runs {RUNS}, collapsed string")


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: its number of runs, its longest run, and digests of all runs and of the collapsed text.

    Of equally long runs, the one that starts first counts, then the one of the smaller
    period.  Without runs, the longest run's columns are null.
    """
    # Negated, so that the greatest entry is the longest run with the smallest start and period.
    best = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    return collapse_runs(docs).withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("best.start")).alias("start"), F.col("best.length").alias("length"),
        (-F.col("best.period")).alias("period"), F.expr("1000 * best.length div -best.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
