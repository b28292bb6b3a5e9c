"""Suffix arrays and permuted common prefixes of byte strings, by induced sorting on whole numpy arrays."""

from __future__ import annotations

import numpy as np


def _larger_than_next(text: np.ndarray) -> np.ndarray:
    """For each suffix, whether it is larger than the suffix after it; the last one is."""
    step = np.diff(text.astype(np.int16), append=-1)
    decides = np.where(step != 0, np.arange(len(text)), len(text))
    return step[np.minimum.accumulate(decides[::-1])[::-1]] < 0


def _induce(text, wanted, seeds, buckets, start=None) -> list[np.ndarray]:
    """Place the wanted kind of suffixes bucket by bucket, from the suffixes after them that already have a place.

    ``seeds`` holds each bucket's other suffixes.  Both are in the order of the scan.
    """
    pending = [[] for _ in range(256)]
    placed = [np.zeros(0, dtype=np.int64)] * 256

    def hand_on(suffixes):
        before = suffixes[suffixes > 0] - 1
        before = before[wanted[before]]
        first = text[before]
        order = np.argsort(first, kind="stable")
        before, first = before[order], first[order]
        edges = np.flatnonzero(np.diff(first)) + 1
        for part in np.split(before, edges) if len(before) else []:
            pending[text[part[0]]].append(part)

    if start is not None:
        hand_on(start)
    for bucket in buckets:
        done = []
        # A suffix may place another one into its own bucket.
        while pending[bucket]:
            wave = np.concatenate(pending[bucket])
            pending[bucket] = []
            done.append(wave)
            hand_on(wave)
        if done:
            placed[bucket] = np.concatenate(done)
        if len(seeds[bucket]):
            hand_on(seeds[bucket])
    return placed


def _suffixes_from(text, larger, lms) -> np.ndarray:
    """All suffixes in order, induced from the order given to the leftmost smaller ones."""
    first = text[lms]
    order = np.argsort(first, kind="stable")
    edges = np.searchsorted(first[order], np.arange(257))
    seeds = [lms[order[edges[b] : edges[b + 1]]] for b in range(256)]
    # The end of the text is the smallest suffix of all.
    large = _induce(text, larger, seeds, range(256), np.array([len(text)]))
    small = _induce(text, ~larger, [part[::-1] for part in large], range(255, -1, -1))
    return np.concatenate([part for b in range(256) for part in (large[b], small[b][::-1])])


def _names(text, lms, ordered) -> np.ndarray:
    """A number per leftmost smaller substring, in text order; equal substrings share theirs."""
    length = np.diff(lms, append=len(text) - 1) + 1
    at = np.searchsorted(lms, ordered)
    same = length[at[1:]] == length[at[:-1]]
    active, k = np.flatnonzero(same), 0
    while len(active):
        equal = text[ordered[active] + k] == text[ordered[active + 1] + k]
        same[active[~equal]] = False
        k += 1
        active = active[equal]
        active = active[length[at[active]] > k]
    # The last substring ends with the text, unlike any other.
    last = np.flatnonzero(at == len(lms) - 1)[0]
    same[max(0, last - 1) : last + 1] = False
    names = np.empty(len(lms), dtype=np.int64)
    names[at] = np.cumsum(np.concatenate([[0], ~same]))
    return names


def suffix_array(text: np.ndarray) -> np.ndarray:
    """The start positions of all suffixes of a byte string in lexicographic order.

    Leftmost smaller suffixes are smaller than both neighbours.  Their substrings are
    sorted by induction and named; names of neighbours are joined to names of twice the
    span until all differ.  That order induces the one of all suffixes.
    """
    if not len(text):
        return np.zeros(0, dtype=np.int64)
    larger = _larger_than_next(text)
    lms = np.flatnonzero(~larger[1:] & larger[:-1]) + 1
    if len(lms) > 1:
        is_lms = np.zeros(len(text), dtype=bool)
        is_lms[lms] = True
        rough = _suffixes_from(text, larger, lms)
        names, span = _names(text, lms, rough[is_lms[rough]]), 1
        while names.max() < len(lms) - 1:
            further = np.zeros_like(names)
            further[:-span] = names[span:] + 1
            names = np.unique(names * (len(lms) + 1) + further, return_inverse=True)[1]
            span *= 2
        lms = lms[np.argsort(names)]
    return _suffixes_from(text, larger, lms)


def common_prefixes(text: np.ndarray, suffixes: np.ndarray, room: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(before, length): per position the suffix sorted just before it and the prefix both share.

    ``room`` limits the prefixes at each position, to the end of the text at most.  It falls by
    one from each position to the next, except where it starts anew.  Where the letters to the left of both suffixes
    agree, the shared prefix is that of the position to the left, less one letter; only
    the others are compared.
    """
    before = np.full(len(text), -1, dtype=np.int64)
    before[suffixes[1:]] = suffixes[:-1]
    fresh = np.diff(room, prepend=-1) != -1
    open_ = (before < 1) | fresh | fresh[before]
    open_[1:] |= text[:-1] != text[before[1:] - 1]
    at = np.flatnonzero(open_ & (before >= 0))
    length = np.zeros(len(text), dtype=np.int64)
    limit = np.minimum(room[at], room[before[at]])
    padded = np.concatenate([text, np.zeros(8, dtype=np.uint8)])
    words = np.ndarray(len(text) + 1, dtype="<u8", buffer=padded, strides=(1,))
    done, active = np.zeros(len(at), dtype=np.int64), np.flatnonzero(limit > 0)
    while len(active):
        differ = words[at[active] + done[active]] ^ words[before[at[active]] + done[active]]
        # The number of low bytes that are equal.
        equal = np.bitwise_count((differ & -differ) - np.uint64(1)) // 8
        done[active] += np.where(differ == 0, 8, equal)
        active = active[(differ == 0) & (done[active] < limit[active])]
    length[at] = np.minimum(done, limit)
    source = np.maximum.accumulate(np.where(open_, np.arange(len(text)), 0))
    return before, np.maximum(length[source] - (np.arange(len(text)) - source), 0)
