"""Periodic runs: stretches of a text in which the same words come round again and again.

A run of period q is a stretch of words in which words q apart are identical, at least twice
as long as q, that no neighbouring word continues.  Each word of a run occurs in it twice or
more, so a word that occurs once in a stretch of text parts it.  What is left after parting
again and again is short, and only that is scanned lag by lag.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The shortest run, in words.
LEAST = 12
#: Texts are worked on together until they hold so many words, and pairs of positions so many at a time.
WORDS_AT_ONCE = 1 << 19
PAIRS_AT_ONCE = 1 << 20
#: Parting goes on while a round takes out at least this share; the scan is exact wherever it stops.
WORTHWHILE = 1 / 64


class Numbers(dict):
    """Numbers things in the order of their first lookup."""

    def __missing__(self, thing: object) -> int:
        self[thing] = number = len(self)
        return number


def surviving(words: np.ndarray, segment: np.ndarray, least: int = LEAST) -> list[np.ndarray]:
    """The positions of each stretch in which every word recurs, from ``words`` of several segments.

    Words that occur once in their segment part it, and the pieces become segments.
    Pieces shorter than ``least`` are left out.
    """
    at, spread = np.arange(len(words)), int(words.max(initial=0)) + 1
    while len(at):
        _, which, count = np.unique(segment * spread + words[at], return_inverse=True, return_counts=True)
        recurs = count[which] > 1
        before, at, segment = len(at), at[recurs], segment[recurs]
        if not len(at):
            break
        segment = np.cumsum(np.concatenate([[0], (np.diff(at) > 1) | (np.diff(segment) != 0)]))
        long = np.bincount(segment)[segment] >= least
        at, segment = at[long], segment[long]
        if before - len(at) <= before * WORTHWHILE:
            break
    return np.split(at, np.flatnonzero(np.diff(segment)) + 1) if len(at) else []


def _doubled(words: np.ndarray) -> list[np.ndarray]:
    """Names for the stretches of 1, 2, 4 ... words from each position; equal stretches have equal names."""
    names = [np.unique(words, return_inverse=True)[1].astype(np.int64)]
    while len(names[-1]) > (half := 1 << (len(names) - 1)):
        last = names[-1]
        names.append(np.unique(last[:-half] * len(words) + last[half:], return_inverse=True)[1].astype(np.int64))
    return names


def _agreement(names: list[np.ndarray], low: np.ndarray, high: np.ndarray, forward: bool) -> np.ndarray:
    """How many words agree from the positions ``low`` and ``high`` on, or before them."""
    reached = np.zeros(len(low), np.int64)
    for level in range(len(names) - 1, -1, -1):
        step, name = 1 << level, names[level]
        a, b = (low + reached, high + reached) if forward else (low - reached - step, high - reached - step)
        inside = (a >= 0) & (b < len(name))
        reached[inside] += step * (name[a[inside]] == name[b[inside]])
    return reached


def lag_scan(words: np.ndarray, least: int = LEAST) -> np.ndarray:
    """Rows (start, length, period) of all runs in ``words``, by start and then period.

    A run of period q holds two of the positions 0, q, 2q ... next to each other, so those
    pairs are extended both ways for each q: about n log n pairs for n words.
    """
    names, found = _doubled(words), [np.empty((0, 3), np.int64)]
    lags = np.arange(1, len(words) // 2 + 1)
    pairs = np.cumsum((len(words) - 1) // lags)
    for some in np.split(lags, np.searchsorted(pairs, np.arange(PAIRS_AT_ONCE, pairs[-1] if len(pairs) else 0, PAIRS_AT_ONCE))):
        many = (len(words) - 1) // some
        lag = np.repeat(some, many)
        low = (np.arange(len(lag)) - np.repeat(np.cumsum(many) - many, many)) * lag
        same = words[low] == words[low + lag]
        lag, low = lag[same], low[same]
        start = low - _agreement(names, low, low + lag, forward=False)
        length = low + lag + _agreement(names, low, low + lag, forward=True) - start
        run = length >= np.maximum(2 * lag, least)
        found.append(np.stack([start[run], length[run], lag[run]], axis=1))
    runs = np.concatenate(found)
    runs = runs[np.lexsort(runs.T[::-1])]
    new = np.ones(len(runs), bool)
    new[1:] = (np.diff(runs[:, :2], axis=0) != 0).any(axis=1)
    runs = runs[new]  # the same stretch also has every multiple of its smallest period
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _some_texts(texts: list[str | None], least: int) -> Iterator[tuple[list[tuple[int, int, int]], str]]:
    numbers, split = Numbers(), [(text or "").encode().split() for text in texts]
    sizes = [len(words) for words in split]
    words = np.fromiter((numbers[word] for words in split for word in words), np.int64, sum(sizes))
    starts = np.cumsum([0, *sizes])
    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    dropped: dict[int, np.ndarray] = {}
    for positions in surviving(words, np.repeat(np.arange(len(texts)), sizes), least):
        text = int(np.searchsorted(starts, positions[0], side="right")) - 1
        offset = int(positions[0] - starts[text])
        for start, length, period in lag_scan(words[positions], least).tolist():
            runs[text].append((offset + start, length, period))
            dropped.setdefault(text, np.zeros(sizes[text], bool))[offset + start + period:offset + start + length] = True
    for text, found in enumerate(runs):
        kept = split[text] if text not in dropped else [w for w, drop in zip(split[text], dropped[text]) if not drop]
        yield found, b" ".join(kept).decode()


def text_runs(texts: list[str | None], least: int = LEAST) -> Iterator[tuple[list[tuple[int, int, int]], str]]:
    """For each text its runs and the text without their repetitions."""
    some, size = [], 0
    for text in texts:
        some.append(text)
        size += len(text or "") // 6 + 1
        if size >= WORDS_AT_ONCE:
            yield from _some_texts(some, least)
            some, size = [], 0
    yield from _some_texts(some, least)


def with_runs(docs: DataFrame, least: int = LEAST) -> DataFrame:
    """``docs`` (text and any others) with ``runs`` and ``collapsed`` in place of columns of these names.

    ``runs`` lists start, length and period of every run of at least ``least`` words, by
    start and then period; words are what ASCII white space separates, numbered from 0.
    ``collapsed`` is the text without the words that a run repeats, joined by single spaces.
    Null and empty texts have no runs and an empty collapsed text.
    """

    @F.pandas_udf("runs array<struct<start:long,length:long,period:long>>, collapsed string")
    def scan(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(list(text_runs(texts.tolist(), least)), columns=["runs", "collapsed"])

    scanned = docs.select(F.struct("*").alias("_row"), scan("text").alias("_scan"))
    kept = [F.col("_row")[name].alias(name) for name in docs.columns if name not in ("runs", "collapsed")]
    return scanned.select(*kept, "_scan.runs", "_scan.collapsed")
