"""Document fingerprints from prefix polynomial hashes.

One pass over a text gives modular prefix sums from which the hash of any span follows
in constant time.  Equal spans have equal hashes wherever they stand, so the longest
common extension of two positions is found by binary search, and a sample of the
smallest span hashes tells how much two texts share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PRIME = (1 << 31) - 1
BASES = (1_000_003, 998_244_353)
SPAN = 24
SAMPLE = 48
MIXER = np.uint64(0x9E3779B97F4A7C15)


class Powers:
    """Powers of a base and of its inverse, modulo PRIME, extended as longer texts come."""

    def __init__(self, base: int):
        self.bases = (base, pow(base, -1, PRIME))
        self.tables = [np.ones(1, dtype=np.uint64) for _ in self.bases]

    def upto(self, n: int) -> list[np.ndarray]:
        while len(self.tables[0]) <= n:
            for i, base in enumerate(self.bases):
                table = self.tables[i]
                self.tables[i] = np.concatenate([table, table * np.uint64(pow(base, len(table), PRIME)) % PRIME])
        return self.tables


class PrefixHash:
    """Prefix sums of one text under both bases; positions are code points."""

    def __init__(self, text: str, powers: list[Powers]):
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.uint64) + np.uint64(1)
        self.length = len(codes)
        self.sums, self.back = [], []
        for table in powers:
            up, down = table.upto(self.length)
            terms = codes * up[:self.length] % PRIME
            self.sums.append(np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(terms) % PRIME]))
            self.back.append(down)

    def span(self, start: int, end: int) -> int:
        """The hash of the code points from start to end: 62 bits, equal for equal spans."""
        first, second = (int((s[end] + PRIME - s[start]) % PRIME * b[start] % PRIME) for s, b in zip(self.sums, self.back))
        return first << 31 | second

    def spans(self, width: int) -> np.ndarray:
        """31-bit hashes of all spans of ``width`` code points, in order."""
        sums, back = self.sums[0], self.back[0]
        return (sums[width:] + PRIME - sums[:len(sums) - width]) % PRIME * back[:len(sums) - width] % PRIME

    def common_extension(self, other: PrefixHash, here: int = 0, there: int = 0) -> int:
        """How many code points agree from ``here`` in this text and ``there`` in the other."""
        low, high = 0, min(self.length - here, other.length - there)
        while low < high:
            middle = (low + high + 1) // 2
            if self.span(here, here + middle) == other.span(there, there + middle):
                low = middle
            else:
                high = middle - 1
        return low

    def fingerprint(self) -> str:
        """Hex digits: 16 of the whole text's hash, then 8 of each sampled span, smallest first."""
        spans = self.spans(min(SPAN, self.length)) if self.length else np.zeros(0, dtype=np.uint64)
        mixed = (spans + np.uint64(1)) * MIXER >> np.uint64(32)
        if len(mixed) > 8 * SAMPLE:
            # Repeated spans may fill the lowest places; then all spans are sorted.
            lowest = np.unique(np.partition(mixed, 4 * SAMPLE)[:4 * SAMPLE])
            mixed = lowest if len(lowest) >= SAMPLE else mixed
        return f"{self.span(0, self.length):016x}" + "".join(f"{v:08x}" for v in np.unique(mixed)[:SAMPLE])


def likeness(a: str, b: str) -> float:
    """The share of spans that two fingerprinted texts have in common, 0 to 1; 1 for equal texts."""
    if a == b:
        return 1.0
    ours, theirs = ({f[i:i + 8] for i in range(16, len(f), 8)} for f in (a, b))
    if not ours or not theirs:
        return 0.0
    lowest = sorted(ours | theirs)[:SAMPLE]
    joint = sum(v in ours and v in theirs for v in lowest) / len(lowest)
    return 2 * joint / (1 + joint)


def with_fingerprint(docs: DataFrame, text: str = "text", output: str = "fingerprint") -> DataFrame:
    """``docs`` with the fingerprint of every whole text; a null text counts as empty."""

    @F.pandas_udf("string")
    def fingerprint(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        powers = [Powers(base) for base in BASES]
        for texts in batches:
            yield pd.Series([PrefixHash(t, powers).fingerprint() for t in texts.fillna("")], dtype=object)

    return docs.withColumn(output, fingerprint(F.col(text)))


def fingerprint_likeness(a: str, b: str) -> Column:
    """``likeness`` of two fingerprint columns."""

    @F.pandas_udf("double")
    def compared(ours: pd.Series, theirs: pd.Series) -> pd.Series:
        return pd.Series([likeness(x, y) for x, y in zip(ours, theirs)], dtype="float64")

    return compared(F.col(a), F.col(b))
