"""Near-duplicate texts by SimHash, found through Golay-code keys.

A text's 64-bit fingerprint is cut into three segments of 22, 21 and 21 bits.  Two
fingerprints within four bits of each other either

* agree on one whole segment and differ by at most two bits in another, or
* differ by one bit in two segments (so half of each is intact) and by at most two
  in the third.

The binary Golay code of length 23 turns "at most two bits apart" into equality: all
codewords within four bits of a segment (one or six) are its keys, and segments up to
two bits apart always share one.  Joining on intact bits plus codeword number thus
finds every pair, and counting the differing bits verifies it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from sensorlake.llm.components import connected_components
from sensorlake.llm.store import stored

SHINGLE_WORDS = 4
MAX_BITS = 4
GOLAY_GENERATOR = 0b101011100011
SEGMENTS = ((0, 22), (22, 21), (43, 21))


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The text's fingerprint as a signed 64-bit integer; 0 where there are no words.

    Words are runs of anything but ASCII white space, with A-Z lower-cased.  A bit is
    set if more than half of the shingles' XXH64 values (seed 42) have it set.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles], dtype="<u8")
    counts = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), 1 << 16):
        block = hashes[start:start + (1 << 16)].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def _golay_errors() -> np.ndarray:
    """For each of the 2048 syndromes, the error patterns of up to four bits: one, or six; -1 fills up."""
    table: list[list[int]] = [[] for _ in range(2048)]
    for weight in range(5):
        for bits in combinations(range(23), weight):
            pattern = sum(1 << b for b in bits)
            table[int(_syndrome(np.array([pattern]))[0])].append(pattern)
    return np.array([row + [-1] * (6 - len(row)) for row in table], dtype=np.int64)


def _syndrome(words: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit words modulo the generator polynomial."""
    rest = words.astype(np.int64)
    for bit in range(22, 10, -1):
        rest = np.where((rest >> bit) & 1, rest ^ (GOLAY_GENERATOR << (bit - 11)), rest)
    return rest


def codewords(segments: np.ndarray) -> np.ndarray:
    """(n, 6) numbers of the codewords within four bits of each 23-bit word; -1 where there are fewer."""
    if not hasattr(codewords, "errors"):
        codewords.errors = _golay_errors()
    errors = codewords.errors[_syndrome(segments)]
    return np.where(errors < 0, -1, (segments[:, None] ^ errors) >> 11)


def join_keys(fingerprints: np.ndarray) -> list[np.ndarray]:
    """The keys of each fingerprint: any two within four bits share at least one."""
    raw = fingerprints.astype(np.int64).view(np.uint64)
    parts = [((raw >> np.uint64(at)) & np.uint64((1 << width) - 1)).astype(np.int64) for at, width in SEGMENTS]
    near = [codewords(part) for part in parts]
    found, table = [], 0
    for whole in range(3):
        for other in range(3):
            if other != whole:
                found.append(_keys(table, parts[whole], near[other]))
                table += 1
    for third in range(3):
        first, second = (s for s in range(3) if s != third)
        for high_first in (0, 1):
            for high_second in (0, 1):
                intact = _half(parts[first], high_first) << 11 | _half(parts[second], high_second)
                found.append(_keys(table, intact, near[third]))
                table += 1
    keys = np.concatenate(found, axis=1)
    return [row[row >= 0] for row in keys]


def _half(part: np.ndarray, high: int) -> np.ndarray:
    return part >> 11 if high else part & 0x7FF


def _keys(table: int, intact: np.ndarray, near: np.ndarray) -> np.ndarray:
    return np.where(near < 0, -1, table << 40 | intact[:, None] << 12 | near)


def with_simhash(docs: DataFrame, text: str = "text", output: str = "fingerprint",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with the SimHash of every whole text as a long column."""

    @F.pandas_udf(LongType())
    def fingerprint(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return docs.withColumn(output, fingerprint(F.col(text)))


def _bits_apart(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def _with_keys(fingerprints: DataFrame) -> DataFrame:
    """A row for each join key of each fingerprint."""

    @F.pandas_udf(ArrayType(LongType()))
    def keys(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for values in batches:
            yield pd.Series(join_keys(values.to_numpy()))

    return fingerprints.withColumn("key", F.explode(keys("fingerprint")))


def linked_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """(node, root) of the groups that distinct values in ``fingerprint`` form over links of at most four bits.

    A dense group is never expanded into its pairs.  First each fingerprint is linked to
    the smallest one under each of its keys, if that is near enough.  Pairs are then
    compared only under keys where those links have left more than one group.
    """
    same_key = Window.partitionBy("key")
    near = _with_keys(fingerprints.select("fingerprint")).withColumn("least", F.min("fingerprint").over(same_key))
    near = near.where((F.col("fingerprint") > F.col("least")) & (_bits_apart("fingerprint", "least") <= MAX_BITS))
    first = connected_components(near.select(F.col("fingerprint").alias("a"), F.col("least").alias("b")))
    grouped = fingerprints.select("fingerprint").join(first.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    grouped = stored(grouped.select("fingerprint", F.coalesce("root", "fingerprint").alias("root")), "simhash-first")
    mixed = _with_keys(grouped).withColumns({"low": F.min("root").over(same_key), "high": F.max("root").over(same_key)})
    mixed = stored(mixed.where("low < high").select("fingerprint", "root", "key"), "simhash-mixed")
    x, y = mixed.alias("x"), mixed.alias("y")
    pairs = x.join(y, (F.col("x.key") == F.col("y.key")) & (F.col("x.root") < F.col("y.root"))
                   & (_bits_apart("x.fingerprint", "y.fingerprint") <= MAX_BITS))
    joined = pairs.select(F.col("x.root").alias("a"), F.col("y.root").alias("b"))
    return connected_components(joined.unionAll(first.select(F.col("node").alias("a"), F.col("root").alias("b"))))


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, text_hash, fingerprint, component_id), one row per row of ``docs``.

    component_id is the smallest doc_id reachable over links of at most four differing
    bits.  Texts without words share the fingerprint 0.  A null doc_id takes part, but
    never names a component unless it holds no other id (then component_id is null).
    Repeated rows stay repeated; an empty table gives an empty result.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    rows = stored(with_simhash(rows).select("doc_id", F.xxhash64("text").alias("text_hash"), "fingerprint"), "simhash")
    groups = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("smallest")), "simhash-groups")
    nodes = linked_fingerprints(groups).withColumnRenamed("node", "fingerprint")
    nodes = stored(nodes.join(groups, "fingerprint"), "simhash-linked")
    reached = nodes.groupBy("root").agg(F.min("smallest").alias("reached"))
    linked = nodes.join(reached, "root").select("fingerprint", "reached")
    merged = groups.join(linked, "fingerprint", "left").select(
        "fingerprint", F.coalesce("reached", "smallest").alias("component_id"))
    return rows.join(merged, "fingerprint").select("doc_id", "text_hash", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one of smallest doc_id.

    Of repeated rows of that document one stays.  Rows with a null doc_id stay only
    where their group holds no id at all, one for each fingerprint's first text.
    """
    groups = near_duplicate_groups(docs, doc_id, text)
    named = groups.where(F.col("doc_id") == F.col("component_id")).groupBy("doc_id").agg(F.min("text_hash").alias("h"))
    nameless = groups.where(F.col("component_id").isNull()).groupBy("fingerprint").agg(F.min("text_hash").alias("h"))
    kept = named.select(F.xxhash64("doc_id", "h").alias("_kept_key")).unionAll(
        nameless.select(F.xxhash64(F.lit(None).cast("long"), "h").alias("_kept_key")))
    keyed = docs.withColumn("_kept_key", F.xxhash64(F.col(doc_id), F.xxhash64(F.col(text))))
    return keyed.join(kept, "_kept_key", "left_semi").dropDuplicates(["_kept_key"]).drop("_kept_key")
