"""Find benchmark passages in a corpus with SimHash windows and multi-index Hamming blocks.

Everything is built from DataFrame functions.  The steps:

1. Windows.  Wherever a five-word run of a benchmark item begins to match a document,
   the document's words are cut at the place and length the item would have there.  A
   window without any such run has no shingle in common with any item.
2. Fingerprints.  Each distinct window and item gets two 64-bit SimHashes.
3. Blocks.  Fingerprints within RADIUS bits differ by at most three bits in one of four
   16-bit blocks.  Items spread each block over all values two bits away, windows over
   all one bit away, so such pairs meet in an equality join.
4. Verification.  The pairs' shingles, weighted by how often each occurs, are compared
   exactly: sum of the smaller weights over sum of the larger.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.store import stored

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
RADIUS = 15
BLOCK_BITS = 16


def words(text: str) -> Column:
    """Lower-cased runs of letters and digits of a text column."""
    return F.array_remove(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def _run_at(array: str, start: Column) -> Column:
    """Hash of the five words from ``start``; null beyond the end."""
    run = [F.get(F.col(array), start + i) for i in range(SHINGLE_WORDS)]
    return F.when(run[-1].isNotNull(), F.xxhash64(*run))


def _word_before(array: str, at: Column) -> Column:
    """Hash of the word before place ``at``; null at the beginning."""
    return F.when(at > 0, F.xxhash64(F.get(F.col(array), at - 1)))


def _shingles(array: str) -> Column:
    return F.transform(F.sequence(F.lit(0), F.size(array) - SHINGLE_WORDS), lambda i: _run_at(array, i))


def _simhash(shingles: str, half: int) -> Column:
    """A bit is set if most of the shingles' hashes, salted by ``half``, have it set."""
    hashes = F.transform(shingles, lambda s: F.xxhash64(s, F.lit(half)))
    return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"), lambda value, bit: F.when(
        F.aggregate(hashes, F.lit(0), lambda n, h: n + F.getbit(h, bit).cast("int")) * 2 > F.size(shingles),
        value.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), bit))).otherwise(value))


def _fingerprinted(texts: DataFrame) -> DataFrame:
    """``texts`` (with a column words of five or more) with its shingles and fingerprints."""
    texts = texts.withColumn("shingles", _shingles("words"))
    return texts.withColumn("prints", F.array(_simhash("shingles", 0), _simhash("shingles", 1)))


def _block_keys(flips: int) -> Column:
    """Keys of every 16-bit block of ``prints`` with up to ``flips`` bits turned over."""
    masks = [sum(1 << b for b in bits) for n in range(flips + 1) for bits in combinations(range(BLOCK_BITS), n)]
    blocks = F.flatten(F.transform("prints", lambda p, half: F.transform(F.sequence(F.lit(0), F.lit(3)), lambda i: (
        F.call_function("shiftrightunsigned", p, i * BLOCK_BITS).bitwiseAND(F.lit(0xFFFF))
        + (half * 4 + i) * (1 << BLOCK_BITS)))))
    turned = F.array(*map(F.lit, masks))
    return F.flatten(F.transform(blocks, lambda b: F.transform(turned, lambda mask: b.bitwiseXOR(mask.cast("long")))))


def _similarity(a: str, b: str) -> Column:
    """Weighted Jaccard similarity of two shingle lists, a shingle's weight being its count."""
    def count(array: str, value: Column) -> Column:
        return F.size(F.filter(array, lambda x: x == value))

    both = F.aggregate(F.array_intersect(a, b), F.lit(0), lambda n, s: n + F.least(count(a, s), count(b, s)))
    return both / (F.size(a) + F.size(b) - both)


def _windows(docs: DataFrame, items: DataFrame) -> DataFrame:
    """(doc_id, text_hash, start, words): item-sized windows where a benchmark run begins to match.

    A run that continues from the word before is left to its beginning, so a copied
    passage gives one window however long it is.  Runs are met by hash and place alone;
    the words of a text are fetched once its windows are known.
    """
    runs = items.select("words", F.posexplode("words").alias("at", "word")).select(
        _run_at("words", F.col("at")).alias("run"), "at", F.size("words").alias("length"),
        _word_before("words", F.col("at")).alias("before")).where("run is not null").distinct()
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), words("text").alias("words"))
    placed = texts.select("text_hash", "words", F.posexplode_outer("words").alias("here", "word")).select(
        "text_hash", "here", _run_at("words", F.col("here")).alias("run"),
        _word_before("words", F.col("here")).alias("previous")).where("run is not null")
    begins = F.col("before").isNull() | F.col("previous").isNull() | (F.col("previous") != F.col("before"))
    first = F.col("here") - F.col("at")
    cut = F.struct(F.greatest(first, F.lit(0)).alias("start"), (F.col("length") + F.least(first, F.lit(0))).alias("length"))
    cuts = placed.join(runs, "run").where(begins).groupBy("text_hash").agg(F.collect_set(cut).alias("cuts"))
    windows = F.transform("cuts", lambda c: F.struct(c.start.alias("start"), F.slice("words", c.start + 1, c.length).alias("words")))
    return texts.join(stored(cuts, "benchmark-cuts"), "text_hash").select(
        "doc_id", "text_hash", F.inline_outer(windows)).where(F.size("words") >= SHINGLE_WORDS)


def benchmark_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, text_hash, item_id, similarity, start, n_words): benchmark items that stand in documents.

    One row per document and item, at the best window: its first word's number and its
    length.  ``docs`` has doc_id and text, ``benchmark`` item_id and text.  Items of
    fewer than five words, null texts included, match nothing, as such runs occur in
    ordinary prose.  Repeated rows give one match; null ids are kept as they are.
    """
    items = benchmark.select("item_id", words("text").alias("words")).where(F.size("words") >= SHINGLE_WORDS)
    items = stored(items.withColumn("item", F.xxhash64("words")).distinct(), "benchmark-items")
    windows = stored(_windows(docs, items).withColumn("window", F.xxhash64("words")), "benchmark-windows")
    ours = stored(_fingerprinted(windows.select("window", "words").dropDuplicates(["window"])), "benchmark-prints")
    theirs = stored(_fingerprinted(items.select("item", "words").dropDuplicates(["item"])), "benchmark-prints")
    a = ours.select("window", "prints", F.explode(_block_keys(1)).alias("key")).alias("a")
    b = theirs.select("item", "prints", F.explode(_block_keys(2)).alias("key")).alias("b")
    close = [F.bit_count(F.col("a.prints")[i].bitwiseXOR(F.col("b.prints")[i])) <= RADIUS for i in (0, 1)]
    pairs = a.join(b, (F.col("a.key") == F.col("b.key")) & (close[0] | close[1])).select("window", "item").distinct()
    pairs = pairs.join(ours.select("window", F.col("shingles").alias("a")), "window").join(
        theirs.select("item", F.col("shingles").alias("b")), "item")
    pairs = pairs.withColumn("similarity", _similarity("a", "b")).where(F.col("similarity") >= MIN_SIMILARITY)
    pairs = stored(pairs.select("window", "item", "similarity"), "benchmark-pairs")
    best = F.max(F.struct("similarity", (-F.col("start")).alias("back"), F.size("words").alias("n_words")))
    found = windows.join(pairs, "window").groupBy("doc_id", "text_hash", "item").agg(best.alias("best"))
    return found.join(items.select("item", "item_id"), "item").select(
        "doc_id", "text_hash", "item_id", "best.similarity", (-F.col("best.back")).alias("start"), "best.n_words")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents in which a benchmark item stands."""
    found = stored(benchmark_matches(docs, benchmark).select("text_hash").distinct(), "benchmark-found")
    return docs.join(found, F.xxhash64(docs["text"]) == found["text_hash"], "left_anti")
