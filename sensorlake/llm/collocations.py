"""Phrases whose words stand together more often than apart, by language.

Phrases are counted from short to long.  The frequent phrases of one length go into
double-array tries, which the tasks use to advance from all words of their texts at once.
Only where a frequent phrase starts at a word and at the next one can a longer phrase be
frequent, so only those are counted, first within a task and then over all of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.llm.repetition import Numbers
from sensorlake.llm.store import stored

#: A phrase counts from so many occurrences, and has so many words at most.
LEAST, LONGEST = 30, 4
#: A phrase is dropped if a longer one around it occurs at least so often, in percent.
DOMINATED = 80
#: A trie holds phrases of about so many bytes; more phrases are dealt over several tries.
TRIE_BYTES = 32 << 20
#: Texts are counted together until they hold so many words.
WORDS_AT_ONCE = 1 << 20
#: Small letters for A-Z, and one mark for all characters that end a piece of text.
PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ,;:!?\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz.........")
END = b"."
#: The parts into which the number of a word is cut on its way through a trie.
DIGITS = (16, 8, 0)
COUNTS = "lang string, phrase string, a long"


def build_trie(paths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The arrays base and check of a double-array trie over rows of digits from 0 to 255.

    From state s a digit d leads to slot base[s] ^ d if check names s there.  The root is
    the last slot.  Nodes are placed at random where all their children fit, those with the
    most children first, and the arrays grow while some find no place.
    """
    node, nodes, edges = np.zeros(len(paths), np.int64), 1, []
    for digit in paths.T.astype(np.int64):
        steps, node = np.unique(node * 256 + digit, return_inverse=True)
        node += nodes
        edges.append(np.stack([steps >> 8, steps & 255, np.arange(nodes, nodes + len(steps))]))
        nodes += len(steps)
    parent, digit, child = np.concatenate([np.empty((3, 0), np.int64), *edges], axis=1)
    children, base, slot_of = np.bincount(parent, minlength=nodes), np.zeros(nodes, np.int64), np.zeros(nodes, np.int64)
    taken = np.zeros(1 << max(10, int(2 * len(parent)).bit_length()), bool)
    claimed, clashes = np.zeros(len(taken), np.int64), np.zeros(nodes, bool)
    luck, tries = np.random.default_rng(0).integers(0, 1 << 62, nodes), 0
    for most in 1 << np.arange(8, -1, -1):
        waiting = np.flatnonzero((children[parent] >= most) & (children[parent] < 2 * most))
        while len(waiting):
            tries += 1
            if tries % 64 == 0:
                taken, claimed = np.concatenate([taken, np.zeros_like(taken)]), np.zeros(2 * len(taken), np.int64)
            node = parent[waiting]
            base[node] = (luck[node] * (2 * tries + 1) >> 20) % len(taken)
            slots = base[node] ^ digit[waiting]
            claimed[slots] = node
            clashes[node] = False
            clashes[node[taken[slots] | (claimed[slots] != node)]] = True
            placed = ~clashes[node]
            taken[slots[placed]] = True
            slot_of[child[waiting[placed]]] = slots[placed]
            waiting = waiting[~placed]
    slot_of[0] = len(taken)
    bases, check = np.zeros(len(taken) + 1, np.int32), np.full(len(taken) + 1, -1, np.int32)
    bases[slot_of], check[slot_of[child]] = base, slot_of[parent]
    return bases, check


def walk(base: np.ndarray, check: np.ndarray, words: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The positions in ``words`` from which the trie accepts ``length`` words, and the states they reach.

    All positions advance together, one digit after the other; unknown words are negative.
    """
    at = np.arange(max(len(words) - length + 1, 0))
    state = np.full(len(at), len(base) - 1)
    for level in range(length):
        known = words[at + level] >= 0
        at, state = at[known], state[known]
        for shift in DIGITS:
            slot = base[state] ^ (words[at + level] >> shift & 255)
            leads = check[slot] == state
            at, state = at[leads], slot[leads]
    return at, state


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
    """Languages with many words of their texts, in order, and END after each piece."""
    held: dict[str, list[bytes]] = {}
    size = 0
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").cast(pa.binary())):
            words = text.as_py().translate(PLAIN).replace(END, b" . ").split()
            held.setdefault(lang, []).extend(words)
            held[lang].append(END)
            size += len(words)
            if size >= WORDS_AT_ONCE:
                yield from held.items()
                held, size = {}, 0
    yield from held.items()


def _counts(lang: str, phrases: list[bytes], counts: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(phrases), pa.string()),
                                       "phrase": pa.array(phrases, pa.binary()).cast(pa.string()), "a": pa.array(counts, pa.int64())})


def count_words(texts: DataFrame) -> DataFrame:
    """(lang, phrase, a): how often each word occurs in ``texts`` (lang, text), without nulls."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words in _pieces(batches):
            numbers = Numbers({END: 0})
            counts = np.bincount(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)))
            yield _counts(lang, list(numbers)[1:], counts[1:])

    return texts.mapInArrow(count, COUNTS).groupBy("lang", "phrase").agg(F.sum("a").alias("a"))


def count_longer(texts: DataFrame, shorter: DataFrame, length: int, least: int, trie_bytes: int) -> DataFrame:
    """(lang, phrase, a) of the phrases of ``length`` words that occur ``least`` times or more.

    ``shorter`` has the frequent phrases of one word less.  They are dealt by hash over as
    many tries as their bytes need, and the texts are read once for each trie.  With several
    tries only the first words of a candidate are looked up, as its last ones may be in another.
    """
    weight = F.sum(F.octet_length("phrase") + 32)
    tries = -(-(shorter.agg(weight).first()[0] or 0) // trie_bytes)
    found = shorter.limit(0)
    for part in range(tries):
        mine = shorter.where(F.pmod(F.xxhash64("lang", "phrase"), F.lit(tries)) == part)
        shared = texts.sparkSession.sparkContext.broadcast(_trie(mine.select("lang", "phrase").toArrow(), length - 1))

        def count(batches: Iterator[pa.RecordBatch], shared: Broadcast = shared) -> Iterator[pa.RecordBatch]:
            known, base, check = shared.value
            for lang, words in _pieces(batches):
                numbers = Numbers({END: 0})
                ids = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
                code = known.get(lang, {})
                at, state = walk(base, check, np.fromiter((code.get(w, -1) for w in numbers), np.int64, len(numbers))[ids], length - 1)
                goes_on = np.zeros(len(ids) + 1, bool)
                goes_on[at if tries == 1 else np.flatnonzero(ids)] = True
                longer = goes_on[at + 1] & (at + length <= len(ids))
                at, state = at[longer], state[longer]
                last = ids[at + length - 1]
                _, first, counts = np.unique((state * len(numbers) + last)[last > 0], return_index=True, return_counts=True)
                yield _counts(lang, [b" ".join(words[i:i + length]) for i in at[last > 0][first].tolist()], counts)

        counted = texts.mapInArrow(count, COUNTS).groupBy("lang", "phrase").agg(F.sum("a").alias("a"))
        found = found.unionAll(stored(counted.where(F.col("a") >= least), "phrases"))
        shared.unpersist()
    return found


def _trie(phrases: pa.Table, length: int) -> tuple[dict[str, dict[bytes, int]], np.ndarray, np.ndarray]:
    """The numbers of all words by language, and the trie of the phrases."""
    known: dict[str, Numbers] = {}
    numbers = Numbers()
    codes = [numbers[lang, word] for lang, phrase in zip(phrases["lang"].to_pylist(), phrases["phrase"].to_pylist())
             for word in phrase.encode().split(b" ")]
    for (lang, word), code in numbers.items():
        known.setdefault(lang, {})[word] = code
    rows = np.array(codes, np.int64).reshape(-1, length)
    digits = np.stack([rows >> shift & 255 for shift in DIGITS], axis=-1).reshape(len(rows), -1)
    return known, *build_trie(digits)


def _part(words: Column, start: Column, length: Column) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def scored(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """``phrases`` (lang, phrase, a) with l, r and score of the cut at which they hold together least.

    The score of a cut is floor(2000000 a / (l + r)), where l and r are the ``counts`` of
    both parts; of equal cuts the first counts.
    """
    words = F.split("phrase", " ")
    cuts = phrases.select("lang", "phrase", "a", words.alias("words"), F.explode(F.sequence(F.lit(1), F.size(words) - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", _part(F.col("words"), F.lit(1), F.col("k")).alias("left"),
                       _part(F.col("words"), F.col("k") + 1, F.size("words")).alias("right"))
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("left"), F.col("a").alias("l")), ["lang", "left"])
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("right"), F.col("a").alias("r")), ["lang", "right"])
    score = F.expr("(2000000BD * a) DIV (CAST(l AS DECIMAL(20, 0)) + r)")
    least = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    return least.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def undominated(phrases: DataFrame, percent: int = DOMINATED) -> DataFrame:
    """``phrases`` (lang, phrase, a and others) without those inside a longer one that is about as frequent."""
    words = F.split("phrase", " ")
    longer = phrases.select("lang", F.col("a").alias("around"), words.alias("words"), F.size(words).alias("size")).where("size > 2")
    parts = longer.select("lang", "around", "words", "size", F.explode(F.expr("sequence(2, size - 1)")).alias("length"))
    parts = parts.select("lang", "around", "words", "length", F.explode(F.expr("sequence(1, size - length + 1)")).alias("start"))
    parts = parts.groupBy("lang", _part(F.col("words"), F.col("start"), F.col("length")).alias("phrase")).agg(F.max("around").alias("around"))
    kept = phrases.join(parts, ["lang", "phrase"], "left")
    return kept.where(F.col("around").isNull() | F.expr(f"100BD * around < {percent}BD * a")).drop("around")


def ranked(phrases: DataFrame, top: int) -> DataFrame:
    """The first ``top`` phrases of each language with their rank, by score, then count, then phrase.

    Each language is first ranked in parts, so that no task sorts all its phrases.
    """
    order = [F.desc("score"), F.desc("a"), "phrase"]
    part = F.pmod(F.xxhash64("phrase"), F.lit(64))
    first = phrases.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))).where(F.col("rank") <= top)
    return first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)


def collocations(docs: DataFrame, top: int = 2000, least: int = LEAST, longest: int = LONGEST,
                 trie_bytes: int = TRIE_BYTES) -> DataFrame:
    """The strongest phrases of two to ``longest`` words in each language of ``docs`` (lang, text).

    Returns lang, rank, phrase, a (its occurrences), l and r (those of the parts that it is
    cut into), n (all words of the language) and score.  Letters A-Z are made small, and
    phrases do not reach over punctuation or line ends.  A null lang is ``und``; null and
    empty texts count nothing, repeated rows count each time, other columns are left out,
    and without frequent phrases the result is empty.
    """
    texts = docs.where("text is not null").select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    words = stored(count_words(texts), "words")
    sizes = words.groupBy("lang").agg(F.sum("a").alias("n"))
    lengths = [words.where(F.col("a") >= least)]
    for length in range(2, longest + 1):
        lengths.append(count_longer(texts, lengths[-1], length, least, trie_bytes))
    counts, phrases = lengths[0], lengths[0].limit(0)
    for more in lengths[1:]:
        counts, phrases = counts.unionAll(more), phrases.unionAll(more)
    best = ranked(undominated(scored(phrases, counts)), top)
    return best.join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
