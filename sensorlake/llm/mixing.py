"""Mix sources to target weights with Pareto order sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.llm.store import stored

MAX_REPEATS = 2
#: Places are counted in buckets, so many for each doubling of the rank.
PLACE_BUCKETS = 1 << 10
#: The place of documents that are certain.
CERTAIN = -1e4
#: Documents are counted by size in classes, so many for each doubling.
SIZE_CLASSES = 16


def word_count(text: str) -> Column:
    """Runs of anything but ASCII white space in a text column; a null text has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, share: float, weights: tuple[int, ...] = (3, 1, 2)) -> DataFrame:
    """(source, source_size, target) for a table of (source, size).

    Sources in code-point order, null last, take ``weights`` in turn and split ``share``
    times all words by them.  No target exceeds MAX_REPEATS times its source; what such
    a source cannot take goes to the others by weight.  Taken in the order in which
    they fill up, a source is full if the level that the rest could share reaches it.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))).cast("int")
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = sources.withColumn("weight", F.get(F.array(*map(F.lit, weights)), turn))
    sources = sources.withColumn("cap", MAX_REPEATS * F.col("source_size"))
    filling = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = F.sum("cap").over(filling.rowsBetween(Window.unboundedPreceding, -1))
    left = share * F.sum("source_size").over(everything) - F.coalesce(before, F.lit(0))
    sources = sources.withColumn("level", left / F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing)))
    sources = sources.withColumn("full", F.col("cap") <= F.col("level") * F.col("weight"))
    level = F.max(F.when(~F.col("full"), F.col("level"))).over(everything)
    target = F.when(F.col("full"), F.col("cap").cast("double")).otherwise(level * F.col("weight"))
    return sources.select("source", "source_size", target.alias("target"))


def _source_key() -> Column:
    return F.xxhash64("source", F.col("source").isNull())


def _draw(seed: int) -> Column:
    """The random bits of a document, a hash of its row, so that reruns and recomputed tasks agree."""
    return F.xxhash64(F.lit(f"mix {seed}"), "doc_id", "text")


def _place(draw: Column, row: Column, repeats: Column, size: Column, odds: Column) -> Column:
    """A document's place in its source's order sample; lower is taken first, CERTAIN always.

    Its chance of inclusion is its ``size`` times the ``odds`` of its source, at most 1.  The
    Pareto rank is random odds over inclusion odds; its logarithm spreads documents evenly
    enough to be counted in buckets, whatever their chances.  Equal rows would have one place and be
    taken together, so where a source ``repeats`` rows their position tells them apart.
    """
    bits = F.when(repeats, F.xxhash64(draw, row)).otherwise(draw)
    uniform = (F.shiftrightunsigned(bits, 12) + 0.5) / float(1 << 52)
    chance = F.least(size * odds, F.lit(1.0))
    rank = uniform / (1 - uniform) * (1 - chance) / chance
    return F.when(chance < 1, F.log2(rank)).otherwise(CERTAIN)


def inclusion_odds(rows: DataFrame, budgets: DataFrame) -> DataFrame:
    """(k, odds) that make the words expected from each source k its budget.

    A document of size s is included with chance min(1, odds * s), so long ones are certain.
    Going down from the largest sizes, documents are certain while the odds that the rest of
    the budget allows the others would make them so.  ``rows`` (k, size) are first summed by
    classes of size, of which a source has a few hundred at most.
    """
    size = F.col("size").cast("double")
    classes = rows.groupBy("k", F.floor(F.log2(size) * SIZE_CLASSES).alias("class")).agg(
        F.sum(size).alias("words"), F.sum(size * size).alias("squares"), F.max(size).alias("largest"))
    larger = Window.partitionBy("k").orderBy(F.desc("class")).rowsBetween(Window.unboundedPreceding, -1)
    others = Window.partitionBy("k").orderBy(F.desc("class")).rowsBetween(0, Window.unboundedFollowing)
    left = F.col("budget") - F.coalesce(F.sum("words").over(larger), F.lit(0.0))
    classes = classes.join(budgets, "k").withColumn("odds", F.greatest(left, F.lit(0.0)) / F.sum("squares").over(others))
    fair = F.when(F.col("odds") * F.col("largest") <= 1, F.struct("class", "odds"))
    return classes.groupBy("k").agg(F.coalesce(F.max(fair)["odds"], 1 / F.min("largest")).alias("odds"))


def cut_places(rows: DataFrame, budgets: DataFrame) -> DataFrame:
    """(k, cut): in each source k, the rows placed up to cut hold about its budget of words.

    Sums over buckets of places find the bucket in which the budget runs out, and only
    that bucket's rows are put in order, so a source of any size is cut in parallel.
    """
    rows = rows.withColumn("bucket", F.floor(F.col("place") * PLACE_BUCKETS))
    earlier = Window.partitionBy("k").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy("k", "bucket").agg(F.sum("size").alias("words"))
    sums = sums.withColumn("before", F.coalesce(F.sum("words").over(earlier), F.lit(0))).join(budgets, "k")
    last = sums.where("before < budget").groupBy("k").agg(
        F.max("bucket").alias("bucket"), F.max("before").alias("before"), F.first("budget").alias("budget"))
    inside = Window.partitionBy("k").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    edge = rows.join(last, ["k", "bucket"]).withColumn(
        "so_far", F.col("before") + F.coalesce(F.sum("size").over(inside), F.lit(0)))
    taken = F.max(F.when(F.col("so_far") + F.col("size") / 2 <= F.col("budget"), F.col("place")))
    return edge.groupBy("k", "bucket").agg(taken.alias("cut")).select(
        "k", F.coalesce("cut", F.col("bucket") / PLACE_BUCKETS).alias("cut"))


def mix_plan(docs: DataFrame, share: float, weights: tuple[int, ...] = (3, 1, 2), seed: int = 0) -> DataFrame:
    """One row per source: its size, its target and which of its documents are taken how often.

    Every document is taken a whole number of times for certain: target over source
    size, rounded down.  The fraction left over is a Pareto order sample with chances in
    proportion to size: the lowest places are taken once more until the words are used up.
    """
    rows = stored(docs.select("source", _source_key().alias("k"), word_count("text").alias("size"), _draw(seed).alias("draw"),
                              F.monotonically_increasing_id().alias("row")), "mix-sizes")
    copies = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    repeated = rows.groupBy("k", "draw").count().groupBy("k").agg((F.max("count") > 1).alias("repeats"))
    targets = source_targets(rows, share, weights).select(
        _source_key().alias("k"), "source_size", "target", F.floor(copies).alias("copies"),
        (copies - F.floor(copies)).alias("fraction"))
    targets = stored(targets.join(repeated, "k"), "mix-targets")
    drawn = rows.drop("source").where("size > 0").join(targets.where("fraction > 0"), "k")
    budgets = targets.where("fraction > 0").select("k", (F.col("fraction") * F.col("source_size")).alias("budget"))
    odds = stored(inclusion_odds(drawn, budgets), "mix-odds")
    placed = drawn.join(odds, "k").select("k", "size", _place(*map(F.col, ("draw", "row", "repeats", "size", "odds"))).alias("place"))
    placed = stored(placed, "mix-places")
    certain = placed.where(F.col("place") == CERTAIN).groupBy("k").agg(F.sum("size").alias("certain"))
    left = budgets.join(certain, "k", "left").select("k", (F.col("budget") - F.coalesce("certain", F.lit(0))).alias("budget"))
    cuts = cut_places(placed.where(F.col("place") > CERTAIN), left)
    return stored(targets.join(odds, "k", "left").join(cuts, "k", "left"), "mix-plan")


def with_copies(docs: DataFrame, plan: DataFrame, seed: int = 0) -> DataFrame:
    """``docs`` with size, source_size, target and copies (0, 1 or 2), by a plan made from the same rows and seed."""
    names = {c: f"_{c}" for c in plan.columns}
    placed = docs.withColumns({"_k": _source_key(), "_size": word_count("text"), "_draw": _draw(seed),
                               "_row_id": F.monotonically_increasing_id()})
    joined = placed.join(plan.withColumnsRenamed(names), "_k")
    place = _place(*map(F.col, ("_draw", "_row_id", "_repeats", "_size", "_odds")))
    more = (F.col("_fraction") > 0) & (F.col("_size") > 0) & (place <= F.coalesce("_cut", F.lit(CERTAIN)))
    return joined.withColumns({"size": F.col("_size"), "source_size": F.col("_source_size"), "target": F.col("_target"),
                               "copies": (F.col("_copies") + F.coalesce(more, F.lit(False)).cast("int")).cast("int")}).drop(
        *names.values(), "_size", "_draw", "_row_id")


def mix(docs: DataFrame, share: float, weights: tuple[int, ...] = (3, 1, 2), seed: int = 0) -> DataFrame:
    """The mixed corpus: the rows of ``docs``, each as many times as the mix takes it.

    A null source is a source of its own.  Repeated rows are drawn one by one.  Documents
    without words are taken as often as their source is for certain.  An empty table gives
    an empty mix.
    """
    counted = with_copies(docs.select("doc_id", "source", "text", F.struct("*").alias("_row")), mix_plan(docs, share, weights, seed), seed)
    return counted.select("_row", F.explode(F.array_repeat(F.lit(0), F.col("copies"))).alias("_")).select("_row.*")
