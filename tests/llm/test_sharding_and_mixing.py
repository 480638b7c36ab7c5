"""Shards and mixes: laws that must hold for any rows."""

import itertools

import pytest
from pyspark.sql import functions as F

from sensorlake.llm import mixing, sharding


def test_differencing_is_close_to_the_best_split():
    sizes = [31, 27, 25, 19, 18, 12, 9, 7, 4]
    def spread(where):
        sums = [sum(s for s, w in zip(sizes, where) if w == k) for k in range(3)]
        return max(sums) - min(sums)
    best = min(spread(w) for w in itertools.product(range(3), repeat=len(sizes)))
    assert spread(sharding.karmarkar_karp(sizes, 3)) <= best + 3
    assert sharding.karmarkar_karp([], 3) == []


def test_equal_texts_share_a_shard_and_slots_have_no_gaps(docs):
    rows = [(i, "x" * (i % 50)) for i in range(600)] + [(None, None), (7, "x" * 7), (7, "x" * 7)]
    got = sharding.shard_index(docs(rows), 4).collect()
    assert len(got) == len(rows)
    assert all(len({r.shard for r in got if r.text_crc32 == c}) == 1 for c in {r.text_crc32 for r in got})
    for shard in range(4):
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots == list(range(len(slots)))
    sums = [sum(r.size for r in got if r.shard == k) for k in range(4)]
    assert max(sums) - min(sums) <= 0.02 * sum(sums)


def test_sharding_keeps_columns_and_empty_tables(docs):
    named = docs([(1, "a"), (2, None)]).withColumns({"shard": F.lit("old"), "unit": F.lit("u"), "size": F.lit("s"), "_unit": F.lit(7), "_shard": F.lit(8)})
    got = sharding.assign_shards(named, 8).collect()
    assert sorted(r.doc_id for r in got) == [1, 2] and all(r.unit == "u" and r.size == "s" and (r._unit, r._shard) == (7, 8) and 0 <= r.shard < 8 for r in got)
    assert sharding.assign_shards(docs([]), 8).collect() == []
    assert sharding.shard_index(docs([]), 8).collect() == []


def _filled(sizes, share, weights):
    """Targets by raising one level for all sources until the words are used up."""
    low, high = 0.0, 1e9
    for _ in range(200):
        level = (low + high) / 2
        used = sum(min(2 * s, level * w) for s, w in zip(sizes, weights))
        low, high = (level, high) if used < share * sum(sizes) else (low, level)
    return [min(2 * s, low * w) for s, w in zip(sizes, weights)]


def test_targets_match_a_search_for_the_level(spark):
    sizes = {"a": 100, "b": 5000, "c": 700, "d": 40, None: 900, "B": 0}
    got = {r.source: r.target for r in mixing.source_targets(
        spark.createDataFrame(list(sizes.items()), "source string, size long"), 1.5).collect()}
    order = ["B", "a", "b", "c", "d", None]
    want = _filled([sizes[s] for s in order], 1.5, [3, 1, 2, 3, 1, 2])
    assert [got[s] for s in order] == pytest.approx(want, abs=1e-3)


def test_each_source_comes_near_its_target_and_reruns_agree(docs):
    rows = docs([(i, "w " * (5 + i % 40)) for i in range(900)], "a").unionAll(
        docs([(i, "w " * (5 + i % 90)) for i in range(1000, 1300)], "b")).unionAll(docs([(5000, None), (None, "w w")], None))
    first, second = (sorted(mixing.with_copies(rows, mixing.mix_plan(rows, 1.5)).select(
        "doc_id", "source", "size", "target", "copies").collect(), key=str) for _ in range(2))
    assert first == second and len(first) == 1202 and {r.copies for r in first} <= {0, 1, 2}
    for source in ("a", "b"):
        taken = sum(r.size * r.copies for r in first if r.source == source)
        target = next(r.target for r in first if r.source == source)
        assert abs(taken / target - 1) < 0.01
    mixed = mixing.mix(rows, 1.5)
    assert mixed.columns == rows.columns and mixed.count() == sum(r.copies for r in first)
    assert mixing.mix(docs([]), 1.5).collect() == []


def test_repeated_rows_are_drawn_one_by_one(docs):
    rows = docs([(i, "w " * 20) for i in range(400)] + [(7000, "w " * 500)] * 10, "a").unionAll(docs([(9000, "w " * 9000)], "b"))
    taken = mixing.with_copies(rows, mixing.mix_plan(rows, 1.0)).where("source = 'a'").selectExpr(
        "sum(size * copies) AS taken", "max(target) AS target", "max(copies) AS most").first()
    assert abs(taken.taken - taken.target) <= 250 and taken.most <= 2


def test_chances_of_inclusion_grow_with_size(spark, docs):
    """Over many draws each size is included as often as its odds say, and the longest text always."""
    sizes = [10] * 40 + [40] * 20 + [2000]
    rows = docs([(i, "w " * size) for i, size in enumerate(sizes)], "a").cache()
    budgets = spark.createDataFrame([(1, 2600.0)], "k int, budget double")
    odds = mixing.inclusion_odds(rows.select(F.lit(1).alias("k"), mixing.word_count("text").alias("size")), budgets).first()["odds"]
    assert odds * (40 * 10 * 10 + 20 * 40 * 40) == pytest.approx(600)
    seeds = spark.range(400).withColumnRenamed("id", "seed")
    uniform = F.xxhash64("seed", "doc_id")
    place = mixing._place(uniform, F.lit(0), F.lit(False), mixing.word_count("text"), F.lit(odds))
    rates = {r.size: r.rate for r in rows.crossJoin(seeds).groupBy(mixing.word_count("text").alias("size")).agg(
        F.avg((place <= 0).cast("int")).alias("rate")).collect()}
    assert rates == {10: pytest.approx(10 * odds, abs=0.02), 40: pytest.approx(40 * odds, abs=0.02), 2000: 1.0}
