"""Near duplicates and benchmark matches against brute force on small rows."""

import random

import numpy as np
from .samples import prose

from sensorlake.llm import components, decontamination, simhash


def test_words_within_two_bits_share_a_codeword():
    rng = np.random.default_rng(1)
    words = rng.integers(0, 1 << 23, 3000)
    near = simhash.codewords(words)
    assert set((near >= 0).sum(axis=1)) <= {1, 6}
    for flips in (1, 2):
        turned = words.copy()
        for i in range(len(words)):
            for bit in rng.choice(23, flips, replace=False):
                turned[i] ^= 1 << int(bit)
        for a, b in zip(near, simhash.codewords(turned)):
            assert (set(a) & set(b)) - {-1}


def test_fingerprints_within_four_bits_share_a_key():
    rng = random.Random(2)
    prints = [rng.getrandbits(64) for _ in range(2000)]
    turned = [p ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))) for p in prints]
    keys = [simhash.join_keys(np.array(p, dtype=np.uint64).view(np.int64)) for p in (prints, turned)]
    assert all(set(a.tolist()) & set(b.tolist()) for a, b in zip(*keys))


def test_groups_match_brute_force(docs):
    rng = random.Random(3)
    rows = []
    for i in range(240):
        words = prose(i % 60, 80).split()
        for _ in range(rng.choice((0, 0, 1, 2))):
            words[rng.randrange(80)] = "changed"
        rows.append((i, " ".join(words)))
    rows += [(500, None), (501, ""), (502, " \n"), (503, "one two"), (504, "ONE two"), (505, "Éa b"), (506, "éa b")]
    got = {r.doc_id: r for r in simhash.near_duplicate_groups(docs(rows)).collect()}
    prints = {i: simhash.simhash(t) for i, t in rows}
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if ((prints[a] ^ prints[b]) & (1 << 64) - 1).bit_count() <= 4 and group[b] < group[a]:
                    group[a], changed = group[b], True
    assert {i: r.component_id for i, r in got.items()} == group
    assert got[500].fingerprint == 0 and got[503].fingerprint == got[504].fingerprint != got[505].fingerprint
    kept = sorted(r.doc_id for r in simhash.drop_near_duplicates(docs(rows + rows[:3])).collect())
    assert kept == sorted(set(group.values()))


def test_rows_without_ids_and_empty_tables(docs):
    got = simhash.drop_near_duplicates(docs([(None, "a b c d e"), (None, "a b c d e"), (None, "v w x y z")])).collect()
    assert sorted(r.text for r in got) == ["a b c d e", "v w x y z"]
    assert simhash.near_duplicate_groups(docs([])).collect() == []


def test_a_long_chain_is_one_component(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    got = {r.node: r.root for r in components.connected_components(edges).collect()}
    assert got == {i: 0 for i in range(41)} | {100: 100, 101: 100}


def _similarity(a, b):
    """Weighted Jaccard similarity of five-word shingles."""
    from collections import Counter
    ours, theirs = (Counter(zip(*(w[i:] for i in range(5)))) for w in (a, b))
    return (ours & theirs).total() / (ours | theirs).total()


def test_benchmark_matches_agree_with_all_windows(spark, docs):
    rng = random.Random(4)
    items = {i: prose(1000 + i, 30 + i).split() for i in range(12)}
    rows = []
    for i in range(80):
        words = prose(i, 50).split()
        if i % 2:
            passage = list(items[i % 12])
            for _ in range(rng.choice((0, 0, 1, 2))):
                passage[rng.choice((0, 1, len(passage) - 1, len(passage) // 2))] = "changed"
            words[20:20] = passage
        rows.append((i, ("  " if i % 3 else ", ").join(words).upper()))
    table = spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()] + [(90, None), (91, "too short")],
                                  "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in decontamination.benchmark_matches(docs(rows + [(200, None)]), table).collect()}
    want = set()
    for i, text in rows:
        words = text.lower().replace(",", " ").split()
        for item, own in items.items():
            if any(_similarity(words[s:s + len(own)], own) >= 0.8 for s in range(len(words) - len(own) + 1)):
                want.add((i, item))
    assert got == want and len(want) > 20
    kept = {r.doc_id for r in decontamination.drop_contaminated(docs(rows), table).collect()}
    assert kept == {i for i, _ in rows} - {i for i, _ in want}
    assert decontamination.benchmark_matches(docs([]), table).collect() == []


def test_benchmarks_too_large_to_send_to_all_tasks(spark, docs):
    item, other = prose(1, 40), prose(2, 60)
    table = spark.createDataFrame([(1, item)], "item_id long, text string")
    rows = docs([(1, f"{other} {item} {other}"), (1, f"{other} {item} {other}"), (2, other), (3, item), (4, None)])
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    try:
        got = decontamination.benchmark_matches(rows, table).collect()
        kept = decontamination.drop_contaminated(rows.selectExpr("*", "'own' as text_hash"), table).collect()
    finally:
        spark.conf.set(setting, before)
    assert sorted((r.doc_id, r.start, r.n_words, r.similarity) for r in got) == [(1, 60, 40, 1.0), (3, 0, 40, 1.0)]
    assert sorted((r.doc_id, r.text_hash) for r in kept) == [(2, "own"), (4, "own")]
