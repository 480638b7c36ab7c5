import random

from sensorlake.llm import credentials, queries, repetition


def runs_by_hand(words, least=12):
    """Runs found by comparing the words with themselves at every distance."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i == len(words) - period or words[i] != words[i + period]:
                if i - start + period >= max(least, 2 * period):
                    found.setdefault((start, i - start + period), period)
                start = i + 1
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_and_collapsed_texts_equal_a_comparison_at_every_distance(spark):
    rng, texts = random.Random(4), [None, "", " \t\n", "one", "la " * 12, "la " * 11, "a\x85b " * 13, "x y z " * 8]
    for _ in range(150):
        words = []
        while len(words) < rng.randrange(1, 90):
            words += [rng.choice("abcdeFGé"[:rng.randrange(1, 9)]) for _ in range(rng.randrange(1, 14))] * rng.randrange(1, 6)
        texts.append(rng.choice([" ", "\n", " \r\n "]).join(words))
    docs = spark.createDataFrame([(i, t, "mine") for i, t in enumerate(texts + texts[:9])], "doc_id long, text string, runs string")
    rows = repetition.with_runs(docs).collect()
    assert len(rows) == len(texts) + 9
    for row in rows:
        words = [w.decode() for w in (row["text"] or "").encode().split()]
        runs = runs_by_hand(words)
        repeats = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert [tuple(r) for r in row["runs"]] == runs
        assert row["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in repeats)
    assert repetition.with_runs(docs.limit(0)).collect() == []


def test_a_long_text_keeps_its_long_run():
    rng = random.Random(1)
    part = [str(rng.randrange(5000)) for _ in range(60000)]
    runs, collapsed = next(repetition.text_runs([" ".join(part * 3)]))
    assert (0, 180000, 60000) in runs
    assert len(collapsed.split()) <= 60000


def test_longest_run_is_reported_with_ties_to_the_first(spark):
    docs = spark.createDataFrame([(1, "a b " * 7 + "x " + "c d " * 7), (2, "no runs")], "doc_id long, text string")
    first, second = queries.run_digests(docs).orderBy("doc_id").collect()
    assert (first["n_runs"], first["start"], first["length"], first["period"], first["exponent_milli"]) == (2, 0, 14, 2, 7000)
    assert (second["n_runs"], second["start"], second["exponent_milli"]) == (0, None, None)


# Every credential below is made up for the tests.
HEX_KEY = "0123456789abcdef01234567"
RANDOM_KEY = "q9Zr" + "T3xWv7Lk2Pn8Ys4Bd6Hj"


def spans(spark, *texts):
    found = credentials.find_credentials(spark.createDataFrame([(1, t, "x") for t in texts], "doc_id long, text string, spans string"))
    return sorted([(s["kind"], s["start"], s["end"]) for s in row["spans"]] for row in found.collect())


def test_certain_credentials_stand_alone(spark):
    assert spans(spark, f"é Token = \"{HEX_KEY}\" x") == [[("assign", 2, 35), ("hex", 11, 35)]]
    assert spans(spark, "AKIA" + "ABCDEFGH12345678") == [[("access", 0, 20)]]
    assert spans(spark, "api_key: short", "ſecret=abcdefgh", HEX_KEY[:23], "AKIA" + "A" * 15) == [[], [], [], []]


def test_a_short_value_hides_what_its_match_covers(spark):
    assert spans(spark, "secret: 'token' = abcdefgh") == [[]]
    assert spans(spark, "secret=token=abcdefgh") == [[("assign", 0, 21)]]


def test_weak_parts_count_only_together(spark):
    login, address = "login: maria", "host = db.example.com"
    assert spans(spark, login, RANDOM_KEY, address, f"{address} {RANDOM_KEY}", f"{login} {address}") == [[]] * 5
    both = f"{login} {RANDOM_KEY}"
    assert spans(spark, both) == [[("identifier", 0, 12), ("key", 13, 37)]]
    assert spans(spark, f"{both} {address}") == [[("identifier", 0, 12), ("key", 13, 37), ("endpoint", 38, 59)]]
    assert spans(spark, login + " " * credentials.REACH + RANDOM_KEY) == [[]]
    edge = " " * (credentials.REACH - len(login))
    assert spans(spark, f"{'x' * 250} {login}{edge}{RANDOM_KEY}") == [[("identifier", 251, 263), ("key", 507, 531)]]


def test_rows_without_text_or_id_and_repeated_rows_are_judged_one_by_one(spark):
    rows = [(None, f"login: maria {RANDOM_KEY}"), (None, None), (7, ""), (7, f"login: maria {RANDOM_KEY}"), (7, "plain " * 100000)]
    found = credentials.find_credentials(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r["doc_id"]), len(r["spans"])) for r in found) == [("7", 0), ("7", 0), ("7", 2), ("None", 0), ("None", 2)]
    assert credentials.find_credentials(spark.createDataFrame([], "doc_id long, text string")).collect() == []
