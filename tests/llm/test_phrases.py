import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from sensorlake.llm import collocations


def by_hand(docs, least, longest, top):
    """Collocations counted the plain way."""
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in docs:
        lang = lang or "und"
        small = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", small):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang] += len(words)
            for n in range(1, longest + 1):
                counts[lang].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, found in counts.items():
        rows = []
        frequent = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        for phrase, a in frequent.items():
            score, k = min((2000000 * a // (found[phrase[:k]] + found[phrase[k:]]), k) for k in range(1, len(phrase)))
            inside = any(len(p) > len(phrase) and 100 * b >= 80 * a and any(p[i:i + len(phrase)] == phrase for i in range(len(p)))
                         for p, b in frequent.items())
            if not inside:
                rows.append((-score, -a, " ".join(phrase).encode(), found[phrase[:k]], found[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


@pytest.fixture(scope="module")
def corpus():
    """Made-up texts with phrases that recur, in three languages and without one."""
    rng = random.Random(5)
    phrases = [" ".join(rng.choice("abcdefgh") for _ in range(rng.randrange(1, 6))) for _ in range(12)]
    docs = [(rng.choice(["en", "de", "Ü", None]), " ".join(rng.choice(phrases) + rng.choice(["", ".", " ", ",X", "\t", "\r\n", "\x85"])
                                                          for _ in range(40))) for _ in range(60)]
    return [*docs, ("en", None), ("en", ""), ("en", " .,. "), ("fr", "once only"), docs[0], docs[0], (None, "ß É é A.B C")]


@pytest.mark.parametrize("trie_bytes", [collocations.TRIE_BYTES, 400])
def test_collocations_equal_a_plain_count(spark, corpus, trie_bytes):
    docs = spark.createDataFrame([(lang, text, 1, "x") for lang, text in corpus], "lang string, text string, a long, phrase string")
    found = collocations.collocations(docs, top=9, least=5, trie_bytes=trie_bytes)
    assert sorted(map(tuple, found.collect())) == by_hand(corpus, 5, 4, 9)


def test_tables_without_frequent_phrases_give_none(spark):
    for rows in ([], [("en", None)], [("en", "a b c")]):
        assert collocations.collocations(spark.createDataFrame(rows, "lang string, text string")).collect() == []


def test_scores_stay_exact_beyond_64_bits(spark):
    a = 9 * 10**18
    counts = spark.createDataFrame([("en", "x", a), ("en", "y", a), ("en", "x y", a - 1)], "lang string, phrase string, a long")
    assert collocations.scored(counts.where("phrase = 'x y'"), counts).first()["score"] == 2000000 * (a - 1) // (2 * a)


def test_trie_accepts_its_phrases_only():
    rng = np.random.default_rng(2)
    phrases = np.unique(np.minimum(rng.zipf(1.2, (5000, 2)), 70000), axis=0)
    digits = np.stack([phrases >> shift & 255 for shift in collocations.DIGITS], axis=-1).reshape(len(phrases), -1)
    words = np.where(rng.random(20000) < 0.05, -1, np.minimum(rng.zipf(1.2, 20000), 70000))
    at, state = collocations.walk(*collocations.build_trie(digits), words, 2)
    known = set(map(tuple, phrases.tolist()))
    assert at.tolist() == [i for i in range(len(words) - 1) if tuple(words[i:i + 2].tolist()) in known]
    reached = {(*words[i:i + 2].tolist(), s) for i, s in zip(at.tolist(), state.tolist())}
    assert len(reached) == len({s for *_, s in reached}) == len({tuple(p) for *p, _ in reached})
