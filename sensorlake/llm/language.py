"""Language identification by words, backing off to ever shorter character n-grams."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.mixing import cut_places
from sensorlake.llm.store import stored

WORD = re.compile(r"[^\W\d_]+")
UNKNOWN = "und"
LONGEST_GRAM = 5
KNOWN_WORDS = 1 << 19
#: Each language gives at most about this many characters to the fit.
FIT_CHARS = 2_000_000
#: A language with so many texts gives at least about as many, however long they are.
FIT_TEXTS = 10


def grams(word: str, size: int) -> list[str]:
    """Character n-grams of a word between two edge marks."""
    edged = f"<{word}>"
    return [edged[i:i + size] for i in range(len(edged) - size + 1)]


@dataclass
class LanguageModel:
    """Log frequencies per language: ``tables[0]`` of words, ``tables[n]`` of n-grams."""

    languages: list[str]
    tables: list[dict[str, tuple[float, ...]]]

    def word_scores(self, word: str) -> tuple[float, ...] | list[float]:
        """A known word's log frequencies; else the mean over its longest known n-grams' ones."""
        found = self.tables[0].get(word)
        if found is not None:
            return found
        for size in range(LONGEST_GRAM, 0, -1):
            known = [scores for scores in map(self.tables[size].get, grams(word, size)) if scores]
            if known:
                return [sum(column) / len(known) for column in zip(*known)]
        return [0.0] * len(self.languages)


class Scorer(dict):
    """Numbers words as they turn up and keeps their scores in one growing array."""

    def __init__(self, model: LanguageModel):
        super().__init__()
        self.model = model
        self.scores = np.zeros((1024, len(model.languages)))

    def __missing__(self, word: str) -> int:
        if len(self) == len(self.scores):
            self.scores = np.concatenate([self.scores, np.zeros_like(self.scores)])
        self.scores[len(self)] = self.model.word_scores(word)
        self[word] = number = len(self)
        return number

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its share of the probability; ``und`` and 0 without letters."""
        words = WORD.findall(text.lower()) if text else []
        if not words or not self.model.languages:
            return UNKNOWN, 0.0
        numbers = np.fromiter(map(self.__getitem__, words), dtype=np.int64, count=len(words))
        total = self.scores[numbers].sum(axis=0)
        best = int(total.argmax())
        return self.model.languages[best], float(1 / np.exp(np.clip(total - total[best], -700, 0)).sum())


def fit(texts: dict[str, list[str]]) -> LanguageModel:
    """A model of the texts of each language, with add-one smoothing over the joint vocabulary."""
    languages = sorted(texts)
    counts = [[Counter() for _ in languages] for _ in range(LONGEST_GRAM + 1)]
    for i, language in enumerate(languages):
        for text in texts[language]:
            counts[0][i].update(WORD.findall(text.lower()))
        for word, n in counts[0][i].items():
            for size in range(1, LONGEST_GRAM + 1):
                for gram in grams(word, size):
                    counts[size][i][gram] += n
    return LanguageModel(languages, [_log_frequencies(by_language) for by_language in counts])


def _log_frequencies(by_language: list[Counter]) -> dict[str, tuple[float, ...]]:
    """Entries seen at least twice, with their log frequency in each language."""
    seen = sum(by_language, Counter())
    kept = [entry for entry, n in seen.items() if n > 1]
    totals = [math.log(sum(c.values()) + len(seen) + 1) for c in by_language]
    return {entry: tuple(math.log(c[entry] + 1) - total for c, total in zip(by_language, totals)) for entry in kept}


def train(docs: DataFrame) -> LanguageModel:
    """A model of ``docs`` (text, lang); rows with a null in either are left out.

    The fit uses a bounded sample: of each language, its distinct texts in the order of
    a hash until they come to about FIT_CHARS characters.  A long text uses up no more
    than a FIT_TEXTS-th of those, so every language is learned, and is read up to
    FIT_CHARS characters.
    """
    rows = docs.where("text is not null and lang is not null").select("text", "lang")
    place = F.shiftrightunsigned(F.xxhash64("text"), 12) / float(1 << 52)
    size = F.least(F.length("text"), F.lit(FIT_CHARS // FIT_TEXTS)).cast("long")
    sizes = stored(rows.select(F.col("lang").alias("k"), place.alias("place"), size.alias("size")).distinct(), "language-sizes")
    cuts = cut_places(sizes, sizes.select("k").distinct().withColumn("budget", F.lit(float(FIT_CHARS))))
    drawn = rows.join(F.broadcast(cuts), F.col("lang") == F.col("k")).where(place <= F.col("cut"))
    texts: dict[str, list[str]] = {}
    for row in drawn.select(F.substring("text", 1, FIT_CHARS).alias("text"), "lang").distinct().toLocalIterator():
        texts.setdefault(row["lang"], []).append(row["text"])
    return fit(texts)


def with_language(docs: DataFrame, model: LanguageModel, text: str = "text", output: str = "language") -> DataFrame:
    """``docs`` with ``output``: a struct of lang_pred and score (0 to 1) for every whole text.

    lang_pred is ``und`` and the score 0 where a text is null or has no letter.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(vars(model)[name] for name in model.__dataclass_fields__))

    @F.pandas_udf("lang_pred string, score double")
    def identified(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scorer = Scorer(LanguageModel(*shared.value))
        for texts in batches:
            out = []
            for value in texts:
                out.append(scorer.predict(value))
                if len(scorer) > KNOWN_WORDS:
                    scorer.clear()
            yield pd.DataFrame(out, columns=["lang_pred", "score"])

    return docs.withColumn(output, identified(F.col(text)))
