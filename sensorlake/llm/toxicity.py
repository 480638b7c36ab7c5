"""Toxic spans and document scores from a linear-chain conditional random field.

Documents carry one label each, so tokens are labelled first: in toxic documents, the
tokens with a spelling (a word, or a word's beginning) that toxic documents share and
clean ones lack.  The field learns from those labelled tokens.  Its forward-backward
marginals give every token's probability of being toxic, and from those come the
offending offsets and a document's score.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.simhash import simhash

#: Words, and the marks that end a chain.
TOKEN = re.compile(r"\w+|[.!?\n]+")
CHAIN_TOKENS = 256
BATCH_CHARS = 1 << 20
KNOWN_WORDS = 1 << 19
REJECT_FROM = 0.7
#: Each class gives at most this many documents of at most this many characters to the fit.
FIT_DOCS = 2000
FIT_CHARS = 6000
#: Sampled documents whose SimHashes differ in at most so many bits count once.
COPY_BITS = 12


def spellings(word: str) -> list[str]:
    """The features of a word: itself, and its beginnings of three to seven letters."""
    return ["=" + word] + [word[:n] for n in range(3, min(len(word), 7) + 1)]


class _PerWord(dict):
    """Remembers what ``of`` gives for each word; marks between words give NaN."""

    def __init__(self, of: Callable[[str], float]):
        super().__init__()
        self.of = of

    def __missing__(self, token: str) -> float:
        value = self[token] = math.nan if token[0] in ".!?\n" else self.of(token)
        return value


def _chains(texts: list[str], values: _PerWord) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Values of all texts' words, each word's text number, and where chains begin (with the end added).

    A chain ends at a mark, at the text's end, or after CHAIN_TOKENS words.
    """
    found = [TOKEN.findall(text.lower()) for text in texts]
    counts = np.fromiter(map(len, found), dtype=np.int64, count=len(found))
    all_values = np.fromiter(map(values.__getitem__, chain.from_iterable(found)), dtype=np.float64, count=counts.sum())
    owner = np.repeat(np.arange(len(texts)), counts)
    mark = np.isnan(all_values)
    first = np.ones(len(mark), dtype=bool)
    first[1:] = mark[:-1] | (owner[1:] != owner[:-1])
    first = first[~mark]
    at = np.arange(len(first))
    first |= (at - np.maximum.accumulate(np.where(first, at, 0))) % CHAIN_TOKENS == 0
    return all_values[~mark], owner[~mark], np.append(np.nonzero(first)[0], len(first))


def _marginals(emission: np.ndarray, starts: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each token's probability of being toxic, and the expected number of each of the four moves.

    Messages are kept as odds of toxic over clean.  All chains advance together, one
    token a step, longest first, so a step works on a shrinking front of arrays.
    """
    weight, step = np.exp(np.clip(emission, -30, 30)), np.exp(moves)
    lengths = np.diff(starts)
    order = np.argsort(-lengths, kind="stable")
    heads, lengths = starts[:-1][order], lengths[order]
    ahead, back = np.empty_like(weight), np.ones_like(weight)
    longest = int(lengths[0]) if len(lengths) else 0
    fronts = [heads[:np.searchsorted(-lengths, -t, side="left")] + t for t in range(longest)]
    for t, at in enumerate(fronts):
        before = ahead[at - 1] if t else 0.0
        ahead[at] = weight[at] * (step[0, 1] + before * step[1, 1]) / (step[0, 0] + before * step[1, 0])
    expected = np.zeros((2, 2))
    for at in reversed(fronts[1:]):
        after = weight[at] * back[at]
        back[at - 1] = (step[1, 0] + step[1, 1] * after) / (step[0, 0] + step[0, 1] * after)
        joint = np.array([[step[0, 0] + 0 * after, step[0, 1] * after],
                          [ahead[at - 1] * step[1, 0], ahead[at - 1] * step[1, 1] * after]])
        expected += (joint / joint.sum(axis=(0, 1))).sum(axis=2)
    odds = ahead * back
    return odds / (1 + odds), expected


@dataclass
class ToxicityModel:
    """Weights of spellings, a bias, the moves between clean (0) and toxic (1) tokens, and well supported toxic spellings."""

    weights: dict[str, float]
    bias: float
    moves: np.ndarray
    proven: frozenset[str] = frozenset()

    def __post_init__(self):
        self.openings = {s[:3] for s in self.weights if s[0] != "="}

    def emission(self, word: str) -> float:
        if word[:3] not in self.openings:
            return self.bias + self.weights.get("=" + word, 0.0)
        return self.bias + sum([self.weights.get(s, 0.0) for s in spellings(word)])

    def score(self, texts: list[str], known: _PerWord | None = None) -> list[tuple[float, list[dict]]]:
        """A score and the toxic spans of every text.

        The score is the mean probability of the text's two most suspect tokens, so that
        one odd word alone condemns no text.  A toxic word with a proven spelling does, and
        then its span's probability is the score if that is higher.  A span is a run of tokens at or above
        REJECT_FROM, with code-point offsets.
        """
        emission, owner, starts = _chains(texts, _PerWord(self.emission) if known is None else known)
        toxic, _ = _marginals(emission, starts, self.moves)
        out = []
        for text, chances in zip(texts, np.split(toxic, np.searchsorted(owner, np.arange(1, len(texts))))):
            top = np.partition(chances, -2)[-2:] if len(chances) > 1 else chances
            spans = _spans(text, chances) if top.max(initial=0.0) >= REJECT_FROM else []
            alone = [span["chance"] for span in spans if self._is_proven(text[span["start"]:span["end"]])]
            out.append((max(float(top.sum() / 2), *alone, 0.0), spans))
        return out

    def _is_proven(self, span: str) -> bool:
        return any(not self.proven.isdisjoint(spellings(word)) for word in TOKEN.findall(span.lower()))


def _spans(text: str, toxic: np.ndarray) -> list[dict]:
    """Runs of toxic tokens.  Offsets refer to ``text`` itself, whose letters may change length in lower case."""
    spans, open_span = [], False
    at = 0
    for match in TOKEN.finditer(text):
        if match[0][0] in ".!?\n":
            open_span = False
            continue
        pieces = len([t for t in TOKEN.findall(match[0].lower()) if t[0] not in ".!?\n"])
        chance = float(toxic[at:at + pieces].max(initial=0.0))
        at += pieces
        if chance < REJECT_FROM:
            open_span = False
        elif open_span:
            spans[-1].update(end=match.end(), chance=max(chance, spans[-1]["chance"]))
        else:
            spans.append({"start": match.start(), "end": match.end(), "chance": chance})
            open_span = True
    return spans


def label_tokens(texts: list[str], toxic: list[int]) -> tuple[set[str], frozenset[str]]:
    """Spellings that mark toxic documents: frequent there, and nearly absent from clean ones.

    The second set holds the proven ones: too frequent for chance among all spellings
    of a sample, and in no clean document.
    """
    seen = [Counter(), Counter()]
    for text, label in zip(texts, toxic):
        words = {t for t in TOKEN.findall(text.lower()) if t[0] not in ".!?\n"}
        seen[label].update({s for w in words for s in spellings(w)})
    share = max(sum(toxic), 1) / max(len(toxic), 1)
    surprise = -np.log(share)  # of one more toxic document with the spelling, if it meant nothing
    marks = {s for s, n in seen[1].items() if n * surprise > 12 and seen[0][s] <= 0.02 * n}
    return marks, frozenset(s for s in marks if seen[1][s] * surprise > 20 and not seen[0][s])


def _unlike(texts: list[str]) -> list[int]:
    """Numbers of the texts that are no near copy of an earlier one: copies would make any rare word look telling."""
    prints, kept = np.array([simhash(t) for t in texts], dtype=np.int64), []
    for i, own in enumerate(prints):
        if not kept or np.bitwise_count(prints[kept] ^ own).min() > COPY_BITS:
            kept.append(i)
    return kept


def fit(texts: list[str], toxic: list[int], rounds: int = 40) -> ToxicityModel:
    """A field fitted to whole documents and their labels; without toxic ones it finds nothing toxic."""
    kept = _unlike(texts)
    texts, toxic = [texts[i] for i in kept], [toxic[i] for i in kept]
    marks, proven = label_tokens(texts, toxic)
    if not marks:
        return ToxicityModel({}, -10.0, np.zeros((2, 2)))
    kinds: list[str] = []
    values, owner, starts = _chains(texts, _PerWord(lambda word: kinds.append(word) or len(kinds) - 1))
    kind_of = values.astype(np.int64)
    listed = [spellings(w) for w in kinds]
    counts = Counter(s for own in listed for s in own)
    number = {s: i for i, s in enumerate(s for s, n in counts.items() if n > 1 or s in marks)}
    pairs = np.array([(k, number[s]) for k, own in enumerate(listed) for s in own if s in number], dtype=np.int64)
    marked = np.array([any(s in marks for s in own) for own in listed])
    truth = marked[kind_of] & (np.array(toxic)[owner] == 1)
    inner = np.ones(len(kind_of), dtype=bool)
    inner[starts[:-1]] = False
    at = np.nonzero(inner)[0]
    seen = np.zeros((2, 2))
    np.add.at(seen, (truth[at - 1].astype(int), truth[at].astype(int)), 1)
    theta = np.zeros(len(number) + 5)
    theta[-5] = -4.0
    speed, size = np.zeros_like(theta), np.zeros_like(theta)
    for t in range(1, rounds + 1):
        moves = theta[-4:].reshape(2, 2)
        kind_score = theta[-5] + np.bincount(pairs[:, 0], theta[pairs[:, 1]], minlength=len(kinds))
        chance, expected = _marginals(kind_score[kind_of], starts, moves)
        missing = np.bincount(kind_of, truth - chance, minlength=len(kinds))
        slope = np.concatenate([np.bincount(pairs[:, 1], missing[pairs[:, 0]], minlength=len(number)),
                                [missing.sum()], (seen - expected).ravel()]) - 0.05 * theta
        speed, size = 0.9 * speed + 0.1 * slope, 0.99 * size + 0.01 * slope ** 2
        theta += 0.3 * (speed / (1 - 0.9 ** t)) / (np.sqrt(size / (1 - 0.99 ** t)) + 1e-8)
    return ToxicityModel({s: float(theta[i]) for s, i in number.items() if abs(theta[i]) > 0.1},
                         float(theta[-5]), theta[-4:].reshape(2, 2), proven)


def train(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model of labelled documents: ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic).

    The fit uses a bounded sample: by a hash of the id, about FIT_DOCS labelled documents
    of each class, without texts above FIT_CHARS characters.  Ids are drawn from the
    labels alone, so only the sampled texts leave their tasks, and of rows with one id only one.
    """
    known = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sizes = {row["toxic"]: row["count"] for row in known.groupBy("toxic").count().collect()}
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / float(1 << 20)
    drawn = [known.where((F.col("toxic") == label) & (place < FIT_DOCS / sizes[label])) for label in (0, 1) if label in sizes]
    if not drawn:
        return fit([], [])
    ids = drawn[0] if len(drawn) == 1 else drawn[0].unionAll(drawn[1])
    rows = docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id").where(F.length("text") <= FIT_CHARS)
    sample = rows.groupBy("doc_id", "toxic").agg(F.min("text").alias("text")).orderBy("doc_id").collect()
    return fit([row["text"] for row in sample], [row["toxic"] for row in sample])


def with_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", output: str = "toxicity") -> DataFrame:
    """``docs`` with ``output``: a struct of score (0 to 1) and spans (start, end, chance).

    Whole texts are read.  A null text, like one without words, scores 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(vars(model)[name] for name in model.__dataclass_fields__))

    @F.pandas_udf("score double, spans array<struct<start: int, end: int, chance: double>>")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = ToxicityModel(*shared.value)
        known = _PerWord(model.emission)
        for series in batches:
            out, chunk, chars = [], [], 0
            for text in series.fillna(""):
                chunk.append(text)
                chars += len(text)
                if chars > BATCH_CHARS:
                    out += model.score(chunk, known)
                    chunk, chars = [], 0
            out += model.score(chunk, known)
            if len(known) > KNOWN_WORDS:
                known.clear()
            yield pd.DataFrame(out, columns=["score", "spans"])

    return docs.withColumn(output, scored(F.col(text)))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` without the documents that score REJECT_FROM or more."""
    return with_toxicity(docs, model, output="_toxicity").where(F.col("_toxicity.score") < REJECT_FROM).drop("_toxicity")
