"""Credentials in texts: certain ones by their own form, weaker parts only where they complete each other.

Some credentials can be told from their form alone.  A user name, a random-looking string
or an address cannot, but a login is complete when such parts stand close together.  So
every text is searched once for all parts, and an interval join then reports the weak ones
that have their counterparts nearby.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.store import stored

#: How far apart, in characters, the starts of parts of one credential may be.
REACH = 256
#: Kinds that stand alone, then kinds that need others; spans with one start are listed in this order.
CERTAIN = ("assign", "access", "hex")
WEAK = ("identifier", "key", "endpoint")
KINDS = (*CERTAIN, *WEAK)
#: The parts that a kind can play in a login.
IDENTIFIERS, SECRETS = ("access", "identifier"), ("assign", "key")
SPANS = "array<struct<start:long,rank:int,kind:string,end:long>>"

VALUE = r"""["']?\x20*[:=]\x20*["']?"""
ASSIGN = re.compile(rf"(?:password|passwd|secret|token|api_?key){VALUE}([A-Za-z0-9+/_.=-]+)", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
IDENTIFIER = re.compile(rf"\b(?:user(?:_?name)?|login|account|client_?id|access_?key_?id){VALUE}[A-Za-z0-9._@+-]{{3,}}",
                        re.I | re.A)
KEY = re.compile(r"(?<![A-Za-z0-9+/=_-])[A-Za-z0-9+/]{20,}+={0,2}+(?![A-Za-z0-9+/=_-])")
ENDPOINT = re.compile(rf"""\b(?:https?|jdbc:\w+|postgres|mysql|mongodb|redis|amqp|s3)://[^\s"'<>]+"""
                      rf"|\b(?:host(?:name)?|server|endpoint){VALUE}[A-Za-z0-9.:-]{{3,}}", re.I | re.A)


def _mixed(word: str) -> bool:
    """Whether capitals, small letters and digits all occur, as in random strings and hardly ever in words."""
    return bool(re.search("[a-z]", word) and re.search("[A-Z]", word) and re.search("[0-9]", word))


def parts(text: str) -> list[tuple[int, int, str, int]]:
    """(start, rank of the kind, kind, end) of all parts of credentials in ``text``, in code points.

    The spans of one kind do not overlap.  An assigned value counts from six characters.
    """
    found = [("assign", m) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    found += [("access", m) for m in ACCESS.finditer(text)]
    found += [("hex", m) for m in HEX.finditer(text)]
    found += [("identifier", m) for m in IDENTIFIER.finditer(text)]
    found += [("key", m) for m in KEY.finditer(text) if _mixed(m[0])]
    found += [("endpoint", m) for m in ENDPOINT.finditer(text)]
    return sorted((m.start(), KINDS.index(kind), kind, m.end()) for kind, m in found)


def completed(found: DataFrame, reach: int = REACH) -> DataFrame:
    """(row, completed): the weak spans of each row of ``found`` (row, parts) that have their counterparts in reach.

    An identifier needs a secret, a key needs an identifier, and an endpoint needs both.
    Parts are joined by stretches of ``reach`` characters.  As parts of a kind do not
    overlap, a stretch holds a bounded number of them, however long the text.
    """
    spans = found.where(F.exists("parts", lambda p: p["kind"].isin(*WEAK))).select("row", F.explode("parts").alias("span"))
    stretch = F.floor(F.col("span.start") / reach)
    weak = spans.where(F.col("span.kind").isin(*WEAK)).select("row", "span", stretch.alias("stretch"))
    near = spans.select("row", F.explode(F.sequence(stretch - 1, stretch + 1)).alias("stretch"), F.col("span").alias("other"))
    pairs = weak.join(near, ["row", "stretch"]).where(F.abs(F.col("span.start") - F.col("other.start")) <= reach)
    pairs = pairs.groupBy("row", "span").agg(F.bool_or(F.col("other.kind").isin(*IDENTIFIERS)).alias("identified"),
                                             F.bool_or(F.col("other.kind").isin(*SECRETS)).alias("secret"))
    kind = F.col("span.kind")
    whole = pairs.where((F.col("secret") | (kind == "key")) & (F.col("identified") | (kind == "identifier")))
    return whole.groupBy("row").agg(F.collect_list("span").alias("completed"))


def find_credentials(docs: DataFrame, reach: int = REACH) -> DataFrame:
    """(doc_id, spans) for every row of ``docs`` (doc_id, text): kind, start and end of its credentials, in order.

    Positions are code points, ends exclusive.  Null and empty texts have no spans, repeated
    rows are judged one by one, whatever their ids, and other columns are left out.
    """

    @F.pandas_udf(SPANS)
    def search(texts: pd.Series) -> pd.Series:
        return pd.Series([parts(text) if text else [] for text in texts], dtype=object)

    found = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", search("text").alias("parts"))
    found = stored(found, "credential-parts")
    joined = found.join(completed(found, reach), "row", "left")
    certain = F.filter("parts", lambda p: p["kind"].isin(*CERTAIN))
    more = F.coalesce("completed", F.array().cast(SPANS))
    return joined.select("doc_id", F.array_sort(F.concat(certain, more)).alias("spans"))


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
