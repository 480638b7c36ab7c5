"""WARC archives without repeated payloads: revisit records stand for copies.

Archives are plain WARC 1.1 files.  A record's text ends with two line breaks, which is
how Spark's text writer separates lines here, so every file it writes is a valid
archive.  Readers go by each record's Content-Length, so a payload may hold anything.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.store import stored

BREAK = "\r\n"
RECORD_END = BREAK * 2
MIN_REVISIT_BYTES = 100
RECORDS_PER_FILE = 2000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def resolve_revisits(records: DataFrame) -> DataFrame:
    """``records`` (page_id, url, payload) with payload_bytes, payload_digest, record_type and refers_to.

    Among records of equal payloads of MIN_REVISIT_BYTES or more, the one of smallest
    page_id is the response and the others revisit it.  Only digests and ids are
    shuffled to find it.  A null payload is empty.  Repeated rows of a response stay
    responses; rows without an id revisit, unless no copy has one.
    """
    payload = F.encode(F.coalesce("payload", F.lit("")), "UTF-8")
    headed = records.withColumns({"payload_bytes": F.octet_length(payload).cast("long"), "payload_digest": F.sha2(payload, 256)})
    originals = headed.where(F.col("payload_bytes") >= MIN_REVISIT_BYTES).groupBy("payload_digest").agg(
        F.min("page_id").alias("original"), F.count("*").alias("copies")).where("copies > 1").drop("copies")
    joined = headed.join(stored(originals, "warc-originals"), "payload_digest", "left")
    revisit = F.col("original").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("original"))
    return joined.withColumns({"record_type": F.when(revisit, "revisit").otherwise("response"),
                               "refers_to": F.when(revisit, F.col("original"))}).drop("original")


def _record_id(page_id: str) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(page_id).cast("string"), F.lit("")), F.lit(">"))


def warc_record(captured: str) -> Column:
    """A record's text, without its end, from the columns of ``resolve_revisits``; headers are written afresh."""
    response = F.col("record_type") == "response"
    body = F.when(response, F.coalesce("payload", F.lit(""))).otherwise("")
    uri = F.regexp_replace(F.coalesce("url", F.lit("")), r"\s", "%20")
    lines = [F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), "record_type"),
             F.concat(F.lit("WARC-Record-ID: "), _record_id("page_id")), F.lit(f"WARC-Date: {captured}"),
             F.concat(F.lit("WARC-Target-URI: "), uri), F.concat(F.lit("WARC-Payload-Digest: sha256:"), "payload_digest"),
             F.when(~response, F.concat(F.lit("WARC-Refers-To: "), _record_id("refers_to"))),
             F.when(~response, F.lit(f"WARC-Profile: {REVISIT_PROFILE}")), F.lit("Content-Type: text/html"),
             F.concat(F.lit("Content-Length: "), F.octet_length(body).cast("string"))]
    return F.concat(F.concat_ws(BREAK, *lines), F.lit(RECORD_END), body)


def write_archives(records: DataFrame, path: str, captured: str = "2025-01-01T00:00:00Z") -> None:
    """Write ``records`` (page_id, url, payload) to ``path`` as deduplicated WARC files of bounded record counts."""
    resolve_revisits(records).select(warc_record(captured).alias("value")).write.option(
        "lineSep", RECORD_END).option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def parse_archive(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of each record of one archive."""
    at = 0
    while at < len(content):
        end = content.index(b"\r\n\r\n", at)
        lines = content[at:end].decode("utf-8").split(BREAK)[1:]
        headers = {name.lower(): value for name, _, value in (line.partition(": ") for line in lines)}
        start, size = end + 4, int(headers["content-length"])
        yield headers, content[start:start + size]
        at = start + size + len(RECORD_END)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of the archives in ``path``: page_id, record_type, payload_digest, refers_to, payload.

    A revisit record has no payload of its own; see ``with_originals``.
    """
    schema = "page_id long, record_type string, payload_digest string, refers_to long, payload binary"

    def parsed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def number(urn: str | None) -> int | None:
            digits = (urn or "").removeprefix("<urn:page:").removesuffix(">")
            return int(digits) if digits else None

        for batch in batches:
            for content in batch["content"]:
                rows = [(number(h["warc-record-id"]), h["warc-type"], h["warc-payload-digest"].removeprefix("sha256:"),
                         number(h.get("warc-refers-to")), body) for h, body in parse_archive(content)]
                out = pd.DataFrame(rows, columns=["page_id", "record_type", "payload_digest", "refers_to", "payload"])
                yield out.astype({"page_id": "Int64", "refers_to": "Int64"})

    files = spark.read.format("binaryFile").load(path)
    return files.select("content").mapInPandas(parsed, schema)


def with_originals(records: DataFrame) -> DataFrame:
    """``read_archives`` rows with payload_bytes; a revisit takes it from the response that it refers to."""
    records = records.withColumn("own_bytes", F.octet_length("payload").cast("long")).drop("payload")
    originals = records.where("record_type = 'response'").groupBy(
        F.col("page_id").alias("refers_to"), "payload_digest").agg(F.max("own_bytes").alias("their_bytes"))
    joined = records.join(originals, ["refers_to", "payload_digest"], "left")
    size = F.when(F.col("record_type") == "revisit", F.col("their_bytes")).otherwise(F.col("own_bytes"))
    return joined.select("page_id", size.alias("payload_bytes"), "payload_digest", "record_type", "refers_to")
