"""Corpus jobs: each takes (spark, data_dir), reads its whole table and returns a table of results.

``data_dir`` holds documents, labels, benchmark, pages and conversations as Parquet.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm import (chat, collocations, credentials, decontamination, html_text, language, mixing, repetition, sharding,
                            simhash, toxicity, warc)
from sensorlake.session import read_table, run_dir

SHARDS = 8
MIX_SHARE = 1.5


def held_out() -> Column:
    """True for the third of documents, by a checksum of the id, that no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """The toxicity model fitted to labelled documents that are not held out."""
    return toxicity.train(docs, labels.where(~held_out()))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in eight shards of near-equal bytes, equal texts together, with gapless slots."""
    placed = sharding.shard_index(read_table(spark, data_dir, "documents"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, with the offsets of what is offensive in it."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = toxicity.with_toxicity(docs, toxicity_model(docs, read_table(spark, data_dir, "labels")))
    score = F.col("toxicity.score")
    return scored.select("doc_id", held_out().alias("held_out"), score.alias("score"),
                         (score >= toxicity.REJECT_FROM).cast("int").alias("predicted"), F.col("toxicity.spans").alias("spans"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold which benchmark items, where, and how similar they are."""
    found = decontamination.benchmark_matches(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.drop("text_hash")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to deduplicated WARC archives and report each record as read back from them."""
    path = run_dir(spark, "warc")
    warc.write_archives(read_table(spark, data_dir, "pages").withColumnRenamed("html", "payload"), path)
    return warc.with_originals(warc.read_archives(spark, path))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    texts = html_text.extract_pages(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document go into a mix of all sources by weight."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    mixed = mixing.with_copies(docs, mixing.mix_plan(docs, MIX_SHARE))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by a model of the documents that are not held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    found = language.with_language(docs.select("doc_id", "text"), language.train(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "language.lang_pred", "language.score")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash and the smallest doc_id it reaches over near-duplicate links."""
    groups = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format ``conversations`` (conv_id, turn, role, text) and digest what the formatted text says.

    All digests come from the output alone: the turns from its markup, and the text that
    the loss counts from its loss spans.
    """

    @F.pandas_udf("n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string")
    def digests(formatted: pd.Series, loss_spans: pd.Series) -> pd.DataFrame:
        rows = []
        for text, spans in zip(formatted, loss_spans):
            turns = chat.parse_turns(text)
            said = "".join(f"{role}\n{body}\n" for role, body in turns)
            loss = "".join(chat.unescape(text[s["start"]:s["end"]]) for s in spans)
            rows.append((len(turns), _sha256(said), len(loss), _sha256(loss)))
        return pd.DataFrame(rows, columns=["n_turns", "turns_sha256", "loss_chars", "loss_sha256"])

    made = chat.format_conversations(conversations.select("conv_id", "turn", "role", chat.text_parts("text").alias("parts")))
    made = made.withColumn("read", digests("formatted", "loss_spans"))
    return made.select("conv_id", "read.*", F.length("formatted").cast("long").alias("formatted_chars"))


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()


def phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest collocations of each language."""
    return collocations.collocations(read_table(spark, data_dir, "documents"))


def run_digests(docs: DataFrame) -> DataFrame:
    """For each row of ``docs`` (doc_id, text) its number of runs, the longest, and digests of all runs and of the collapsed text."""
    found = repetition.with_runs(docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("before"), r["start"].alias("start"), r["period"].alias("period"))))
    found = found.withColumn("top", longest)
    lines = F.array_join(F.transform("runs", lambda r: F.format_string("%d,%d,%d\n", r["start"], r["length"], r["period"])), "")
    return found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
                        F.expr("1000 * top.length DIV top.period").alias("exponent_milli"),
                        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def leaked_credentials(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many credentials of each certain kind every document holds, and where all of them stand."""
    found = credentials.find_credentials(read_table(spark, data_dir, "documents"))

    def of_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    counts = [F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in credentials.CERTAIN]
    return found.select("doc_id", *counts, F.sha2(credentials.span_text(of_kind(*credentials.CERTAIN)), 256).alias("base_sha256"),
                        credentials.span_text(F.col("spans")).alias("spans"))
