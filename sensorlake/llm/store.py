"""Intermediate tables written once to shared storage, so that later steps reread them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sensorlake.session import run_dir


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written as Parquet under the cluster's shared folder and read back.

    This cuts the lineage: a lost executor costs a reread of files, not the work
    above them, and a table used several times is computed once.
    """
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
