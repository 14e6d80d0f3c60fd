"""Intermediate tables in the shared folder, which cut lineage and outlive executors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from jobscope.session import checkpoint_root


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared folder and read it back."""
    import uuid

    path = f"{checkpoint_root(df.sparkSession).rstrip('/')}/runs/{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
