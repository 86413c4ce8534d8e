"""Materialisation of intermediate results in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint in the shared folder.

    Used for intermediate tables that several branches of a job read (so the input is scanned
    once) and that must survive lost executors without recomputing their whole lineage.
    """
    from glucoframe.sources.tables import shared_root

    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)
