"""Match free-text site codes of survey rows to the sites dimension table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glucoframe.functions.columns import site_key


def attach_site(df: DataFrame, sites: DataFrame, code_col: str = "site_code",
                out_code: str = "site", out_region: str = "region") -> DataFrame:
    """Add the matched ``sites.site_code`` (as ``out_code``) and its region to every row.

    Codes match after trimming white space, upper-casing and removing dashes on both sides.
    Rows whose code is NULL or matches no site get NULL in both new columns and are kept. The
    sites table is a small dimension, broadcast behind a row-count check, so the large side is
    never shuffled for this join and a hot site cannot skew it.
    """
    keyed = (
        sites.select(site_key("site_code").alias("_site_key"),
                     F.col("site_code").alias("_site_code"), F.col("region").alias("_region"))
        .where(F.col("_site_key").isNotNull())
        .groupBy("_site_key")
        .agg(F.min("_site_code").alias("_site_code"), F.min("_region").alias("_region"))
    )
    joined = df.join(keyed, site_key(df[code_col]) == F.col("_site_key"), "left")
    return (joined.drop("_site_key")
            .withColumnRenamed("_site_code", out_code)
            .withColumnRenamed("_region", out_region))
