"""Bounded, repeatable samples of labelled documents for fitting a classifier."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """The document's fold: the CRC-32 of its id's decimal digits, modulo ``folds``."""
    return F.crc32(doc_id.cast("string")) % folds


def sample_by_class(labelled: DataFrame, label: str, per_class: int) -> DataFrame:
    """About ``per_class`` rows of each class at most, picked by the hash of ``doc_id``.

    Adds ``weight``, the number of rows that each picked row stands for. There is
    one class for each value of ``label``; rows without one are left out.
    """
    sizes = labelled.where(F.col(label).isNotNull()).groupBy(F.col(label).alias("class")).agg(F.count("*").alias("rows"))
    part = F.least(F.lit(1.0), F.lit(float(per_class)) / F.col("rows"))
    place = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000)) / 1_000_000
    picked = labelled.join(F.broadcast(sizes), F.col(label) == F.col("class")).where(place < part)
    return picked.withColumn("weight", 1 / part).drop("class", "rows")
