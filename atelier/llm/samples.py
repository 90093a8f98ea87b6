"""Bounded samples of labelled rows for fitting small models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rows_of_sample(documents: DataFrame, labelled: DataFrame, max_rows: int) -> DataFrame:
    """``documents`` joined to at most ``max_rows`` rows of ``labelled`` (``doc_id`` and labels), those whose ids hash lowest.

    The sample's size is bounded, so it is broadcast and no text is shuffled.
    """
    sample = labelled.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    sample = sample.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    return documents.join(F.broadcast(sample), "doc_id")
