"""Leaving out rows that a join would drop anyway, before they are shuffled."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def mostly_among(rows: DataFrame, key: str, ids: DataFrame) -> DataFrame:
    """``rows`` without most of those whose ``key`` is not in the one column of ``ids``.

    A bitmap of hashed ids, 8 MB at most whatever their number, is broadcast.
    Rows that a join on ``key`` would drop anyway go before their texts are shuffled.
    """

    def slot(column: str):
        return F.pmod(F.xxhash64(column), F.lit(1 << 26))

    ids = ids.toDF("__id")
    marks = ids.groupBy(F.bitmap_bucket_number(slot("__id")).alias("__bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot("__id"))).alias("__bits")
    )
    place = F.bitmap_bit_position(slot(key)).cast("int")
    byte = F.conv(F.hex(F.substring("__bits", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = rows.withColumn("__bucket", F.bitmap_bucket_number(slot(key))).join(F.broadcast(marks), "__bucket")
    return marked.where(byte.bitwiseAND(F.pow(F.lit(2), place % 8).cast("int")) != 0).select(rows.columns)
