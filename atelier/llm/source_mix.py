"""Mixing sources to target weights by pivotal dependent rounding.

Every document of a source should be taken the same fractional number of times.
The whole part is certain; the fractions are rounded in pairs: words are moved
at random from one document to the other until one of the two is taken fully or
not at all. The other goes on to the next pair. A move changes no expectation
and keeps the words that the pair contributes, so a source ends within one
document of its target, and nearer once that one's words are made good.

Pairs are formed in blocks of documents; what each block leaves over is rounded
in the next level of a tree, until one document is left in each source.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from atelier.llm.textscan import Texts, groups, mix
from atelier.operators.ranking import materialize

WEIGHTS = (5.0, 2.0, 1.0)
#: No source, and no document, is taken more often than this.
MAX_REPEATS = 3
BLOCK = 4096
FAN_IN = 256


def word_counts(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and ``size`` (words of the whole text, 0 for null) of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in groups(batch):
                size = pa.array(Texts(part.column("text")).n_words.astype(np.int64))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("source"), size], ["doc_id", "source", "size"])

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), *[F.col(c).cast("string").alias(c) for c in ("source", "text")])
    return rows.mapInArrow(run, "doc_id long, source string, size long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MAX_REPEATS) -> DataFrame:
    """``source``, ``source_size``, ``documents`` and ``target`` words of each source.

    Sources by code point, null last, take the weights in turn and share the
    words of all sources by them. No target exceeds ``most`` times its source;
    the excess goes to the others by weight until none is above. The level at
    which that ends is found in one pass over the sources in the order in which
    they fill up.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    share = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    sources = sources.withColumn("weight", share).withColumn("cap", F.col("source_size") * F.lit(float(most)))
    everything = Window.partitionBy()
    earlier = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0))
    weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    sources = sources.withColumn("level", left / weight)
    reached = F.when(F.col("level") <= F.col("cap") / F.col("weight"), F.struct(F.col("cap") / F.col("weight"), "level"))
    sources = sources.withColumn("level", F.min(reached).over(everything)["level"])
    return sources.select("source", "source_size", "documents", F.least("cap", F.col("weight") * F.col("level")).alias("target"))


def round_in_pairs(share: np.ndarray, size: np.ndarray, chance: np.ndarray) -> np.ndarray:
    """Round fractional shares to 0 or 1 so that one at most stays between them.

    ``chance`` holds one number in [0, 1) for each row. The sum of share times
    size stays as it is.
    """
    share = share.copy()
    held = -1
    for i in range(len(share)):
        if not 0 < share[i] < 1:
            continue
        if held < 0:
            held = i
            continue
        a, b, s, t = share[held], share[i], size[held], size[i]
        # The most that the held one can gain from the other, and lose to it.
        gain, loss = min(1 - a, b * t / s), min(a, (1 - b) * t / s)
        if chance[i] * (gain + loss) < loss:
            share[held], share[i], settled = (1.0, b - gain * s / t, held) if gain == 1 - a else (a + gain, 0.0, i)
        else:
            share[held], share[i], settled = (0.0, b + loss * s / t, held) if loss == a else (a - loss, 1.0, i)
        held = i if settled == held else held
        if not 1e-9 < share[held] < 1 - 1e-9:
            share[held] = round(share[held])
            held = -1
    return share


def close_last(share: np.ndarray, rounded: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Round the one share still open, and make good the words it adds or lacks.

    While that brings the sum nearer, the document whose size fits best is
    taken instead of left, or left instead of taken.
    """
    rounded = np.round(rounded)
    missing = float(((share - rounded) * size).sum())
    free = (share > 0) & (share < 1)
    while free.any():
        change = np.where(free, size * (1 - 2 * rounded), np.inf)
        best = int(np.argmin(np.abs(missing - change)))
        if abs(missing - change[best]) >= abs(missing):
            break
        missing -= change[best]
        rounded[best], free[best] = 1 - rounded[best], False
    return rounded


def _round_block(seed: int, last: bool):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        # Documents of like size stand together, so that a pair is settled by one move.
        rows = rows.sort_values(["size", "doc_id"], ascending=[False, True])
        ids = rows["doc_id"].fillna(-1).to_numpy(np.int64).view(np.uint64)
        chance = (mix(ids + mix(np.array([seed], np.uint64))) >> np.uint64(11)) / 2.0**53
        share, size = rows["share"].to_numpy(float), rows["size"].to_numpy(float)
        rounded = round_in_pairs(share, size, chance)
        rows["share"] = close_last(share, rounded, size) if last else rounded
        return rows

    return run


def mix_sources(documents: DataFrame, weights: tuple[float, ...] = WEIGHTS, seed: int = 0) -> DataFrame:
    """How often the mix takes every document.

    ``documents`` has ``doc_id``, ``source`` and ``text``; other columns are
    ignored. Returns ``doc_id``, ``source``, ``size`` (words), ``source_size``,
    ``target`` (words of its source), ``copies`` and ``taken`` (copies times
    size), one row per row; equal rows are taken equally often. Reruns
    with one ``seed`` agree. Documents without words are taken as often as the
    whole part of their source's share says.
    """
    sizes = materialize(word_counts(documents))
    targets = source_targets(sizes)
    rows = sizes.groupBy("doc_id", "source", "size").agg(F.count("*").alias("rows"))
    rows = rows.withColumnRenamed("source", "of").join(targets, F.col("of").eqNullSafe(F.col("source"))).drop("of")
    times = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = materialize(
        rows.withColumn("times", times)
        .withColumn("whole", F.floor("times"))
        .withColumn("share", F.when(F.col("size") > 0, F.col("times") - F.col("whole")).otherwise(0.0))
        .withColumn("block", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.ceil(F.col("documents") / BLOCK)))
    )
    columns = "source string, block long, doc_id long, size long, rows long, share double"
    names = [c.split()[0] for c in columns.split(", ")]
    blocks = rows.agg(F.max("block")).first()[0]
    open_rows = rows.where("share > 0").withColumn("size", F.col("size") * F.col("rows")).select(names)
    done = None
    while blocks is not None:
        level = materialize(open_rows.groupBy("source", "block").applyInPandas(_round_block(seed, not blocks), columns))
        settled = level.where("share IN (0, 1)")
        done = settled if done is None else done.unionByName(settled)
        if not blocks:
            break
        open_rows = level.where("share NOT IN (0, 1)").withColumn("block", F.floor(F.col("block") / FAN_IN))
        blocks //= FAN_IN
    if done is None:
        extra = rows.select("doc_id", "source", "size", F.lit(0).alias("extra")).limit(0)
    else:
        extra = done.select("doc_id", "source", (F.col("size") / F.col("rows")).cast("long").alias("size"), F.col("share").cast("int").alias("extra"))
    r, e = rows.alias("r"), extra.alias("e")
    same = [F.col(f"r.{c}").eqNullSafe(F.col(f"e.{c}")) for c in ("doc_id", "source", "size")]
    copies = (F.col("whole") + F.coalesce("extra", F.lit(0))).cast("long")
    mixed = r.join(e, same[0] & same[1] & same[2], "left").withColumn("row", F.explode(F.sequence(F.lit(1), "rows")))
    return mixed.select(
        "r.doc_id", "r.source", "r.size", "source_size", "target", copies.alias("copies"), (copies * F.col("r.size")).alias("taken")
    )


def take_mix(documents: DataFrame, weights: tuple[float, ...] = WEIGHTS, seed: int = 0) -> DataFrame:
    """The rows of ``documents``, each as often as the mix takes it."""
    copies = mix_sources(documents, weights, seed).select("doc_id", F.col("source").alias("of"), "copies").where("copies > 0")
    copies = copies.groupBy("doc_id", "of").agg(F.max("copies").alias("__copies")).withColumnRenamed("doc_id", "id")
    same = documents["doc_id"].eqNullSafe(copies["id"]) & documents["source"].eqNullSafe(copies["of"])
    taken = documents.join(copies, same).withColumn("__copy", F.explode(F.sequence(F.lit(1), "__copies")))
    return taken.select(*[documents[c] for c in documents.columns])
