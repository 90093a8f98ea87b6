"""Exact duplicates: documents whose texts are the same but for the kind and number of separators.

Tasks count the fingerprints of their documents in quotient filters, which are
merged. Only texts whose fingerprint counts more than once are moved and compared
byte by byte; all others are known to be single.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atelier.llm.prefilter import mostly_among
from atelier.llm.quotient_filters import QuotientFilter, merge
from atelier.operators.ranking import materialize

#: Fingerprints that one merge holds.
SLICE = 1 << 20


def normalised(text: Column) -> Column:
    """A text with each run of separators as one space; a missing text is empty."""
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def repeated_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """``fingerprint`` and ``n`` of those longs in the column ``fingerprint`` that occur more than once.

    Each task makes one filter for each slice of the value range. Merges are dealt
    by slice; a fingerprint is in a task's filter once, however often it occurs.
    """
    slice_bits = max(0, (fingerprints.count() // SLICE).bit_length())
    bits = 64 - slice_bits

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = [np.zeros(0, dtype=np.uint64), *(b.column(0).to_numpy().view(np.uint64) for b in batches)]
        whole = QuotientFilter.build(np.concatenate(own), 64)
        ordered = whole.fingerprints()
        part = ordered >> np.uint64(bits) if slice_bits else np.zeros(len(ordered), dtype=np.uint64)
        for number in np.unique(part):
            a, b = np.searchsorted(part, number), np.searchsorted(part, number, side="right")
            rest = ordered[a:b] & np.uint64((1 << bits) - 1)
            one = QuotientFilter.build(rest, bits, whole.counts[a:b])
            columns = [[int(number)], [one.runs], [one.remainders.view(np.int64)], [one.counts]]
            kinds = [pa.int64(), *[pa.list_(pa.int64())] * 3]
            arrays = [pa.array(c, k) for c, k in zip(columns, kinds)]
            yield pa.RecordBatch.from_arrays(arrays, ["slice", "runs", "remainders", "counts"])

    def merged(key: tuple, table: pa.Table) -> pa.Table:
        lists = [[x.values.to_numpy() for x in table[c]] for c in ("runs", "remainders", "counts")]
        whole = merge([QuotientFilter(bits, runs, rest.view(np.uint64), counts) for runs, rest, counts in zip(*lists)])
        often = whole.counts > 1
        found = whole.fingerprints()[often] | np.uint64(key[0].as_py() << bits if slice_bits else 0)
        return pa.table({"fingerprint": found.view(np.int64), "n": whole.counts[often]})

    filters = fingerprints.mapInArrow(build, "slice long, runs array<long>, remainders array<long>, counts array<long>")
    return filters.groupBy("slice").applyInArrow(merged, "fingerprint long, n long")


def exact_duplicates(documents: DataFrame) -> DataFrame:
    """The group of equal texts of every document, and which of them stays.

    ``documents`` has ``doc_id`` (whole number) and ``text``; other columns are
    ignored. Texts are equal if they are the same once each run of separators
    (space and ``\\t\\n\\v\\f\\r``) is one space; a missing text counts as empty.

    Returns one row per row: ``doc_id``, ``keep_id`` (smallest ``doc_id`` of
    the group), ``group_size``, ``kept`` (it is that document) and
    ``text_sha256`` of the normalised text. Rows repeated with one id count as
    often as they come and are all kept or all dropped. A row without an id
    is kept only if no equal text has one.
    """
    text = normalised(F.col("text"))
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))
    documents = documents.withColumn("fingerprint", F.xxhash64("text"))
    digests = materialize(documents.select("doc_id", "fingerprint", F.sha2("text", 256).alias("text_sha256")))
    repeated = materialize(repeated_fingerprints(digests.select("fingerprint")))
    # Grouping by the text itself compares bytes. Tasks do so before texts are moved: each sends a text once.
    groups = (
        mostly_among(documents, "fingerprint", repeated.select("fingerprint"))
        .groupBy("text")
        .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .where("group_size > 1")
        .select(F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    found = digests.drop("fingerprint").join(materialize(groups), "text_sha256", "left")
    single = F.col("group_size").isNull()
    keep_id = F.when(single, F.col("doc_id")).otherwise(F.col("keep_id"))
    return found.select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        keep_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        "text_sha256",
    )
