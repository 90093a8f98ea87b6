"""Exact top-k search over integer vectors by term-at-a-time accumulation.

A vector is a sparse row of weighted terms, one for each non-zero component.
Candidates are held as postings: for each term, the rows that have it and their
weights. For a block of queries, each term's postings are scattered, times the
queries' weights, into dense arrays of scores. A partition selection keeps the
best of each block, and the blocks' lists are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from atelier.llm.whole_vectors import as_long, largest

#: Candidates and queries that one task scores against each other.
CANDIDATES, QUERIES = 8_192, 4_096
#: Scores held at once: queries by candidates.
_TILE = (64, 2_048)


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Rows of one width; shorter vectors have no terms at the end."""
    sizes = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), int(sizes.max(initial=0))), dtype=np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    return out


def accumulate(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Inner products of all queries and candidates, one term after the other."""
    terms = min(queries.shape[1], candidates.shape[1])
    bound = largest(queries) * largest(candidates) * max(terms, 1)
    kind = np.int32 if bound < 2**30 else np.int64 if bound < 2**62 else object
    scores = np.zeros((len(queries), len(candidates)), dtype=kind)
    weights, postings = queries.T.astype(kind), np.ascontiguousarray(candidates.T.astype(kind))
    added = np.empty_like(scores)
    for weight, posting in zip(weights[:terms], postings[:terms]):
        if 4 * np.count_nonzero(posting) > len(posting):
            # Most rows have the term: adding nothing to the rest is faster than skipping them.
            np.multiply(weight[:, None], posting, out=added)
            scores += added
        else:
            asked, rows = np.flatnonzero(weight), np.flatnonzero(posting)
            scores[np.ix_(asked, rows)] += np.multiply.outer(weight[asked], posting[rows])
    return scores


def _best(k: int):
    def run(key, left: pa.Table, right: pa.Table) -> pa.Table:
        del key
        empty = pa.table({c: pa.array([], pa.int64()) for c in ("query_id", "vec_id", "score")})
        if not left.num_rows or not right.num_rows:
            return empty
        right = right.sort_by("vec_id")
        ids, candidates = right["vec_id"].to_numpy(), _matrix(right["vector"].combine_chunks())
        asked, queries = left["query_id"].to_numpy(), _matrix(left["vector"].combine_chunks())
        # Scores are ordered together with places, so both have to fit one number.
        fits = largest(queries) * largest(candidates) * max(queries.shape[1], 1) * len(ids) < 2**62
        kind, none = (np.int64, np.iinfo(np.int64).min) if fits else (object, float("-inf"))
        parts = []
        for q in range(0, len(asked), _TILE[0]):
            found = np.zeros((len(asked[q : q + _TILE[0]]), 0), dtype=kind)
            for c in range(0, len(ids), _TILE[1]):
                scores = accumulate(queries[q : q + _TILE[0]], candidates[c : c + _TILE[1]]).astype(kind)
                # One number orders by score, then by smaller vec_id: rows are sorted by it.
                place = np.arange(c, c + scores.shape[1])
                order = scores * len(ids) + (len(ids) - 1 - place)
                order[asked[q : q + _TILE[0], None] == ids[None, c : c + _TILE[1]]] = none
                order = np.concatenate((found, order), axis=1)
                if order.shape[1] > k:
                    order = np.partition(order, order.shape[1] - k, axis=1)[:, -k:]
                found = order
            row, column = np.nonzero(found != none)
            order = found[row, column]
            place = (len(ids) - 1 - order % len(ids)).astype(np.int64)
            parts.append((asked[q + row], ids[place], order // len(ids)))
        columns = [as_long(np.concatenate(x)) for x in zip(*parts)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    return run


def search(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` rows with the highest inner product for each query, every row compared.

    ``vectors`` has ``vec_id`` and ``vector`` (whole numbers); ``is_query``
    marks the rows that are queries too. A query isn't its own candidate; ties
    go to the smaller vec_id. Returns ``query_id``, ``rank`` from 1, ``vec_id``
    and ``score``. Rows with a null vec_id or vector take no part. Rows that share a
    vec_id count once, with the smallest of their vectors. Scores that a long can't
    hold are given as its largest or smallest value.

    Queries and candidates are dealt out to a grid of blocks of bounded size,
    and each pair of blocks is one task's work.
    """
    vectors = vectors.where("vec_id IS NOT NULL AND vector IS NOT NULL").groupBy("vec_id").agg(F.min("vector").alias("vector"))
    n = vectors.agg(F.count("*"), F.count_if(is_query)).first()
    across, down = max(1, -(-n[0] // CANDIDATES)), max(1, -(-n[1] // QUERIES))

    def block(blocks: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(blocks))

    def every(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))

    queries = vectors.where(is_query).select(F.col("vec_id").alias("query_id"), "vector", block(down).alias("q"))
    queries = queries.withColumn("c", every(across))
    candidates = vectors.select("vec_id", "vector", block(across).alias("c")).withColumn("q", every(down))
    # The blocks are small for the work they mean, so each gets a task of its own whatever its size.
    tasks = 2 * across * down
    found = (
        queries.repartition(tasks, "q", "c")
        .groupBy("q", "c")
        .cogroup(candidates.repartition(tasks, "q", "c").groupBy("q", "c"))
        .applyInArrow(_best(k), "query_id long, vec_id long, score long")
    )
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
