"""Near-duplicate documents by an LSH forest over MinHash signatures.

Documents are compared as sets of word shingles. Documents with equal sets are
one class. Every class is placed in several sorted orders of its signature (the
trees of the forest); documents that share a long prefix of an order stand next
to each other. Candidates are close neighbours in an order, and each document with the
centre of its region, at as many depths as the region needs: a region is split
by the next hash until two documents are left. Tasks sort an order in parts; what
lies at the edges of the parts is put together, so that regions and neighbours are
those of the whole order. Every candidate pair is then compared on the full shingle
sets, and links that hold are joined to components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atelier.llm.components import component_ids
from atelier.llm.prefilter import mostly_among
from atelier.llm.textscan import Texts, groups, mix
from atelier.operators.ranking import materialize

HASHES = 64
TREES = 16
DEPTH = 12
# Hashes that two documents must share from the start of an order to be candidates in it.
MIN_PREFIX = 2
# How many places apart neighbours in an order may stand.
REACH = 3

# A pair's signatures agree in about as many places as its sets overlap, give or take 0.05. Pairs that
# fall this far short of the required overlap are dropped; those that reach it are compared first.
SHORTFALL = 0.25

# Of each hash, 16 bits order the trees and 4 bits tell how far two signatures agree. Unequal hashes
# share those 4 bits in one case of 16, which the agreement takes into account.
BY_CHANCE = 1 / 16
_EQUAL_HALVES = np.array([(x < 16) + (x % 16 == 0) for x in range(256)], dtype=np.uint8)

# About how many rows of the sorted orders one task holds, some 200 bytes each.
PART_ROWS = 1 << 19

_MULTIPLIERS = mix(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)
# An order's rows are sorted by tree, DEPTH hashes and the short signature, all in steps of 16 bits.
STEPS = 1 + DEPTH + HASHES // 4

# A run of rows at an edge of a part: alike in ``depth`` steps, of which ``step`` is the last, with
# its centre. An open run may go on in the next part. Depth 0 is for the outermost rows themselves, with
# their place in the part as ``step`` and its number of rows as ``size``.
_RUN = np.dtype(
    [("part", "i8"), ("depth", "i8"), ("open", "?"), ("region", "u8"), ("parent", "u8"), ("step", "i8")]
    + [("size", "i8"), ("copies", "i8"), ("id", "i8"), ("short", "u1", HASHES // 2)]
)

# Each order begins with four hashes of its own and goes on with those of the trees after it.
_ORDERS = np.array(
    [[(4 * t + (i if i < 4 else 4 * (i - 3) + i % 4)) % HASHES for i in range(DEPTH)] for t in range(TREES)]
)


def shingle_sets(texts: Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each document, sorted by document, and the document of each.

    A document with fewer than ``size`` words has its whole sequence as its one
    shingle; one without words has none.
    """
    start, doc = texts.windows(size)
    end = start + size
    short = np.flatnonzero((texts.n_words > 0) & (texts.n_words < size))
    start = np.concatenate((start, texts.doc_words[short]))
    end = np.concatenate((end, texts.doc_words[short + 1]))
    doc = np.concatenate((doc, short))
    hashes = texts.words_hash.spans(start, end)
    order = np.lexsort((hashes, doc))
    hashes, doc = hashes[order], doc[order]
    new = np.ones(len(doc), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (doc[1:] != doc[:-1])
    return hashes[new], doc[new]


def _signatures(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in groups(batch):
                texts = Texts(part.column("text"), lower=True)
                hashes, doc = shingle_sets(texts, size)
                n = np.bincount(doc, minlength=part.num_rows)
                full = np.flatnonzero(n)
                at = np.concatenate(([0], np.cumsum(n)[:-1]))[full]
                signature = np.zeros((part.num_rows, HASHES), dtype="<u2")
                prints = np.zeros((2, part.num_rows), dtype=np.uint64)
                if len(full):
                    for k in range(HASHES):
                        permuted = ((hashes * _MULTIPLIERS[k]) >> np.uint64(32)).astype(np.uint32)
                        signature[full, k] = np.minimum.reduceat(permuted, at) & np.uint32(0xFFFF)
                    prints[0, full] = np.add.reduceat(hashes, at)
                    prints[1, full] = np.add.reduceat(mix(hashes), at)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        pa.array(n.astype(np.int64)),
                        pa.array(prints[0].view(np.int64)),
                        pa.array(prints[1].view(np.int64)),
                        pa.array([row.tobytes() for row in signature], pa.binary()),
                    ],
                    ["doc_id", "n_shingles", "print_a", "print_b", "signature"],
                )

    return run


def _short(signature: np.ndarray) -> np.ndarray:
    """Four bits of each hash, two hashes to a byte."""
    low = (signature & 15).astype(np.uint8)
    return low[:, ::2] << 4 | low[:, 1::2]


def _orders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each class and tree: hashes in the tree's order, big-endian so that bytes sort, and a short signature."""
    for batch in batches:
        ids = batch.column("class_id").to_numpy(zero_copy_only=False)
        weight = batch.column("copies").to_numpy(zero_copy_only=False)
        signature = np.frombuffer(b"".join(batch.column("signature").to_pylist()), dtype="<u2").reshape(-1, HASHES)
        short = pa.array([row.tobytes() for row in _short(signature)], pa.binary())
        for tree, order in enumerate(_ORDERS):
            keys = np.ascontiguousarray(signature[:, order].astype(">u2"))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.full(len(ids), tree, dtype=np.int32)),
                    pa.array([k.tobytes() for k in keys], pa.binary()),
                    pa.array(ids),
                    pa.array(weight),
                    short,
                ],
                ["tree", "prefix", "class_id", "copies", "short"],
            )


def _deeper(region: np.ndarray, step: np.ndarray) -> np.ndarray:
    """Name of the part of a region that goes on with ``step``."""
    return mix(region + step.astype(np.uint64) + np.uint64(1))


def _first_largest(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Position of the largest value of each run, the first of equals."""
    n = len(values)
    return n - 1 - np.maximum.reduceat(values * n + np.arange(n)[::-1], starts) % n


def _neighbours(
    keys: np.ndarray, ids: np.ndarray, copies: np.ndarray, short: np.ndarray, part: int
) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
    """Candidate pairs of one sorted part, as row numbers, and the runs at its edges.

    Pairs are neighbours, and members of a region with its centre. The centre is
    the leaf reached by always following the most frequent next step: of all
    members it agrees most with the rest. Each region is split by its next hash
    and the parts are treated alike while they hold over two rows. Regions that
    touch an edge have no pairs yet, as their centre may lie in another part.
    """
    n = len(ids)
    differ = np.ones((n - 1, STEPS + 1), dtype=bool)
    differ[:, :-1] = keys[1:] != keys[:-1]
    same = differ.argmax(axis=1)
    pairs, edges, common = [], [], same
    for gap in range(1, REACH + 1):
        near = np.flatnonzero(common > MIN_PREFIX)
        pairs.append((near, near + gap))
        common = np.minimum(common[:-1], same[gap:])
    names = np.zeros((STEPS + 1, 2), dtype=np.uint64)
    for i in range(STEPS):
        names[i + 1] = _deeper(names[i], keys[[0, -1], i])

    def edge(depth: int, is_open: bool, region: int, parent: int, row: int, size: int, centre: int) -> None:
        step = keys[row, depth - 1]
        edges.append((part, depth, is_open, region, parent, step, size, copies[centre], ids[centre], short[centre]))

    outer = np.unique(np.concatenate((np.arange(min(n, REACH)), np.arange(max(0, n - REACH), n))))
    region = np.zeros(len(outer), dtype=np.uint64)
    for i in range(MIN_PREFIX + 1):
        region = _deeper(region, keys[outer, i])
    for row, name in zip(outer, region):
        edges.append((part, 0, True, name, 0, row, n, copies[row], ids[row], short[row]))
    best = np.arange(n)
    # Runs of rows with a common start, found at each depth from where the common length falls short.
    for depth in range(STEPS, MIN_PREFIX, -1):
        cut = np.flatnonzero(np.concatenate(([True], same < depth)))
        size = np.diff(np.append(cut, n))
        sides = [(0, 0), (1, len(cut) - 1)][: len(cut)]
        if depth == STEPS:
            # Rows alike in all steps: the one with the most copies stands for them.
            leaf = _first_largest(copies, cut)
        else:
            # Of the runs one step deeper, the largest hands up its centre.
            first = np.searchsorted(inner, cut)
            closed = inner_size.copy()
            closed[[0, -1]] = 0
            largest = _first_largest(closed, first)
            for side, run in sides:
                at = largest[run]
                if closed[at]:
                    edge(depth + 1, False, 0, names[depth, side], inner[at], closed[at], leaf[at])
            leaf = leaf[_first_largest(inner_size, first)]
        for side, run in sides:
            edge(depth, True, names[depth, side], names[depth - 1, side], cut[run], size[run], leaf[run])
        inner, inner_size = cut, size
        large = size > 2
        large[[0, -1]] = False
        if depth <= DEPTH + 1 and large.any():
            centre, member = np.repeat(leaf[large], size[large]), np.flatnonzero(np.repeat(large, size))
            new = (best[member] != centre) & (centre != member)
            best[member] = centre
            pairs.append((member[new], centre[new]))
    return pairs, np.array(edges, dtype=_RUN)


def _alike(x: np.ndarray, short_x: np.ndarray, y: np.ndarray, short_y: np.ndarray, least: float) -> list[np.ndarray]:
    """``a``, ``b`` and ``share`` of the pairs whose signatures agree in a share of ``least`` or more."""
    equal = _EQUAL_HALVES[short_x ^ short_y].sum(axis=1) / HASHES
    share = (equal - BY_CHANCE) / (1 - BY_CHANCE)
    alike = share >= least
    return [np.minimum(x, y)[alike], np.maximum(x, y)[alike], share[alike]]


def _candidates(least: float):
    """Candidate pairs inside each sorted part, and one row with the runs at its edges."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [b for b in batches if b.num_rows]
        if not rows:
            return
        table = pa.Table.from_batches(rows)
        n = table.num_rows
        short = np.frombuffer(b"".join(table["short"].to_pylist()), dtype=np.uint8).reshape(n, -1)
        keys = np.empty((n, STEPS), dtype=np.uint16)
        keys[:, 0] = table["tree"].to_numpy()
        keys[:, 1 : DEPTH + 1] = np.frombuffer(b"".join(table["prefix"].to_pylist()), dtype=">u2").reshape(n, -1)
        keys[:, DEPTH + 1 :] = short.view(">u2")
        ids, copies = table["class_id"].to_numpy(), table["copies"].to_numpy()
        pairs, edges = _neighbours(keys, ids, copies, short, TaskContext.get().partitionId())
        names = ["a", "b", "share", "edges"]
        for x, y in pairs:
            found = [pa.array(c) for c in _alike(ids[x], short[x], ids[y], short[y], least)]
            yield pa.RecordBatch.from_arrays([*found, pa.nulls(len(found[0]), pa.binary())], names)
        none = [pa.nulls(1, pa.int64()), pa.nulls(1, pa.int64()), pa.nulls(1, pa.float64())]
        yield pa.RecordBatch.from_arrays([*none, pa.array([edges.tobytes()], pa.binary())], names)

    return run


def _edge_regions(runs: np.ndarray) -> np.ndarray:
    """The regions of over two rows that touch an edge, with their centres, sorted by name.

    Sizes of open runs add up over the parts; then the largest run of each region
    hands up its centre, as inside a part.
    """
    found, handed = [], {}
    for depth in range(STEPS, MIN_PREFIX, -1):
        level = runs[runs["depth"] == depth]
        if depth == STEPS:
            level = level[np.lexsort((level["id"], -level["copies"]))]
        is_open = level["open"]
        names, first, which = np.unique(level["region"][is_open], return_index=True, return_inverse=True)
        whole = level[is_open][first]
        whole["size"] = 0
        np.add.at(whole["size"], which, level["size"][is_open])
        if depth < STEPS:
            centre = handed[np.searchsorted(handed["parent"], names)]
            whole["id"], whole["short"] = centre["id"], centre["short"]
        if depth <= DEPTH + 1:
            found.append(whole[whole["size"] > 2])
        level = np.concatenate((whole, level[~is_open]))
        level = level[np.lexsort((level["step"], -level["size"], level["parent"]))]
        handed = level[np.unique(level["parent"], return_index=True)[1]]
    regions = np.concatenate(found)
    return regions[np.argsort(regions["region"])]


def _across(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Neighbours that stand on different sides of an edge."""
    rows = runs[runs["depth"] == 0]
    rows = rows[np.lexsort((rows["step"], rows["part"]))]
    _, first, part = np.unique(rows["part"], return_index=True, return_inverse=True)
    sizes = rows["size"][first]
    place = (np.cumsum(sizes) - sizes)[part] + rows["step"]
    pairs = []
    for gap in range(1, REACH + 1):
        at = np.flatnonzero((place[gap:] - place[:-gap] == gap) & (part[gap:] != part[:-gap]))
        pairs.append(np.stack((at, at + gap)))
    x, y = rows[np.concatenate(pairs, axis=1)]
    near = x["region"] == y["region"]
    return x[near], y[near]


def _with_centres(regions: np.ndarray, least: float):
    """Candidate pairs of every class with the centres of those ``regions`` that it belongs to."""
    names, centres, centre_short = (np.ascontiguousarray(regions[c]) for c in ("region", "id", "short"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("class_id").to_numpy(zero_copy_only=False)
            signature = np.frombuffer(b"".join(batch.column("signature").to_pylist()), dtype="<u2").reshape(-1, HASHES)
            short = _short(signature)
            for tree, order in enumerate(_ORDERS):
                row, last = np.arange(len(ids)), np.full(len(ids), -1)
                region = _deeper(np.zeros(len(ids), dtype=np.uint64), np.full(len(ids), tree))
                for depth, column in enumerate(order, 1):
                    region = _deeper(region, signature[row, column])
                    if depth < MIN_PREFIX:
                        continue
                    # A region at an edge lies in a larger one at that edge, so rows outside are done.
                    at = np.minimum(np.searchsorted(names, region), len(names) - 1)
                    inside = names[at] == region
                    row, region, at, last = row[inside], region[inside], at[inside], last[inside]
                    if not len(row):
                        break
                    new = (last < 0) | (centres[at] != centres[last])
                    last = at
                    x, y = row[new], at[new]
                    found = _alike(ids[x], short[x], centres[y], centre_short[y], least)
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], ["a", "b", "share"])

    return run


def _candidate_pairs(classes: DataFrame, least: float) -> DataFrame:
    """Distinct candidate pairs ``a`` < ``b`` of all orders, the same however the orders are cut into parts.

    The driver gets a few kilobytes for each part.
    """
    schema = "a long, b long, share double"
    order = ["tree", "prefix", "short", "class_id"]
    classes = classes.select("class_id", "copies", "signature")
    # The session's number of partitions does until the orders outgrow it.
    parts = -(-classes.count() * TREES // PART_ROWS)
    more = [parts] if parts > int(classes.sparkSession.conf.get("spark.sql.shuffle.partitions")) else []
    inside = materialize(
        classes.mapInArrow(_orders, "tree int, prefix binary, class_id long, copies long, short binary")
        .repartitionByRange(*more, *order)
        .sortWithinPartitions(*order)
        .mapInArrow(_candidates(least), f"{schema}, edges binary")
    )
    edges = [np.frombuffer(r["edges"], dtype=_RUN) for r in inside.where("edges IS NOT NULL").select("edges").collect()]
    pairs = inside.where("edges IS NULL").drop("edges")
    if edges:
        runs = np.concatenate(edges)
        x, y = _across(runs)
        across = zip(*(c.tolist() for c in _alike(x["id"], x["short"], y["id"], y["short"], least)))
        pairs = pairs.unionByName(classes.sparkSession.createDataFrame(list(across), schema))
        regions = _edge_regions(runs)
        if len(regions):
            pairs = pairs.unionByName(classes.mapInArrow(_with_centres(regions, least), schema))
    return materialize(pairs.where("a <> b").distinct())


def _confirm(size: int, percent: int):
    def sets(column: pa.Array) -> list[np.ndarray]:
        texts = Texts(column, lower=True)
        hashes, doc = shingle_sets(texts, size)
        return np.split(hashes, np.searchsorted(doc, np.arange(1, len(column))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in groups(batch, "text_a"):
                keep = np.zeros(part.num_rows, dtype=bool)
                for i, (x, y) in enumerate(zip(sets(part.column("text_a")), sets(part.column("text_b")))):
                    both = len(np.intersect1d(x, y, assume_unique=True))
                    keep[i] = 100 * both >= percent * (len(x) + len(y) - both)
                yield part.select(["a", "b"]).filter(pa.array(keep))

    return run


def near_duplicates(documents: DataFrame, shingle_size: int = 5, percent: int = 75) -> DataFrame:
    """Component of near duplicates of every document.

    ``documents`` has ``doc_id`` (whole number) and ``text``; other columns are
    ignored. Words are compared with A-Z in lower case. Two documents are linked
    if ``100 * common shingles >= percent * shingles of either``.

    Returns one row per document: ``doc_id``, ``n_shingles``, ``component_id``
    (the smallest ``doc_id`` reachable over links) and ``kept`` (it is that
    document). Empty and null texts link with nothing. Repeated rows are
    returned as often as they come; ids should be unique, and where one id has
    several texts, links are confirmed on the first by value. A null ``doc_id``
    has a null component and is kept.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = materialize(
        documents.mapInArrow(
            _signatures(shingle_size), "doc_id long, n_shingles long, print_a long, print_b long, signature binary"
        )
    )
    sets = ["n_shingles", "print_a", "print_b"]
    classes = materialize(
        signed.where("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy(*sets)
        .agg(F.min("doc_id").alias("class_id"), F.count("*").alias("copies"), F.first("signature").alias("signature"))
    )
    pairs = _candidate_pairs(classes, percent / 100 - SHORTFALL)
    suspects = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    # An inner join stays behind the bitmap; Spark would move a semi join in front of it and shuffle every text.
    texts = materialize(
        mostly_among(documents, "doc_id", suspects)
        .join(suspects, "doc_id")
        .groupBy("doc_id")
        .agg(F.min("text").alias("text"))
    )

    def confirmed(candidates: DataFrame) -> DataFrame:
        found = candidates.select("a", "b")
        for side in ("a", "b"):
            own = texts.toDF(side, f"text_{side}")
            found = found.join(mostly_among(own, side, candidates.select(side)), side)
        return found.mapInArrow(_confirm(shingle_size, percent), "a long, b long")

    # The most alike are compared first; the rest only where they could still join two components.
    alike = F.col("share") >= percent / 100
    links = materialize(confirmed(pairs.where(alike)))
    joined = component_ids(links)
    rest = pairs.where(~alike)
    for side in ("a", "b"):
        names = joined.toDF(side, f"of_{side}")
        rest = rest.join(names, side, "left").withColumn(f"of_{side}", F.coalesce(f"of_{side}", side))
    more = materialize(confirmed(materialize(rest.where("of_a <> of_b").select("a", "b"))))
    joined = component_ids(links.unionByName(more))

    members = classes.join(joined.toDF("class_id", "component_id"), "class_id", "left").select(
        *sets, F.coalesce("component_id", "class_id").alias("component_id")
    )
    return (
        signed.drop("signature")
        .join(members, sets, "left")
        .select(
            "doc_id",
            "n_shingles",
            F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def drop_near_duplicates(documents: DataFrame, shingle_size: int = 5, percent: int = 75) -> DataFrame:
    """One row of each component, the one with the smallest ``doc_id``; all its columns stay.

    Repeated rows leave one; rows without a ``doc_id`` all stay.
    """
    kept = near_duplicates(documents, shingle_size, percent).where("kept AND doc_id IS NOT NULL").select("doc_id")
    single = documents.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(documents.columns)
    return single.unionByName(documents.where("doc_id IS NULL"))
