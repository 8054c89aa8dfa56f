"""Near-duplicate vectors by an epsilon grid order join.

Vectors are sorted by the cells of a grid over their leading principal axes
and cut into blocks.  Two blocks are compared only if their boxes on these
axes lie within the distance that the required cosine allows; a comparison
splits the blocks' sorted intervals again and again, skips halves that are
provably too far apart, and multiplies what is left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartilha.llm.links import components
from cartilha.llm.tables import batches_of, rows, shuffle_width, stored

COSINE = 0.93
AXES = 6
AXIS_ROWS = 20_000  # vectors that set the axes; they steer what is skipped, never what is found
BLOCK = 1024
LEAF = 128
BLOCKS = "block long, space string, low array<double>, high array<double>, ids binary, copies binary, vectors binary"


def principal_axes(vectors: list[list[float]]) -> np.ndarray:
    """The leading axes of unit vectors as columns; none without vectors."""
    if not vectors:
        return np.zeros((0, AXES))
    held = np.array(vectors, dtype=np.float64)
    held /= np.linalg.norm(held, axis=1, keepdims=True)
    return np.linalg.svd(held - held.mean(0), full_matrices=False)[2][:AXES].T


def _units(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(1, keepdims=True)  # the squares of tiny or huge components stay finite
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _projected(units: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Places on the axes; vectors of another length than the axes' share one place and are never skipped."""
    return units @ axes if units.shape[1] == len(axes) else np.zeros((len(units), 1))


def _apart(a: np.ndarray, b: np.ndarray, reach: float) -> bool:
    """Whether the boxes around two sets of places are farther apart than ``reach``."""
    gap = np.maximum(0, np.maximum(a.min(0) - b.max(0), b.min(0) - a.max(0)))
    return bool((gap**2).sum() > reach**2)


def close_pairs(a: np.ndarray, b: np.ndarray, axes: np.ndarray, cosine: float, same: bool) -> Iterator[tuple[slice, slice, np.ndarray]]:
    """Intervals of two sorted blocks with a matrix of which vectors are linked."""
    units, reach = (_units(a), _units(b)), np.sqrt(2 - 2 * cosine) + 1e-9
    places = [_projected(u, axes) for u in units]
    open_pairs = [(slice(0, len(a)), slice(0, len(b)))]
    while open_pairs:
        own, other = open_pairs.pop()
        if same and own.start >= other.stop or _apart(places[0][own], places[1][other], reach):
            continue
        sizes = own.stop - own.start, other.stop - other.start
        if max(sizes) > LEAF:
            split, kept = (own, other) if sizes[0] >= sizes[1] else (other, own)
            middle = (split.start + split.stop) // 2
            halves = slice(split.start, middle), slice(middle, split.stop)
            open_pairs += [(h, kept) if split is own else (kept, h) for h in halves]
            continue
        linked = units[0][own] @ units[1][other].T >= cosine
        if same:  # each pair once
            linked &= np.arange(own.start, own.stop)[:, None] < np.arange(other.start, other.stop)
        if linked.any():
            yield own, other, linked


def _spanning(linked: np.ndarray, ids: np.ndarray, others: np.ndarray) -> Iterator[tuple[int, int]]:
    """Links to the smallest id of each connected part, instead of all links."""
    most = np.iinfo(np.int64).max
    down, across = ids.copy(), np.where(linked.any(0), others, most)
    while True:
        to_right = np.minimum(across, np.where(linked, down[:, None], most).min(0))
        to_left = np.minimum(down, np.where(linked, to_right, most).min(1))
        if (to_right == across).all() and (to_left == down).all():
            break
        down, across = to_left, to_right
    yield from zip(ids[linked.any(1)].tolist(), down[linked.any(1)].tolist())
    yield from zip(others[linked.any(0)].tolist(), across[linked.any(0)].tolist())


def near_duplicate_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row of ``vectors`` (vec_id, embedding, label).

    Rows with equal labels are linked if the cosine of their embeddings, in
    double precision, is at least ``cosine``.  Null labels, and embeddings that
    are null, zero or hold null or non-finite components, have no links;
    neither do embeddings of different lengths.  Equal rows are compared once
    and counted as often as they occur.
    """
    spark = vectors.sparkSession
    held = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"), F.col("label").cast("string").alias("label"))
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    usable = held.where(F.col("label").isNotNull() & whole & F.col("vec_id").isNotNull())
    keyed = usable.withColumn("space", F.concat_ws(":", F.size("embedding"), "label")).withColumn("key", F.struct(F.xxhash64("space", "embedding"), F.hash("embedding", "space")))
    firsts = stored(keyed.groupBy("key", "space").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"), F.first("embedding").alias("embedding")), "vectors")
    sample = firsts.select("embedding").limit(AXIS_ROWS).collect()
    length = len(sample[0].embedding) if sample else 0
    axes = spark.sparkContext.broadcast(principal_axes([r.embedding for r in sample if len(r.embedding) == length]))
    reach = float(np.sqrt(2 - 2 * cosine)) + 1e-9

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> Iterator[tuple]:
            for first_id, copies, space, embedding in rows(batches):
                cell = np.floor(_projected(_units(np.array([embedding])), axes.value)[0] / reach)
                yield first_id, copies, space, cell.astype(int).tolist(), np.array(embedding).tobytes()

        kinds = [pa.int64(), pa.int64(), pa.string(), pa.list_(pa.int32()), pa.binary()]
        yield from batches_of(["first_id", "copies", "space", "cell", "embedding"], kinds, found(), weigh=lambda row: len(row[4]))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def block(run: list[tuple]) -> tuple:
            ids, copies, spaces, embeddings = zip(*run)
            data = b"".join(embeddings)
            places = _projected(_units(np.frombuffer(data).reshape(len(run), -1)), axes.value)
            return ids[0], spaces[0], places.min(0).tolist(), places.max(0).tolist(), np.array(ids).tobytes(), np.array(copies).tobytes(), data

        def found() -> Iterator[tuple]:
            run: list[tuple] = []
            for row in rows(batches):
                if run and (row[2] != run[0][2] or len(run) == BLOCK):
                    yield block(run)
                    run = []
                run.append(row)
            if run:
                yield block(run)

        kinds = [pa.int64(), pa.string(), pa.list_(pa.float64()), pa.list_(pa.float64()), *[pa.binary()] * 3]
        yield from batches_of(["block", "space", "low", "high", "ids", "copies", "vectors"], kinds, found(), weigh=lambda row: len(row[6]))

    gridded = firsts.select("first_id", "copies", "space", "embedding").mapInArrow(cells, "first_id long, copies long, space string, cell array<int>, embedding binary")
    ordered = gridded.repartitionByRange(shuffle_width(spark), "space", "cell").sortWithinPartitions("space", "cell", "first_id")
    cut = stored(ordered.select("first_id", "copies", "space", "embedding").mapInArrow(blocks, BLOCKS), "vector-blocks")

    boxes = cut.select("block", "space", "low", "high", F.floor(F.col("low")[0] / reach).alias("from"), F.floor(F.col("high")[0] / reach).alias("to"))
    left = boxes.select(F.col("block").alias("a"), "space", F.col("low").alias("low_a"), F.col("high").alias("high_a"), F.explode(F.sequence("from", "to")).alias("slab"))
    right = boxes.select(F.col("block").alias("b"), "space", "low", "high", F.explode(F.sequence(F.col("from") - 1, F.col("to") + 1)).alias("slab"))
    gap = F.zip_with(F.zip_with("low", "high_a", lambda x, y: x - y), F.zip_with("low_a", "high", lambda x, y: x - y), lambda x, y: F.greatest(x, y, F.lit(0.0)))
    near = F.aggregate(gap, F.lit(0.0), lambda total, x: total + x * x) <= reach**2
    pairs = left.join(right, ["space", "slab"]).where((F.col("a") <= F.col("b")) & near).select("a", "b").distinct()
    data = ["ids", "copies", "vectors"]
    sides = [cut.select(F.col("block").alias(side), *(F.col(c).alias(f"{c}_{side}") for c in data)) for side in "ab"]
    met = pairs.join(sides[0], "a").join(sides[1], "b").select("a", "b", *(f"{c}_a" for c in data), *(f"{c}_b" for c in data))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> Iterator[tuple]:
            for a, b, *parts in rows(batches):
                ids, copies, others, weights = (np.frombuffer(parts[i], np.int64) for i in (0, 1, 3, 4))
                sides = [np.frombuffer(parts[i]).reshape(n, -1) for i, n in ((2, len(ids)), (5, len(others)))]
                counts, back = np.zeros(len(ids), np.int64), np.zeros(len(others), np.int64)
                for own, other, linked in close_pairs(*sides, axes.value, cosine, a == b):
                    counts[own] += linked @ weights[other]
                    back[other] += copies[own] @ linked
                    yield from ((x, y, 0) for x, y in _spanning(linked, ids[own], others[other]) if x != y)
                for side, n in ((ids, counts), (others, back)):
                    yield from ((int(side[i]), None, int(n[i])) for i in np.flatnonzero(n))

        yield from batches_of(["a", "b", "n"], [pa.int64()] * 3, found())

    links = stored(met.mapInArrow(compare, "a long, b long, n long"), "vector-links")
    counts = links.where("b is null").groupBy(F.col("a").alias("first_id")).agg(F.sum("n").alias("n"))
    classes = components(links.where("b is not null")).withColumnRenamed("id", "first_id")
    groups = firsts.select("key", "first_id", "copies").join(counts, "first_id", "left").join(classes, "first_id", "left")
    own = groups.select("key", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component_id", "first_id").alias("component_id"))
    linked = keyed.select("vec_id", "key").join(own, "key").select("vec_id", "n_links", "component_id")
    alone = held.where(~F.coalesce(F.col("label").isNotNull() & whole & F.col("vec_id").isNotNull(), F.lit(False)))
    found = linked.unionByName(alone.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id")))
    return found.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
