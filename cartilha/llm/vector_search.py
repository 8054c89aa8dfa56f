"""Nearest vectors by inner product, found in hierarchical navigable small-world graphs.

Different vectors are sorted by length and cut into shards of bounded size.
Every shard gets a graph of its own, stored as one row of flat arrays.  A few
nodes, chosen at random, also belong to higher layers, each with links of its
own.  A search enters at the top, walks to the nearest nodes it can find there
and goes on from them one layer below, down to the layer with all nodes.  The
best of all shards are merged.

A node's links are chosen among its nearest nodes of every layer it could
see, near ones first, leaving out those that are closer to a chosen one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartilha.llm.tables import batches_of, rows, stored

NEAREST = 20
SHARD = 8192  # vectors
LINKS = 24  # chosen by a node; as many may point back
LAYER = 16  # one node in so many belongs to the next layer
CANDIDATES = 48  # for a node's links, in the lowest layer it belongs to
BEAM = 160  # nodes that a search keeps in view
STEP = 4  # nodes whose links a search follows at once
QUERIES = 256  # that walk a graph together
QUERY_BLOCK = 2048
INDEX = "shard long, dims int, ids binary, copies binary, vectors binary, layers array<int>, links binary"


def _similar(a: np.ndarray, b: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``b`` of the ``most`` nearest rows to each row of ``a``, with their similarity."""
    near = a @ b.T
    at = np.argpartition(-near, most - 1, axis=1)[:, :most] if most < len(b) else np.tile(np.arange(len(b)), (len(a), 1))
    return at, np.take_along_axis(near, at, 1)


def _chosen(points: np.ndarray, at: np.ndarray, near: np.ndarray) -> np.ndarray:
    """Up to LINKS of the candidates ``at`` of each node, -1 where there are fewer."""
    order = np.argsort(-near, axis=1, kind="stable")
    at, near = np.take_along_axis(at, order, 1), np.take_along_axis(near, order, 1)
    between = np.einsum("nid,njd->nij", points[at], points[at], optimize=True)
    usable = np.isfinite(near)
    taken = np.zeros(at.shape, bool)
    for i in range(at.shape[1]):
        covered = (taken[:, :i] & (between[:, i, :i] > near[:, i, None])).any(1)
        taken[:, i] = usable[:, i] & ~covered & (taken[:, :i].sum(1) < LINKS)
    # Nodes with few links so far take their nearest candidates as well.
    rank = np.argsort(~taken * 2 + ~usable, axis=1, kind="stable")[:, :LINKS]
    links = np.where(np.take_along_axis(usable, rank, 1), np.take_along_axis(at, rank, 1), -1)
    return np.pad(links, ((0, 0), (0, LINKS - links.shape[1])), constant_values=-1)


def _with_back_links(links: np.ndarray) -> np.ndarray:
    """Links of each node and up to LINKS of those that lead to it."""
    start, place = np.nonzero(links >= 0)
    end = links[start, place]
    order = np.lexsort((place, end))  # what a node names first is near it
    start, end = start[order], end[order]
    first = np.searchsorted(end, np.arange(len(links)))
    turn = np.arange(len(end)) - first[end]
    back = np.full((len(links), LINKS), -1, np.int32)
    back[end[turn < LINKS], turn[turn < LINKS]] = start[turn < LINKS]
    return np.concatenate([links.astype(np.int32), back], 1)


def build_graph(points: np.ndarray) -> tuple[list[int], np.ndarray]:
    """Sizes of the layers, from the one with all nodes up, and the links of all layers in a row.

    ``points`` are unit vectors in random order, so that each layer is the
    first nodes of the one below.
    """
    layers = [len(points)]
    while layers[-1] > 2 * LAYER:
        layers.append(layers[-1] // LAYER)
    found = []
    for i, size in enumerate(layers):
        links = np.full((size, LINKS), -1, np.int64)
        for first in range(0, size, 256):
            own = np.arange(first, min(first + 256, size))
            seen = []
            for above in layers[i:]:  # links to nodes of higher layers lead far away
                at, near = _similar(points[own], points[:above], min(above, CANDIDATES if above == size else LINKS // 2))
                near[at == own[:, None]] = -np.inf
                seen.append((at, near))
            at, near = (np.concatenate(x, 1) for x in zip(*seen))
            order = np.argsort(at, axis=1, kind="stable")
            ordered = np.take_along_axis(at, order, 1)
            again = np.zeros_like(at, bool)
            np.put_along_axis(again, order, np.diff(ordered, axis=1, prepend=-1) == 0, 1)
            near[again] = -np.inf
            links[own] = _chosen(points, at, near)
        found.append(_with_back_links(links))
    return layers, np.concatenate(found)


def _walk(points: np.ndarray, links: np.ndarray, queries: np.ndarray, enter: np.ndarray, beam: int) -> np.ndarray:
    """The nearest nodes that each query finds in one layer, best first; -1 where there are fewer."""
    each = np.arange(len(queries))[:, None]
    met = np.zeros((len(queries), len(links) + 1), bool)  # the last column stands for -1
    met[:, -1] = True
    met[each, enter] = True
    near = np.where(enter >= 0, np.einsum("qd,qkd->qk", queries, points[enter], optimize=True), -np.inf)
    view, done = enter, enter < 0
    while not done.all():
        open_near = np.where(done, -np.inf, near)
        step = np.argpartition(-open_near, STEP - 1, axis=1)[:, :STEP] if near.shape[1] > STEP else np.tile(np.arange(near.shape[1]), (len(queries), 1))
        follow = np.where(np.take_along_axis(done, step, 1), -1, np.take_along_axis(view, step, 1))
        np.put_along_axis(done, step, True, 1)
        found = np.where(follow[:, :, None] >= 0, links[follow], -1).reshape(len(queries), -1)
        found = np.sort(found, axis=1)
        found[:, 1:][found[:, 1:] == found[:, :-1]] = -1
        found[met[each, found]] = -1
        met[each, found] = True
        value = np.where(found >= 0, np.einsum("qd,qkd->qk", queries, points[found], optimize=True), -np.inf)
        view, near, done = np.concatenate([view, found], 1), np.concatenate([near, value], 1), np.concatenate([done, found < 0], 1)
        if near.shape[1] > beam:
            best = np.argpartition(-near, beam - 1, axis=1)[:, :beam]
            view, near, done = (np.take_along_axis(x, best, 1) for x in (view, near, done))
    return np.take_along_axis(view, np.argsort(-near, axis=1, kind="stable"), 1)


def search_graph(points: np.ndarray, layers: list[int], links: np.ndarray, queries: np.ndarray, beam: int = BEAM) -> np.ndarray:
    """Up to ``beam`` nodes near each query, best first; -1 where there are fewer."""
    starts = np.cumsum([0, *layers])
    enter = np.zeros((len(queries), 1), np.int64)
    for i in range(len(layers) - 1, -1, -1):
        enter = _walk(points, links[starts[i] : starts[i + 1]], queries, enter, beam if i == 0 else LINKS)
    return enter


def graph_points(vectors: np.ndarray) -> np.ndarray:
    """Vectors as unit vectors with one more component, so that the largest inner product is the nearest direction."""
    scaled = vectors / np.abs(vectors).max()
    squares = (scaled**2).sum(1)
    more = np.sqrt(np.maximum(squares.max() - squares, 0))
    return (np.column_stack([scaled, more]) / np.sqrt(squares.max())).astype(np.float32)


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (vec_ids, embedding), sorted by number of components, as rows of INDEX."""

    def shard(run: list[tuple]) -> tuple:
        order = np.random.default_rng(0).permutation(len(run))
        ids, vectors = [run[i][0] for i in order], np.array([run[i][1] for i in order], np.float64)
        layers, links = build_graph(graph_points(vectors))
        copies = np.array([len(x) for x in ids], np.int64)
        return run[0][0][0], vectors.shape[1], np.concatenate(ids).astype(np.int64).tobytes(), copies.tobytes(), vectors.tobytes(), layers, links.tobytes()

    def found() -> Iterator[tuple]:
        run: list[tuple] = []
        for row in rows(batches):
            if run and (len(row[1]) != len(run[0][1]) or len(run) == SHARD):
                yield shard(run)
                run = []
            run.append(row)
        if run:
            yield shard(run)

    kinds = [pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.binary(), pa.list_(pa.int32()), pa.binary()]
    yield from batches_of([f.split()[0] for f in INDEX.split(", ")], kinds, found(), size=1)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Queries (vec_id, embedding), sorted by number of components, in blocks of one length."""

    def found() -> Iterator[tuple]:
        run: list[tuple] = []
        for row in rows(batches):
            if run and (len(row[1]) != len(run[0][1]) or len(run) == QUERY_BLOCK):
                yield len(run[0][1]), np.array([i for i, _ in run], np.int64).tobytes(), np.array([v for _, v in run]).tobytes()
                run = []
            run.append(row)
        if run:
            yield len(run[0][1]), np.array([i for i, _ in run], np.int64).tobytes(), np.array([v for _, v in run]).tobytes()

    yield from batches_of(["dims", "query_ids", "queries"], [pa.int32(), pa.binary(), pa.binary()], found(), size=1)


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nearest vectors of one shard for each query of a block."""

    def found() -> Iterator[tuple]:
        for ids, copies, vectors, layers, links, query_ids, queries in rows(batches):
            copies, query_ids = np.frombuffer(copies, np.int64), np.frombuffer(query_ids, np.int64)
            vectors, queries = np.frombuffer(vectors).reshape(len(copies), -1), np.frombuffer(queries).reshape(len(query_ids), -1)
            first = np.cumsum(copies) - copies
            ids, points, links = np.frombuffer(ids, np.int64), graph_points(vectors), np.frombuffer(links, np.int32).reshape(sum(layers), -1)
            for start in range(0, len(queries), QUERIES):
                own, asked = queries[start : start + QUERIES], query_ids[start : start + QUERIES]
                scaled = own / np.abs(own).max(1, keepdims=True)
                near = search_graph(points, layers, links, np.column_stack([scaled, np.zeros(len(own))]).astype(np.float32))[:, : 2 * NEAREST]
                score = np.where(near >= 0, (own[:, None, :] * vectors[near]).sum(2), -np.inf)
                for query_id, nodes, values in zip(asked.tolist(), near, score):
                    held = [(-s, i) for n, s in zip(nodes.tolist(), values.tolist()) if n >= 0 for i in ids[first[n] : first[n] + copies[n]].tolist() if i != query_id]
                    yield from ((query_id, i, -s) for s, i in sorted(held)[:NEAREST])

    yield from batches_of(["query_id", "vec_id", "score"], [pa.int64(), pa.int64(), pa.float64()], found())


def build_index(vectors: DataFrame) -> DataFrame:
    """The graphs of all vectors (vec_id, embedding), one row of INDEX for each shard.

    Equal vectors are one node.  It keeps the smallest ids, one more than a
    search returns, since a search prefers them and leaves out its own.
    """
    turn = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    nodes = vectors.distinct().withColumn("turn", turn).where(F.col("turn") <= NEAREST + 1)
    nodes = stored(nodes.groupBy("embedding").agg(F.array_sort(F.collect_list("vec_id")).alias("ids")), "graph-nodes")
    length = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x)
    order = [F.size("embedding"), length, F.xxhash64("embedding")]
    shards = -(-nodes.count() // SHARD)
    placed = nodes.repartitionByRange(max(1, shards), *order).sortWithinPartitions(*order)
    return stored(placed.select("ids", "embedding").mapInArrow(_index, INDEX), "graphs")


def nearest_vectors(vectors: DataFrame, queries: DataFrame) -> DataFrame:
    """query_id, rank, vec_id and score of the NEAREST vectors with the largest inner product for each query.

    Both tables have vec_id and embedding.  A query never finds its own
    vec_id.  Equal scores are ordered by vec_id; fewer vectors than NEAREST are
    all returned.  Rows without vec_id, and embeddings that are null, zero or
    hold null or non-finite components, take no part; embeddings only meet
    those with as many components.  Repeated rows count once.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)

    def held(df: DataFrame) -> DataFrame:
        typed = df.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
        return typed.where(F.col("vec_id").isNotNull() & usable)

    index = build_index(held(vectors))
    asked = held(queries).distinct().sortWithinPartitions(F.size("embedding"))
    blocks = stored(asked.mapInArrow(_blocks, "dims int, query_ids binary, queries binary"), "query-blocks")
    shards = index.select("shard", "dims").withColumn("turn", F.row_number().over(Window.partitionBy("dims").orderBy("shard")))
    every = blocks.join(shards.groupBy("dims").agg(F.max("turn").alias("n")), "dims").withColumn("turn", F.explode(F.sequence(F.lit(1), "n")))
    asked = every.join(shards, ["dims", "turn"]).select("shard", "query_ids", "queries")
    met = index.join(asked, "shard").select("ids", "copies", "vectors", "layers", "links", "query_ids", "queries")
    found = met.mapInArrow(_search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= NEAREST).select("query_id", "rank", "vec_id", "score")
