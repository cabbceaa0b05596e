"""Approximate nearest neighbours by inner product, over small-world graphs of shards.

The vectors are dealt into shards of bounded size. Each shard gets its own
graph, stored as one row of flat arrays. Blocks of queries then meet every
shard, and the nearest of all shards are merged.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from betaframe.llm.small_worlds import GraphRules, Layer, build, search
from betaframe.llm.tables import read_table
from betaframe.plans.session import checkpoint_root


@dataclass(frozen=True)
class NeighbourRules:
    """``shard_rows`` and ``block_rows`` bound the vectors and queries that one task holds."""

    count: int = 20
    shard_rows: int = 8192
    block_rows: int = 8192
    graph: GraphRules = GraphRules()


SHARD_SCHEMA = (
    "size int, shard long, vectors binary, ids binary, bounds binary, nodes binary, layer_sizes binary, neighbours binary"
)


def usable_vectors(table: DataFrame) -> DataFrame:
    """(vec_id, embedding, size) of the rows that can take part, one per id.

    Left out are null ids, and vectors that are null, zero or hold a null or
    non-finite component. Of repeated ids the smallest vector stands.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = table.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>"))
    kept = kept.where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    return kept.groupBy("vec_id").agg(F.min("embedding").alias("embedding")).withColumn("size", F.size("embedding"))


def _matrix(column: pa.ChunkedArray, size: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _level(vectors: np.ndarray) -> np.ndarray:
    """Vectors with one more component that brings all to the same length.

    It leaves inner products with a query, which gets a zero there, unchanged.
    """
    squares = np.einsum("nd,nd->n", vectors, vectors)
    more = np.sqrt(np.maximum(squares.max() - squares, 0))
    scale = max(np.sqrt(squares.max()), 1e-300)
    return (np.column_stack([vectors, more]) / scale).astype(np.float32)


def shard_graphs(vectors: DataFrame, rules: NeighbourRules) -> DataFrame:
    """One row per shard: its distinct vectors, the ids of each, and the layers of its graph."""

    def graph(rows: pa.Table) -> pa.Table:
        size = rows.column("size")[0].as_py()
        own = _matrix(rows.column("embedding"), size)
        ids = rows.column("vec_id").to_numpy()
        # Equal vectors are one node, so that many copies do not close themselves off.
        distinct, node = np.unique(own, axis=0, return_inverse=True)
        order = np.lexsort((ids, node.ravel()))
        bounds = np.searchsorted(node.ravel()[order], np.arange(len(distinct) + 1))
        layers = build(_level(distinct), rules.graph)
        row = {
            "size": size,
            "shard": rows.column("shard")[0].as_py(),
            "vectors": distinct.tobytes(),
            "ids": ids[order].tobytes(),
            "bounds": bounds.astype(np.int64).tobytes(),
            "nodes": np.concatenate([layer.nodes for layer in layers]).astype(np.int32).tobytes(),
            "layer_sizes": np.array([layer.neighbours.shape for layer in layers], dtype=np.int64).tobytes(),
            "neighbours": np.concatenate([layer.neighbours.ravel() for layer in layers]).astype(np.int32).tobytes(),
        }
        kinds = [pa.int32(), pa.int64(), *[pa.binary()] * 6]
        return pa.table([pa.array([value], kind) for value, kind in zip(row.values(), kinds)], names=list(row))

    return vectors.groupBy("size", "shard").applyInArrow(graph, SHARD_SCHEMA)


def _read_layers(row: dict) -> list[Layer]:
    shapes = np.frombuffer(row["layer_sizes"], np.int64).reshape(-1, 2)
    nodes = np.split(np.frombuffer(row["nodes"], np.int32).astype(np.int64), np.cumsum(shapes[:, 0])[:-1])
    flat = np.split(np.frombuffer(row["neighbours"], np.int32).astype(np.int64), np.cumsum(shapes.prod(axis=1))[:-1])
    return [Layer(own, links.reshape(shape)) for own, links, shape in zip(nodes, flat, shapes)]


def nearest_neighbours(table: DataFrame, is_query: Column, rules: NeighbourRules | None = None) -> DataFrame:
    """(query_id, rank, vec_id, score): the nearest vectors found for each query row of ``table``.

    ``table`` has vec_id and embedding; ``is_query`` is a condition on vec_id.
    Nearness is the inner product of the original vectors in double precision;
    ties go to the smaller id. A query is no neighbour of itself. Only vectors
    of equal size are compared. See ``usable_vectors`` for rows left out.
    """
    rules = rules or NeighbourRules()
    checkpoint_root(table.sparkSession)
    vectors = usable_vectors(table)
    total, asked = table.agg(F.count("*"), F.count(F.when(is_query, 1))).first()
    shards, blocks = -(-total // rules.shard_rows) or 1, -(-asked // rules.block_rows) or 1
    dealt = vectors.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)))
    graphs = shard_graphs(dealt, rules).checkpoint()

    def answer(shard: pa.Table, queries: pa.Table) -> pa.Table:
        names = ["query_id", "vec_id", "score"]
        if not shard.num_rows or not queries.num_rows:
            return pa.table([pa.array([], kind) for kind in (pa.int64(), pa.int64(), pa.float64())], names=names)
        row = {name: shard.column(name)[0].as_py() for name in shard.column_names}
        own = np.frombuffer(row["vectors"], np.float64).reshape(-1, row["size"])
        ids, bounds = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["bounds"], np.int64)
        asked, keys = _matrix(queries.column("embedding"), row["size"]), queries.column("vec_id").to_numpy()
        level, layers, found = _level(own), _read_layers(row), []
        for at in range(0, len(asked), rules.graph.batch):
            part = asked[at : at + rules.graph.batch]
            length = np.sqrt(np.einsum("qd,qd->q", part, part))[:, None]
            flat = np.column_stack([part / length, np.zeros(len(part))]).astype(np.float32)
            nodes, _ = search(flat, level, layers, rules.graph, rules.count)
            score = np.where(nodes >= 0, np.einsum("qd,qnd->qn", part, own[nodes]), -np.inf)
            for key, near, value in zip(keys[at:], nodes, score):
                # One more than asked for, as the query itself may be among them.
                best = np.argsort(-value, kind="stable")[: rules.count + 1]
                last = value[best[-1]]
                best = np.flatnonzero((value >= last) & (value > -np.inf))
                copies = [ids[bounds[n] : min(bounds[n + 1], bounds[n] + rules.count + 1)] for n in near[best]]
                names_near = np.concatenate(copies)
                values = np.repeat(value[best], [len(own_ids) for own_ids in copies])
                other = names_near != key
                names_near, values = names_near[other], values[other]
                top = np.lexsort((names_near, -values))[: rules.count]
                found.append((np.full(len(top), key), names_near[top], values[top]))
        return pa.table([pa.array(np.concatenate(column)) for column in zip(*found)], names=names)

    every_block = graphs.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    queries = vectors.where(is_query).withColumn("block", F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks)).cast("int"))
    queries = queries.withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))))
    keys = ["size", "shard", "block"]
    met = every_block.groupBy(*keys).cogroup(queries.groupBy(*keys))
    found = met.applyInArrow(answer, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= rules.count)
    return ranked.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return nearest_neighbours(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)
