"""Embedding vectors that point the same way, by tiled comparison in PCA order.

Vectors are rotated so that the directions with most spread come first. A pair's dot
product is then summed over a few leading dimensions; what the rest can add is at most
the product of the two remaining norms, and a pair that cannot reach the threshold is
dropped there. Whole tiles are skipped when their first coordinates are too far apart.
What is left is measured in double precision on the vectors as given, so the rotation
decides only how much work is saved, never which pairs are found.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from askroute.llm.common import connected_components, read, stored

COSINE = 0.95
TILE = 4096
#: The rotation is fitted on about so many vectors.
ROTATION_SAMPLE = 20_000
#: Leading dimensions after which pairs are dropped.
STOPS = (8, 16, 32)
#: Single precision is off by less than this in a dot product of unit vectors.
_SLACK = 1e-4


def rotation(sample: np.ndarray) -> np.ndarray:
    """Orthonormal directions as columns, those with the largest second moments first."""
    values, directions = np.linalg.eigh(sample.T @ sample)
    return directions[:, np.argsort(-values)]


def similar_pairs(a: np.ndarray, b: np.ndarray, turned_a: np.ndarray, turned_b: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows of the unit vectors ``a`` and ``b`` with at least this cosine; ``turned`` are the same in PCA order, single precision."""
    rows, columns = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    stops = [s for s in STOPS if s < a.shape[1]] or [a.shape[1]]
    rest_a, rest_b = ([np.sqrt((t[:, s:] ** 2).sum(axis=1)) for s in stops] for t in (turned_a, turned_b))
    for start in range(0, len(a), 512):
        part = slice(start, start + 512)
        bound = turned_a[part, : stops[0]] @ turned_b[:, : stops[0]].T
        bound += np.outer(rest_a[0][part], rest_b[0])
        open_i, open_j = np.nonzero(bound >= cosine - _SLACK)
        for at in range(0, len(open_i), 100_000):
            i, j = open_i[at : at + 100_000] + start, open_j[at : at + 100_000]
            for k, stop in enumerate(stops[1:], 1):
                reached = np.einsum("nd,nd->n", turned_a[i, :stop], turned_b[j, :stop]) + rest_a[k][i] * rest_b[k][j]
                i, j = i[reached >= cosine - _SLACK], j[reached >= cosine - _SLACK]
            close = np.einsum("nd,nd->n", a[i], b[j]) >= cosine
            rows.append(i[close])
            columns.append(j[close])
    return np.concatenate(rows), np.concatenate(columns)


def _forest(a: np.ndarray, b: np.ndarray) -> Iterator[tuple[int, int]]:
    """A few of the links (a, b) that connect the same vertices: at most one less than there are vertices."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while parent.setdefault(x, x) != x:
            parent[x] = x = parent[parent[x]]
        return x

    for x, y in zip(a.tolist(), b.tolist()):
        p, q = root(x), root(y)
        if p != q:
            parent[max(p, q)] = min(p, q)
            yield x, y


def vector_links(vectors: DataFrame, cosine: float = COSINE, tile: int = TILE, component: type = np.float64) -> DataFrame:
    """Links between different vectors, from rows (id, copies, vector) of one dimension.

    ``component`` is the NumPy type that holds their components without loss.

    Returns rows (id, links, other): the number of vectors that one comparison of two
    tiles linked to ``id``, copies counted, or (``links`` 0) an ``other`` linked to it.
    The ``other`` rows connect all that is linked but do not list every link, so a
    dense group gives no quadratic output.
    """
    total = vectors.count()
    share = min(1.0, ROTATION_SAMPLE / max(total, 1))
    picked = vectors.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) <= int(share * (1 << 30))).select("vector").toPandas()
    if not len(picked):
        picked = vectors.select("vector").limit(1).toPandas()
    sample = np.array(picked["vector"].tolist(), dtype=np.float64)
    turn = rotation(sample / np.linalg.norm(sample, axis=1, keepdims=True))
    reach = math.sqrt(2 - 2 * cosine) + _SLACK

    @F.pandas_udf("double")
    def leading(v: pd.Series) -> pd.Series:
        x = np.array(v.tolist(), dtype=np.float64)
        return pd.Series(x @ turn[:, 0] / np.linalg.norm(x, axis=1))

    placed = stored(vectors.withColumn("lead", leading("vector")), "vector-places")
    tiles = math.ceil(total / tile)
    cuts = np.array(placed.approxQuantile("lead", [k / tiles for k in range(1, tiles)], 0.1 / tiles)) if tiles > 1 else np.zeros(0)
    cuts = np.unique(cuts)

    @F.pandas_udf("int")
    def tile_of(lead: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, lead.to_numpy(), side="right").astype(np.int32))

    def pack(rows: pa.Table) -> pa.Table:
        """One row per tile; ``first`` and ``last`` are the farthest tiles with vectors close enough in the first direction."""
        x = np.array(rows.column("vector").to_pylist(), dtype=component)
        lead = rows.column("lead").to_numpy()
        first, last = np.searchsorted(cuts, [lead.min() - reach, lead.max() + reach], side="right").tolist()
        return pa.table(
            {
                "tile": pa.array([rows.column("tile")[0].as_py()], pa.int32()),
                "first": pa.array([first], pa.int32()),
                "last": pa.array([last], pa.int32()),
                "ids": pa.array([rows.column("id").to_pylist()], pa.list_(pa.int64())),
                "copies": pa.array([rows.column("copies").to_pylist()], pa.list_(pa.int64())),
                "vectors": pa.array([x.tobytes()], pa.binary()),
            }
        )

    packed = placed.withColumn("tile", tile_of("lead")).groupBy("tile").applyInArrow(
        pack, "tile int, first int, last int, ids array<long>, copies array<long>, vectors binary"
    )
    packed = stored(packed, "vector-tiles")

    def opened(row: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        ids = row.column("ids")[0].values.to_numpy()
        x = np.frombuffer(row.column("vectors")[0].as_py(), dtype=component).reshape(len(ids), -1).astype(np.float64)
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        return ids, row.column("copies")[0].values.to_numpy(), x, (x @ turn).astype(np.float32)

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        ids, links, others = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], []
        if left.num_rows and right.num_rows:
            one, two = opened(left), opened(right)
            i, j = similar_pairs(one[2], two[2], one[3], two[3], cosine)
            if left.column("low")[0].as_py() == left.column("high")[0].as_py():
                i, j = i[i < j], j[i < j]
            ids = [one[0], two[0]]
            links = [np.bincount(i, two[1][j], len(one[0])).astype(np.int64), np.bincount(j, one[1][i], len(two[0])).astype(np.int64)]
            others = list(_forest(one[0][i], two[0][j]))
        ids, links = np.concatenate(ids), np.concatenate(links)
        counted = pa.table({"id": ids[links > 0], "links": links[links > 0], "other": pa.nulls(int((links > 0).sum()), pa.int64())})
        a, b = zip(*others) if others else ((), ())
        return pa.concat_tables([counted, pa.table({"id": pa.array(a, pa.int64()), "links": np.zeros(len(a), np.int64), "other": pa.array(b, pa.int64())})])

    # Each pair of tiles is one group of two rows, so memory stays that of two tiles.
    content = ("ids", "copies", "vectors")
    lower = packed.select(F.col("tile").alias("low"), F.explode(F.sequence("tile", F.greatest("tile", "last"))).alias("high"), *content)
    upper = packed.select(F.explode(F.sequence(F.least("first", "tile"), "tile")).alias("low"), F.col("tile").alias("high"), *content)
    return lower.groupBy("low", "high").cogroup(upper.groupBy("low", "high")).applyInArrow(compare, "id long, links long, other long")


def near_vector_groups(embeddings: DataFrame, cosine: float = COSINE, tile: int = TILE) -> DataFrame:
    """One row per vector: ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    ``n_links`` counts the other vectors with at least this cosine, ``component_id`` is
    the smallest ``vec_id`` reachable over such links, and the vector with that id is
    ``kept``. Needs ``vec_id`` and ``embedding``; other columns are ignored. Vectors
    that are null, empty or all zero or hold a null or a non-finite component link with
    nothing, nor do vectors of different dimensions or without an id; a null ``vec_id``
    has a null component and is kept. Rows that repeat id and vector count once as
    partners. No rows give no rows.
    """
    rows = embeddings.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("vec_id").isNotNull() & F.coalesce(finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    rows = stored(rows.withColumn("usable", usable), "vectors")
    # Equal vectors are compared once, whoever shares them.
    sets = rows.where("usable").groupBy("vector").agg(F.min("vec_id").alias("id"), F.count_distinct("vec_id").alias("copies"))
    sets = stored(sets, "vector-sets")

    given = embeddings.schema["embedding"].dataType.elementType.typeName()
    component = np.float32 if given == "float" else np.float64
    links = None
    for dimension in [r[0] for r in sets.select(F.size("vector")).distinct().collect()]:
        found = vector_links(sets.where(F.size("vector") == dimension).select("id", "copies", "vector"), cosine, tile, component)
        links = found if links is None else links.unionAll(found)
    if links is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    links = stored(links, "vector-links")

    counts = links.where("links > 0").groupBy("id").agg(F.sum("links").alias("links"))
    totals = sets.join(counts, "id", "left").select("vector", "id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    placed = rows.alias("r").join(totals.alias("t"), F.expr("r.usable and r.vector = t.vector"), "left").select(
        "r.vec_id", "t.id", F.coalesce("t.n_links", F.lit(0)).cast("long").alias("n_links")
    )
    placed = stored(placed, "vector-counts")
    edges = links.where("other is not null").select(F.col("id").alias("a"), F.col("other").alias("b"))
    edges = edges.unionAll(placed.where("id <> vec_id").select(F.col("vec_id").alias("a"), F.col("id").alias("b")))
    labels = connected_components(edges).withColumnRenamed("id", "vec_id")
    smallest = F.coalesce("component", "vec_id")
    return placed.join(labels, "vec_id", "left").select(
        "vec_id", "n_links", smallest.alias("component_id"), F.coalesce(smallest == F.col("vec_id"), F.lit(True)).alias("kept")
    )


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-equal vectors in the ``embeddings`` table."""
    return near_vector_groups(read(spark, folder, "embeddings"))
