"""Approximate nearest neighbours over shifted space-filling curves.

Every vector is projected and shifted in several random ways, and each result
is put in order along a Hilbert curve by a range-partitioned sort. A query is
compared with the stretch of each curve around its own place; what the curves
find is merged and ranked by the exact inner product of the original vectors.

How far a stretch must reach is measured: for a bounded sample of queries the
true neighbours are worked out, and with them how far away they lie on the
nearest curve. Vectors in clusters need short stretches whatever the table's
size. Where vectors have no such structure and the stretches together would be
longer than a curve, a single curve is searched from end to end instead.

Equal vectors are searched once and share their result. Stretches are met in
blocks of bounded size, so neither a block nor a task grows with the table.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from steerage.llm.tables import corpus_table, written

NEIGHBOURS = 20
QUERY_STEP = 20
CURVES = 16
#: Dimensions and bits per dimension of the curves; their product is a key's length.
CURVE_DIMENSIONS, CURVE_BITS = 12, 5
#: Queries whose true neighbours are worked out, and the share of these that must be within reach.
SAMPLE, FOUND_SHARE = 256, 0.97
#: Vectors in a block, at least and at most.
BLOCKS = 256, 16_384


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place of each cell (points x dimensions, ``bits`` bits each) along the
    Hilbert curve, after Skilling's bitwise transform."""
    axes = cells.T.astype(np.uint64)
    for level in range(bits - 1, 0, -1):
        bit, below = np.uint64(1 << level), np.uint64((1 << level) - 1)
        for axis in range(len(axes)):
            high = (axes[axis] & bit) != 0
            swap = np.where(high, 0, (axes[0] ^ axes[axis]) & below).astype(np.uint64)
            axes[0] ^= np.where(high, below, swap).astype(np.uint64)
            axes[axis] ^= swap
    axes = np.bitwise_xor.accumulate(axes, axis=0)
    turn = np.zeros_like(axes[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where((axes[-1] >> np.uint64(level)) & np.uint64(1), np.uint64((1 << level) - 1), np.uint64(0))
    axes ^= turn
    keys = np.zeros_like(axes[0])
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << np.uint64(1) | axis >> np.uint64(level) & np.uint64(1)
    return keys


def _curve_keys(vectors: np.ndarray, rest: np.ndarray, longest: float, curve: int) -> np.ndarray:
    """Keys on one curve. ``rest`` is a further component that gives all
    vectors the same length, so that a larger inner product means nearer."""
    draw = np.random.default_rng([curve, vectors.shape[1]])
    projected = vectors @ draw.standard_normal((vectors.shape[1], CURVE_DIMENSIONS)) + rest[:, None] * draw.standard_normal(CURVE_DIMENSIONS)
    steps = 1 << CURVE_BITS
    cells = (projected / longest + 3 + draw.uniform(0, 0.5, CURVE_DIMENSIONS)) / 6.5 * steps
    return hilbert_keys(np.clip(cells, 0, steps - 1).astype(np.uint64), CURVE_BITS).astype(np.int64)


def _usable(vectors: DataFrame) -> DataFrame:
    """Vectors as arrays of doubles, without those that take no part."""
    cleaned = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
    finite = "vec_id IS NOT NULL AND size(vector) > 0 AND forall(vector, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity'))"
    return cleaned.where(finite).where("exists(vector, x -> x <> 0)")


def nearest(vectors: DataFrame, step: int = QUERY_STEP, count: int = NEIGHBOURS) -> DataFrame:
    """The ``count`` nearest found for every row whose vec_id is divisible by
    ``step``: query_id, rank (from 1), vec_id and score (the inner product).

    Ties go to the smaller vec_id; a query is no neighbour of itself. Vectors
    that are null, empty or zero, or hold a null or non-finite component, take
    no part, nor do those of another length than the most common one. Repeated
    vec_ids count once. Other columns play no part."""
    usable = _usable(vectors).dropDuplicates(["vec_id"])
    common = usable.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").head()
    if common is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    usable = written(usable.where(F.size("vector") == common["size"]), "vectors")
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    asks = (F.col("vec_id") % step == 0).cast("int")
    distinct = written(usable.groupBy("vector").agg(F.min("vec_id").alias("first"), F.max(asks).alias("asks"), F.max(length).alias("length")), "distinct-vectors")
    size, longest = distinct.agg(F.count("*"), F.max("length")).head()

    places = _on_curves(distinct, longest)
    reach = _reach(distinct, places, count)
    if 2 * reach * CURVES >= size:
        places, reach = places.where("curve = 0"), 2 * size
    found = _compare(places.join(distinct.select("first", "vector"), "first"), places.agg(F.max("place")).head()[0], reach, count + 1)
    best = Window.partitionBy("query").orderBy(F.desc("score"), "found")
    pairs = found.groupBy("query", "found").agg(F.max("score").alias("score")).withColumn("place", F.row_number().over(best)).where(F.col("place") <= count + 1)

    # Of equal vectors, the smallest ids are enough to fill any result.
    members = usable.join(distinct.select("vector", "first"), "vector").select("first", "vec_id")
    by_id = Window.partitionBy("first").orderBy("vec_id")
    shown = members.withColumn("place", F.row_number().over(by_id)).where(F.col("place") <= count + 1).select(F.col("first").alias("found"), "vec_id")
    last = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    ranked = pairs.drop("place").join(shown, "found").withColumn("place", F.row_number().over(last)).where(F.col("place") <= count + 1)
    queries = members.where(F.col("vec_id") % step == 0).select(F.col("first").alias("query"), F.col("vec_id").alias("query_id"))
    final = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    results = queries.join(ranked.drop("place"), "query").where("query_id <> vec_id").withColumn("rank", F.row_number().over(final))
    return results.where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def _on_curves(distinct: DataFrame, longest: float) -> DataFrame:
    """Every vector's place on every curve, queries as points of their own."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = np.stack(batch.column("vector").to_numpy(zero_copy_only=False)) if batch.num_rows else np.zeros((0, 1))
            lengths = batch.column("length").to_numpy(zero_copy_only=False)
            asking = np.flatnonzero(batch.column("asks").to_numpy(zero_copy_only=False))
            rest = np.sqrt(np.maximum(longest**2 - lengths**2, 0))
            for curve in range(CURVES if batch.num_rows else 0):
                scaled = vectors[asking] * (longest / lengths[asking])[:, None]
                for kind, rows, values in ((0, np.arange(len(vectors)), _curve_keys(vectors, rest, longest, curve)), (1, asking, _curve_keys(scaled, np.zeros(len(asking)), longest, curve))):
                    columns = [pa.array(np.full(len(rows), curve, np.int32)), pa.array(values), pa.array(np.full(len(rows), kind, np.int32)), batch.column("first").take(pa.array(rows))]
                    yield pa.RecordBatch.from_arrays(columns, names=["curve", "key", "kind", "first"])

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, at = TaskContext.get().partitionId(), 0
        for batch in batches:
            own = [pa.array(np.full(batch.num_rows, part, np.int32)), pa.array(np.arange(at, at + batch.num_rows))]
            at += batch.num_rows
            yield pa.RecordBatch.from_arrays([*own, *batch.drop_columns(["key"]).columns], names=["part", "inner", "curve", "kind", "first"])

    keyed = distinct.mapInArrow(keys, "curve int, key long, kind int, first long")
    in_order = keyed.repartitionByRange("curve", "key", "first").sortWithinPartitions("curve", "key", "first", "kind")
    numbered = written(in_order.mapInArrow(number, "part int, inner long, curve int, kind int, first long"), "curves")
    # One small row per partition, so a single ordered window over them is enough.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = numbered.groupBy("part").agg(F.count("*").alias("rows")).select("part", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("base"))
    return numbered.join(bases, "part").select("curve", "kind", "first", (F.col("base") + F.col("inner")).alias("place"))


def _reach(distinct: DataFrame, places: DataFrame, count: int) -> int:
    """How far to look on either side of a query so that the wanted share of the
    sample's true neighbours lies within reach on at least one curve."""
    sample = distinct.where("asks = 1").orderBy(F.xxhash64("first"), "first").limit(SAMPLE).select("first", "vector").toPandas()
    if sample.empty:
        return count
    asked, queries = np.stack(sample["vector"]), sample["first"].to_numpy()

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = pd.DataFrame({"query": [], "found": [], "score": []})
        for batch in batches:
            if len(batch):
                new = _best(queries, asked, batch["first"].to_numpy(), np.stack(batch["vector"]), count + 1)
                best = pd.concat([best, new] if len(best) else [new]).sort_values(["query", "score", "found"], ascending=[True, False, True]).groupby("query").head(count + 1)
        yield best

    nearest_first = Window.partitionBy("query").orderBy(F.desc("score"), "found")
    true = distinct.select("first", "vector").mapInPandas(search, "query long, found long, score double").where("query <> found")
    true = true.withColumn("rank", F.row_number().over(nearest_first)).where(F.col("rank") <= count).select("query", "found")
    asking = places.where("kind = 1").select("curve", F.col("first").alias("query"), F.col("place").alias("own"))
    others = places.where("kind = 0").select("curve", F.col("first").alias("found"), "place")
    apart = true.join(asking, "query").join(others, ["curve", "found"]).groupBy("query", "found").agg(F.min(F.abs(F.col("own") - F.col("place"))).alias("apart"))
    return max(math.ceil(apart.agg(F.percentile("apart", FOUND_SHARE)).head()[0] or 0), count)


def _compare(ordered: DataFrame, last: int, reach: int, keep: int) -> DataFrame:
    """Best candidates for every query in each block that its stretch touches."""
    block = min(max(reach, BLOCKS[0]), BLOCKS[1])
    rows = ordered.where("kind = 0").withColumn("block", F.floor(F.col("place") / block))
    touched = F.sequence(F.floor(F.greatest(F.col("place") - reach, F.lit(0)) / block), F.floor(F.least(F.col("place") + reach, F.lit(last)) / block))
    queries = ordered.where("kind = 1").withColumn("block", F.explode(touched))
    both = rows.unionByName(queries).repartition("curve", "block").sortWithinPartitions("curve", "block", "kind")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at, ids, vectors = None, [], []
        for batch in batches:
            # Within a block the vectors come first; the queries then stream past them.
            for group, part in batch.groupby(["curve", "block", "kind"]):
                if group[:2] != at:
                    at, ids, vectors = group[:2], [], []
                own = np.stack(part["vector"])
                if group[2] == 0:
                    ids.append(part["first"].to_numpy())
                    vectors.append(own)
                elif ids:
                    ids, vectors = [np.concatenate(ids)], [np.concatenate(vectors)]
                    for start in range(0, len(own), 512):
                        yield _best(part["first"].to_numpy()[start : start + 512], own[start : start + 512], ids[0], vectors[0], keep)

    return both.select("curve", "block", "kind", "first", "vector").mapInPandas(run, "query long, found long, score double")


def _best(queries: np.ndarray, asked: np.ndarray, ids: np.ndarray, vectors: np.ndarray, keep: int) -> pd.DataFrame:
    """The ``keep`` largest inner products of each query, ties to the smaller id."""
    scores = asked @ vectors.T
    keep = min(keep, len(ids))
    least = -np.partition(-scores, keep - 1, axis=1)[:, keep - 1]
    row, column = np.nonzero(scores >= least[:, None])
    order = np.lexsort((ids[column], -scores[row, column], row))
    row, column = row[order], column[order]
    first = np.searchsorted(row, np.arange(len(queries)))
    kept = np.arange(len(row)) - first[row] < keep
    row, column = row[kept], column[kept]
    exact = np.einsum("ij,ij->i", asked[row], vectors[column])
    return pd.DataFrame({"query": queries[row], "found": ids[column], "score": exact})


def nearest_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return nearest(corpus_table(spark, base_dir, "embeddings"))
