"""Exact nearest neighbours of binary codes by Hamming distance.

A block of codes is indexed by each quarter of their bits. For a query, codes with a quarter
at distance 0 are verified first, then those at 1, 2 and so on. Once all quarters up to radius
r are searched, every code within 4r + 3 has been seen, so the search ends as soon as
the k-th verified distance is no larger. Results are exact, at any distance.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Quarters of a 64-bit code.
SEGMENTS, SEGMENT_BITS = 4, 16
#: Codes indexed together.
BLOCK_ROWS = 10_000


def sign_code(vector: Column) -> Column:
    """One bit for each number of a vector of at most 64: whether it is positive."""
    return F.aggregate(vector, F.lit(0).cast("long"),
                       lambda code, x: F.shiftleft(code, 1).bitwiseOR(F.coalesce(x > 0, F.lit(False)).cast("long")))


class MultiIndex:
    """Codes with their ids, and for each segment the rows of every value that occurs."""

    def __init__(self, codes: np.ndarray, ids: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.codes, self.ids = codes[order].astype(np.uint64), ids[order]
        self.segments = []
        for i in range(SEGMENTS):
            part = self._segment(self.codes, i)
            rows = np.argsort(part, kind="stable")
            values, first = np.unique(part[rows], return_index=True)
            self.segments.append((values, np.append(first, len(rows)), rows))

    @staticmethod
    def _segment(code: np.ndarray, i: int) -> np.ndarray:
        return (code >> np.uint64(SEGMENT_BITS * i)) & np.uint64(2**SEGMENT_BITS - 1)

    def nearest(self, code: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of the k nearest codes; of equally near ones the lowest ids."""
        code = np.uint64(code)
        away = [np.bitwise_count(values ^ self._segment(code, i)) for i, (values, _, _) in enumerate(self.segments)]
        distance = np.full(len(self.codes), 255, np.uint8)
        for radius in range(SEGMENT_BITS + 1):
            for near, (_, first, rows) in zip(away, self.segments):
                for at in np.flatnonzero(near == radius):
                    found = rows[first[at]:first[at + 1]]
                    distance[found] = np.bitwise_count(self.codes[found] ^ code)
            if np.count_nonzero(distance <= SEGMENTS * (radius + 1) - 1) >= min(k, len(distance)):
                break
        best = np.argsort(distance, kind="stable")[:k]
        return self.ids[best], distance[best]


def nearest_codes(rows: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The k nearest other `rows` of each of the `queries`.

    Both have `id` and `code`, 64-bit numbers. Returns `query`, `rank` from 1, `id` and
    `distance`; equally near rows rank by id. A row is no neighbour of a query with its id.
    Rows with a null id or code are passed over, repeated rows of one id count as one.
    Each block of rows answers all queries for itself, and the best answers are merged.
    """
    rows = rows.where("id IS NOT NULL AND code IS NOT NULL").select("id", "code").distinct()
    queries = queries.where("id IS NOT NULL AND code IS NOT NULL").select("id", "code").distinct()
    blocks = rows.count() // BLOCK_ROWS + 1

    def search(codes: pa.Table, asked: pa.Table) -> pa.Table:
        out = [(np.zeros(0, np.int64),) * 3]
        if codes.num_rows:
            index = MultiIndex(codes["code"].to_numpy(), codes["id"].to_numpy())
            for query, code in zip(asked["id"].to_numpy(), asked["code"].to_numpy().astype(np.uint64)):
                ids, distances = index.nearest(code, k + 1)
                other = ids != query
                out.append((np.full(other.sum(), query), ids[other], distances[other].astype(np.int64)))
        query, ids, distances = (np.concatenate(x) for x in zip(*out))
        return pa.table({"query": query, "id": ids, "distance": distances})

    indexed = rows.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)))
    asked = queries.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    found = indexed.groupBy("block").cogroup(asked.groupBy("block")).applyInArrow(
        search, "query long, id long, distance long")
    order = Window.partitionBy("query").orderBy("distance", "id")
    return (found.groupBy("query", "id").agg(F.min("distance").alias("distance"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query", "rank", "id", "distance"))


def embedding_neighbours(spark: SparkSession, source: str, k: int = 10) -> DataFrame:
    """The nearest vectors, by the signs of their numbers, of every hundredth vector."""
    vectors = spark.read.parquet(f"{source}/embeddings.parquet")
    codes = vectors.select(F.col("vec_id").alias("id"), sign_code(F.col("embedding")).alias("code"))
    return nearest_codes(codes, codes.where("id % 100 = 0"), k)
