"""User vectors for fixed film factors, without refitting the model.

With the film vectors fixed, a user's best vector solves a small least-squares problem
over that user's own ratings: it minimizes ``sum (r - u.v)^2 + reg * n * |u|^2``, the
weighting that the rating model is trained with.  New users get a vector as soon as
they have rated a film, and no user's vector depends on another's ratings.

Ratings are hashed into blocks by user, and each block receives every film vector it
needs once.  A user with more ratings than one part should hold is divided over several
blocks, each of which sums its share of the normal equations; the sums are added and
solved together.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Ratings in a block, and of one user in one part.
RATINGS_PER_BLOCK = 2_000_000
RATINGS_PER_PART = 500_000
#: Normal equations held at once while a block is solved.
SYSTEMS_AT_ONCE = 1000


def _solve(grams: np.ndarray, sides: np.ndarray, counts: np.ndarray, reg: float) -> np.ndarray:
    """The vector of each system, with the ridge that its number of ratings asks for."""
    ridge = (reg * counts)[:, None, None] * np.eye(grams.shape[1])
    return np.linalg.solve(grams + ridge, sides[:, :, None])[:, :, 0]


def _block_solver(reg: float):
    numbers = pa.list_(pa.float64())
    schema = pa.schema([("user_id", pa.int64()), ("n", pa.int64()), ("features", numbers), ("sums", numbers)])

    def solve(rated: pa.Table, films: pa.Table) -> pa.Table:
        """Vectors of whole users and sums of divided ones, from a block's ratings and film vectors."""
        if not rated.num_rows or not films.num_rows:
            return schema.empty_table()
        # A block can need very many vectors, so they are used where they lie, not sorted or copied.
        known = films["wanted_id"].to_numpy()
        vectors = films["features"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(known), -1)
        order = np.argsort(known)
        rated = rated.select(["user_id", "item_id", "rating", "divided"]).to_pandas()
        # A fixed order, so that rounding doesn't depend on how rows arrive.
        rated = rated[rated["item_id"].isin(known)].sort_values(["user_id", "item_id"])
        users = rated["user_id"].to_numpy()
        at = order[np.searchsorted(known, rated["item_id"].to_numpy(), sorter=order)]
        stars = rated["rating"].to_numpy(dtype=np.float64)
        divided = rated["divided"].to_numpy(dtype=bool)
        starts = np.flatnonzero(np.append(True, users[1:] != users[:-1])) if len(users) else np.zeros(0, np.int64)
        ends = np.append(starts[1:], len(users))
        found = [schema.empty_table()]
        for first in range(0, len(starts), SYSTEMS_AT_ONCE):
            spans = list(zip(starts[first: first + SYSTEMS_AT_ONCE], ends[first: first + SYSTEMS_AT_ONCE]))
            rows = [vectors[at[a:b]] for a, b in spans]
            grams = np.stack([x.T @ x for x in rows])
            sides = np.stack([x.T @ stars[a:b] for x, (a, b) in zip(rows, spans)])
            counts = np.array([b - a for a, b in spans])
            parts = divided[[a for a, _ in spans]]
            solved = _solve(grams, sides, counts, reg)
            found.append(pa.Table.from_pandas(pd.DataFrame({
                "user_id": users[[a for a, _ in spans]], "n": counts,
                "features": [None if p else x for p, x in zip(parts, solved)],
                "sums": [np.append(g.ravel(), s) if p else None for p, g, s in zip(parts, grams, sides)]}), schema, preserve_index=False))
        return pa.concat_tables(found).replace_schema_metadata()
    return solve


def _sum_solver(reg: float):
    def solve(parts: pd.DataFrame) -> pd.DataFrame:
        """The vector of one divided user from the sums of all parts."""
        total = np.sum(np.stack(parts["sums"].to_numpy()), axis=0)
        dim = math.isqrt(len(total))
        n = int(parts["n"].sum())
        vector = _solve(total[: dim * dim].reshape(1, dim, dim), total[None, dim * dim:], np.array([n]), reg)[0]
        return pd.DataFrame({"id": [parts["user_id"].iloc[0]], "n": [n], "features": [vector]})
    return solve


def rating_blocks(ratings: DataFrame, ratings_per_part: int = RATINGS_PER_PART,
                  ratings_per_block: int = RATINGS_PER_BLOCK) -> tuple[DataFrame, bool]:
    """Ratings with the ``block`` that works on them, and whether any user is ``divided`` over several blocks."""
    counts = ratings.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    busy = (counts.where(F.col("n") > ratings_per_part)
            .select("user_id", F.ceil(F.col("n") / ratings_per_part).alias("n_parts")).persist(StorageLevel.MEMORY_AND_DISK))
    any_busy = busy.count() > 0
    rated = ratings.select("user_id", "item_id", "rating")
    if any_busy:
        rated = rated.join(busy, "user_id", "left")
    else:
        rated = rated.withColumn("n_parts", F.lit(None).cast("bigint"))
    n_blocks = max(ratings.sparkSession.sparkContext.defaultParallelism, math.ceil(ratings.count() / ratings_per_block))
    part = F.coalesce(F.pmod(F.xxhash64("item_id"), F.col("n_parts")), F.lit(0))
    rated = rated.select(F.pmod(F.xxhash64("user_id", part), F.lit(n_blocks)).cast("int").alias("block"), "user_id", "item_id",
                         "rating", F.col("n_parts").isNotNull().alias("divided"))
    return rated, any_busy


def vectors_for_blocks(rows: DataFrame, item_factors: DataFrame) -> DataFrame:
    """``in_block, wanted_id, features``: the vector of every film in a block's rows, once for each block."""
    wanted = rows.select(F.col("block").alias("in_block"), F.col("item_id").alias("wanted_id")).distinct()
    return wanted.join(item_factors, F.col("wanted_id") == F.col("id")).select("in_block", "wanted_id", "features")


def fit_user_vectors(ratings: DataFrame, item_factors: DataFrame, reg: float, ratings_per_part: int = RATINGS_PER_PART,
                     ratings_per_block: int = RATINGS_PER_BLOCK) -> DataFrame:
    """``id, n, features`` of every user with a rating of a film that has a vector.

    ``ratings`` holds one row ``user_id, item_id, rating`` for each pair, ``item_factors``
    rows ``id, features`` of one length.  ``n`` counts the ratings used.
    """
    rated, any_busy = rating_blocks(ratings, ratings_per_part, ratings_per_block)
    needed = vectors_for_blocks(rated, item_factors)
    solved = rated.groupBy("block").cogroup(needed.groupBy("in_block")).applyInArrow(
        _block_solver(reg), "user_id bigint, n bigint, features array<double>, sums array<double>")
    if not any_busy:
        return solved.select(F.col("user_id").alias("id"), "n", "features")
    solved, whole = solved.persist(StorageLevel.MEMORY_AND_DISK), F.col("features").isNotNull()
    added = solved.where(~whole).select("user_id", "n", "sums").groupBy("user_id").applyInPandas(
        _sum_solver(reg), "id bigint, n bigint, features array<double>")
    return solved.where(whole).select(F.col("user_id").alias("id"), "n", "features").unionByName(added)
