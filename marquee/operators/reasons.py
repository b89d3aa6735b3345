"""Why a film is recommended: how much each of the user's ratings adds to its score.

A user's vector is linear in the ratings once the film vectors are fixed (see
:mod:`marquee.operators.foldin`), so a recommended film's score is a sum with one term
for each film the user rated: the rating times ``w.v``, where ``w`` solves the user's
normal equations for the recommended film's vector.  A term is what the score would lose
if that rating were 0.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.vectors import dot
from marquee.operators.foldin import RATINGS_PER_PART, rating_blocks, vectors_for_blocks
from marquee.operators.relational import top_n_per_group

COLUMNS = ("user_id", "rank", "item_id", "reason_rank", "reason_id", "rating", "contribution")
#: Contributions up to this size are rounding noise.
LEAST = 1e-9


def _directions(gram: np.ndarray, n: int, reg: float, targets: np.ndarray) -> np.ndarray:
    """One column for each target vector; a film's term is its rating times its vector times that column."""
    return np.linalg.solve(gram + reg * n * np.eye(len(gram)), targets.T)


def _block_reasons(reg: float, k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.float64(), pa.float64(), pa.int64(), pa.list_(pa.float64()))
    schema = pa.schema(list(zip((*COLUMNS, "n", "sums"), kinds)))

    def explain(rows: pa.Table, films: pa.Table) -> pa.Table:
        """Reasons of whole users and sums of divided ones, from a block's ratings, recommendations and film vectors."""
        known = films["wanted_id"].to_numpy()
        rows = rows.select(["user_id", "item_id", "rank", "rating", "divided"]).to_pandas()
        rows = rows[rows["item_id"].isin(known)].sort_values(["user_id", "item_id"])
        if rows.empty:
            return schema.empty_table()
        # A block can need very many vectors, so they are used where they lie, not sorted or copied.
        vectors = films["features"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(known), -1)
        order = np.argsort(known)
        users, ids, rank = (rows[c].to_numpy() for c in ("user_id", "item_id", "rank"))
        stars, divided = rows["rating"].to_numpy(dtype=np.float64), rows["divided"].to_numpy(dtype=bool)
        at = order[np.searchsorted(known, ids, sorter=order)]
        starts = np.flatnonzero(np.append(True, users[1:] != users[:-1]))
        found, parts = [], []
        for a, b in zip(starts, np.append(starts[1:], len(users))):
            rated, wanted = a + np.flatnonzero(rank[a:b] == 0), a + np.flatnonzero(rank[a:b] > 0)
            if not len(rated):
                continue
            mine = vectors[at[rated]] + 0.0
            if divided[a]:
                parts.append((users[a], len(rated), (mine.T @ mine).ravel()))
                continue
            if not len(wanted):
                continue
            # Films with equal vectors share one product, so that they tie exactly.
            distinct, back = np.unique(mine, axis=0, return_inverse=True)
            terms = stars[rated, None] * (distinct @ _directions(mine.T @ mine, len(rated), reg, vectors[at[wanted]] + 0.0))[back.ravel()]
            best = np.argsort(-terms, axis=0, kind="stable")[:k]  # ratings stand in order of film id
            nth, column = (x.ravel() for x in np.indices(best.shape))
            best = best.ravel()
            found.append((np.full(len(best), users[a]), rank[wanted][column], ids[wanted][column], nth + 1,
                          ids[rated][best], stars[rated][best], terms[best, column]))
        out = [schema.empty_table()]
        if found:
            columns = [pa.array(np.concatenate(x)).cast(kind) for x, kind in zip(zip(*found), kinds)]
            n = len(columns[0])
            out.append(pa.table([*columns, pa.array(np.zeros(n, np.int64)), pa.nulls(n, kinds[-1])], schema=schema))
        if parts:
            out.append(pa.Table.from_pylist(
                [dict.fromkeys(COLUMNS, 0) | {"user_id": user, "n": n, "sums": sums} for user, n, sums in parts], schema=schema))
        return pa.concat_tables(out)
    return explain


def _summed_directions(reg: float) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    def solve(parts: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        """The directions of one divided user's recommended films, from the sums of all parts."""
        if parts.empty or wanted.empty:
            return pd.DataFrame({"user_id": [], "rank": [], "item_id": [], "direction": []})
        targets = np.stack(wanted["features"].to_numpy())
        gram = np.sum(np.stack(parts["sums"].to_numpy()), axis=0).reshape(targets.shape[1], -1)
        return wanted[["user_id", "rank", "item_id"]].assign(direction=list(_directions(gram, int(parts["n"].sum()), reg, targets).T))
    return solve


def top_reasons(ratings: DataFrame, item_factors: DataFrame, recommended: DataFrame, reg: float, k: int,
                ratings_per_part: int = RATINGS_PER_PART) -> DataFrame:
    """The k rated films that add most to each recommended film's score, ties by film id.

    ``ratings`` and ``item_factors`` are those the user vectors were fitted with, and
    ``recommended`` holds ``user_id, rank, item_id`` with ranks from 1.  Films that add nothing
    are left out.  A user with more ratings than one part should hold is divided over several.
    """
    rated, any_busy = rating_blocks(ratings, ratings_per_part)
    rated = rated.persist(StorageLevel.MEMORY_AND_DISK)
    rated_rows = rated.withColumn("rank", F.lit(0))
    # Recommended films go to the one block of a whole user; divided users meet theirs later.
    home = rated.where("not divided").select("user_id", "block").distinct()
    wanted_rows = recommended.join(home, "user_id").select(
        "block", "user_id", "item_id", F.lit(None).cast("double").alias("rating"), F.lit(False).alias("divided"), "rank")
    rows = rated_rows.unionByName(wanted_rows)
    found = rows.groupBy("block").cogroup(vectors_for_blocks(rows, item_factors).groupBy("in_block")).applyInArrow(
        _block_reasons(reg, k), "user_id bigint, rank int, item_id bigint, reason_rank int, reason_id bigint, rating double, "
        "contribution double, n bigint, sums array<double>")
    if not any_busy:
        return found.select(*COLUMNS).where(F.col("contribution") > LEAST)
    found = found.persist(StorageLevel.MEMORY_AND_DISK)
    sums = found.where(F.col("sums").isNotNull()).select("user_id", "n", "sums")
    wanted = (recommended.join(sums.select("user_id").distinct(), "user_id", "left_semi")
              .join(item_factors.withColumnRenamed("id", "item_id"), "item_id").select("user_id", "rank", "item_id", "features"))
    directions = sums.groupBy("user_id").cogroup(wanted.groupBy("user_id")).applyInPandas(
        _summed_directions(reg), "user_id bigint, rank int, item_id bigint, direction array<double>")
    terms = (rated.where("divided").select("user_id", F.col("item_id").alias("reason_id"), F.col("rating").cast("double").alias("rating"))
             .join(item_factors.withColumnRenamed("id", "reason_id"), "reason_id").join(directions, "user_id")
             .withColumn("contribution", F.col("rating") * dot("direction", "features")))
    best = top_n_per_group(terms, ["user_id", "rank"], [F.col("contribution").desc(), F.col("reason_id").asc()], k, "reason_rank")
    return found.where(F.col("sums").isNull()).select(*COLUMNS).unionByName(best.select(*COLUMNS)).where(F.col("contribution") > LEAST)
