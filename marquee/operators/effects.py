"""Rater and film effects: how generous users are, and how good films are once that is allowed for.

With ``m`` the mean rating, the effects minimize ``sum (r - m - a - b)^2`` over all ratings
plus ``reg`` times the squares of all user effects ``a`` and film effects ``b``.  Given the film
effects, each user's effect is a shrunken mean of what they leave, so only the film effects are
searched for, by conjugate gradients.  Every step is two joins and sums over the ratings.  These
are kept twice, dealt out by film and by user, so that they stay where they are: a step only
passes on each task's sums for the users and films it holds.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.session import checkpoint_dir

REG = 5.0
#: The search ends when no film effect would move by more than this, or after so many steps.
TOLERANCE = 1e-8
MOST_STEPS = 100
#: Ratings in one task at most, about.  Fewer tasks pass on fewer sums.
RATINGS_PER_TASK = 20_000_000


def _dealt(ratings: DataFrame, key: str, n_tasks: int) -> DataFrame:
    dealt = ratings.repartition(n_tasks, key).sortWithinPartitions(key).persist(StorageLevel.MEMORY_AND_DISK)
    dealt.count()  # Spark knows how a stored table is dealt out only once it is there
    return dealt


def _through_users(by_film: DataFrame, by_user: DataFrame, films: DataFrame, value: str, reg: float) -> DataFrame:
    """For each film, the sum over its raters of their shrunken mean of ``value`` over the films they rated."""
    means = by_film.join(films.select("item_id", value), "item_id").groupBy("user_id").agg(
        (F.sum(value) / (F.count(F.lit(1)) + reg)).alias("_mean"))
    return by_user.join(means, "user_id").groupBy("item_id").agg(F.sum("_mean").alias("_passed"))


def film_effects(ratings: DataFrame, reg: float = REG) -> tuple[float | None, DataFrame]:
    """The mean rating, and ``item_id, n_ratings, mean_rating, effect`` of every film.

    ``ratings`` holds one row ``user_id, item_id, rating`` for each pair.  Without ratings the mean is None.
    """
    checkpoint_dir(ratings.sparkSession)
    pairs = ratings.select("user_id", "item_id", "rating").persist(StorageLevel.MEMORY_AND_DISK)
    mean, n_ratings = pairs.agg(F.avg("rating"), F.count(F.lit(1))).first()
    n_tasks = max(ratings.sparkSession.sparkContext.defaultParallelism, math.ceil(n_ratings / RATINGS_PER_TASK))
    by_film, by_user = _dealt(pairs.select("user_id", "item_id"), "item_id", n_tasks), _dealt(pairs, "user_id", n_tasks)
    pairs.unpersist()
    left = by_user.withColumn("left", F.col("rating") - F.lit(mean or 0.0))
    generous = left.groupBy("user_id").agg((F.sum("left") / (F.count(F.lit(1)) + reg)).alias("_mean"))
    # What each film's raters leave beyond their usual generosity is the right-hand side.
    films = left.join(generous, "user_id").groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("mean_rating"), F.sum(F.col("left") - F.col("_mean")).alias("rest"))
    weight = F.col("n_ratings") + reg
    films = films.withColumn("effect", F.lit(0.0)).withColumn("step", F.col("rest") / weight).checkpoint()
    size = films.agg(F.sum(F.col("rest") * F.col("rest") / weight)).first()[0] or 0.0
    for _ in range(MOST_STEPS):
        if not size:
            break
        turned = films.join(_through_users(by_film, by_user, films, "step", reg), "item_id") \
            .withColumn("turned", weight * F.col("step") - F.col("_passed")).drop("_passed").persist(StorageLevel.MEMORY_AND_DISK)
        length = size / turned.agg(F.sum(F.col("step") * F.col("turned"))).first()[0]
        moved = (turned.withColumn("effect", F.col("effect") + length * F.col("step"))
                 .withColumn("rest", F.col("rest") - length * F.col("turned")).drop("turned"))
        new_size, most = moved.agg(F.sum(F.col("rest") * F.col("rest") / weight), F.max(F.abs(F.col("rest") / weight))).first()
        films = moved.withColumn("step", F.col("rest") / weight + (new_size / size) * F.col("step")).checkpoint()
        turned.unpersist()
        size = new_size
        if most <= TOLERANCE:
            break
    by_film.unpersist()
    by_user.unpersist()
    return mean, films.select("item_id", "n_ratings", "mean_rating", "effect")
