"""Learned models over the viewing star schema, with Spark ML.

* ``completion_classifier``: gradient-boosted trees predicting whether a
  viewing is watched to the end, from watch time, running time, device, start
  hour and member profile. Viewings whose id ends in 0 are held out of
  training and used to report the area under the ROC curve.
* ``member_taste_clusters``: k-means over each member's share of viewings per
  primary genre.
* ``title_recommendations``: implicit-feedback ALS on hours watched, ten
  unwatched catalogued titles per member.

Training, scoring and the feature joins run distributed; only fitted model
parameters live on the driver, the factors of catalogued titles included.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.ranking import with_position
from tessera.plans.common import (
    current_members,
    current_titles,
    finite,
    titles_with_genre,
    viewings,
)
from tessera.session import checkpoint_root, new_work_dir
from tessera.sources import tables
from tessera.sources.sinks import saved_table

log = logging.getLogger(__name__)

SEED = 42
HELD_OUT_DIGIT = 0
#: Viewings that one training task holds, about 250 bytes each.
TASK_VIEWINGS = 500_000
#: Members and titles whose products are computed at once.
MEMBERS_AT_ONCE, TITLES_AT_ONCE = 1_024, 2_048


def completion_features(
    viewing_fact: DataFrame, title_dim: DataFrame, member_dim: DataFrame
) -> DataFrame:
    """One row per viewing with its label and model inputs."""
    v = viewings(
        viewing_fact, ["member_id", "title_id", "device_id", "start_hour_id", "seconds", "completed"]
    )
    titles = current_titles(title_dim).select("title_id", "minutes", "content_type")
    members = current_members(member_dim).select("member_id", "age", "plan", "main_device")
    joined = v.join(titles, "title_id", "left").join(members, "member_id", "left")
    seconds = F.when(finite(F.col("seconds")), F.col("seconds"))
    runtime = F.when(F.col("minutes") > 0, F.col("minutes") * 60.0)
    return joined.select(
        "viewing_id",
        "completed",
        F.coalesce(seconds, F.lit(-1.0)).alias("f_seconds"),
        F.coalesce(F.col("minutes").cast("double"), F.lit(-1.0)).alias("f_minutes"),
        F.coalesce(seconds / runtime, F.lit(-1.0)).alias("f_watched_share"),
        F.coalesce(F.col("device_id").cast("double"), F.lit(-1.0)).alias("f_device"),
        F.coalesce(F.col("start_hour_id").try_cast("double"), F.lit(-1.0)).alias("f_hour"),
        F.coalesce(F.col("age").cast("double"), F.lit(-1.0)).alias("f_age"),
        F.coalesce(F.col("plan"), F.lit("?")).alias("plan"),
        F.coalesce(F.lower(F.trim("content_type")), F.lit("?")).alias("content_type"),
    )


FEATURES = ["f_seconds", "f_minutes", "f_watched_share", "f_device", "f_hour", "f_age", "plan_ix", "type_ix"]


def train_completion_classifier(features: DataFrame):
    """Fit on labelled viewings outside the held-out set; return (model, held-out AUC)."""
    labelled = features.filter(F.col("completed").isin(0, 1)).withColumn(
        "label", F.col("completed").cast("double")
    )
    held_out = (F.col("viewing_id") % 10) == HELD_OUT_DIGIT
    estimator = Pipeline(
        stages=[
            StringIndexer(inputCol="plan", outputCol="plan_ix", handleInvalid="keep"),
            StringIndexer(inputCol="content_type", outputCol="type_ix", handleInvalid="keep"),
            VectorAssembler(inputCols=FEATURES, outputCol="features"),
            GBTClassifier(maxIter=40, maxDepth=5, seed=SEED, maxBins=64),
        ]
    )
    model = estimator.fit(labelled.filter(~held_out))
    evaluator = BinaryClassificationEvaluator(metricName="areaUnderROC")
    auc = evaluator.evaluate(model.transform(labelled.filter(held_out)))
    return model, auc


def spread(features: DataFrame, rows: int = TASK_VIEWINGS) -> DataFrame:
    """``features`` in so many partitions that none holds more than about ``rows``.

    Training keeps its input in memory, where it is many times as large as in a file, and
    reads it for every tree. Partitions sized by file or shuffle bytes would be too large.
    """
    tasks = max(features.sparkSession.sparkContext.defaultParallelism, -(-features.count() // rows))
    return features.repartition(tasks)


def completion_classifier(
    viewing_fact: DataFrame, title_dim: DataFrame, member_dim: DataFrame, model_dir: str | None = None
) -> DataFrame:
    """Completion probability for every viewing; saves the model when ``model_dir`` is given."""
    features = spread(saved_table(completion_features(viewing_fact, title_dim, member_dim), "completion-features"))
    model, auc = train_completion_classifier(features)
    log.warning("completion classifier: held-out area under ROC = %.4f", auc)
    if model_dir:
        model.write().save(model_dir)
    scored = model.transform(features)
    return scored.select(
        "viewing_id", vector_to_array("probability")[1].alias("probability")
    )


def genre_mix(viewing_fact: DataFrame, title_dim: DataFrame) -> DataFrame:
    """Per member: viewings, the most viewed genre, and ``mix``, a dense vector of
    the member's share of viewings in each primary genre."""
    v = viewings(viewing_fact, ["member_id", "title_id"]).filter(F.col("member_id").isNotNull())
    genres = titles_with_genre(title_dim)
    index = with_position(genres.select("genre").distinct(), [F.col("genre")], "ix")
    width = index.count()
    coded = genres.join(index, "genre")
    counts = (
        v.join(coded, "title_id")
        .groupBy("member_id", "genre", "ix")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_member = counts.groupBy("member_id").agg(
        F.sum("n").alias("viewings"),
        F.max(F.struct("n", "genre")).getField("genre").alias("top_genre"),
        F.map_from_entries(F.collect_list(F.struct((F.col("ix") - 1).cast("int"), "n"))).alias("m"),
    )
    dense = F.transform(
        F.sequence(F.lit(0), F.lit(max(width - 1, 0))),
        lambda i: F.coalesce(F.col("m")[i], F.lit(0)).cast("double") / F.col("viewings"),
    )
    return per_member.select("member_id", "viewings", "top_genre", array_to_vector(dense).alias("mix"))


def member_taste_clusters(
    viewing_fact: DataFrame, title_dim: DataFrame, member_dim: DataFrame, k: int = 6
) -> DataFrame:
    """Cluster members of known profile by genre viewing mix: (member_id, cluster, viewings, top_genre)."""
    mix = genre_mix(viewing_fact, title_dim)
    known = current_members(member_dim).select("member_id")
    members = mix.join(known, "member_id")
    model = KMeans(k=k, seed=SEED, maxIter=30, featuresCol="mix").fit(members)
    clustered = model.transform(members)
    return clustered.select(
        "member_id", F.col("prediction").cast("int").alias("cluster"), "viewings", "top_genre"
    )


def title_recommendations(
    viewing_fact: DataFrame, title_dim: DataFrame, n: int = 10, rank: int = 12
) -> DataFrame:
    """Ten unwatched catalogued titles per member, best first, from implicit ALS on hours."""
    v = viewings(viewing_fact, ["member_id", "title_id", "seconds"]).filter(
        F.col("member_id").isNotNull() & F.col("title_id").isNotNull()
    )
    # Saved once: ratings and the indexes read it, and none should rescan the fact table.
    checkpoint_root(viewing_fact.sparkSession)
    watched = v.groupBy("member_id", "title_id").agg(
        F.sum(F.when(finite(F.col("seconds")) & (F.col("seconds") > 0), F.col("seconds"))).alias("s")
    ).checkpoint(eager=True)
    # ALS takes int ids; number members and titles densely instead of narrowing ids.
    users = _dense_index(watched, "member_id", "user")
    items = _dense_index(watched, "title_id", "item")
    ratings = watched.join(users, "member_id").join(items, "title_id").select(
        "user", "item", F.log1p(F.coalesce(F.col("s"), F.lit(0.0)) / 3600.0).alias("rating")
    )
    als = ALS(
        rank=rank, maxIter=10, regParam=0.05, implicitPrefs=True, alpha=20.0, seed=SEED,
        userCol="user", itemCol="item", ratingCol="rating", coldStartStrategy="drop",
        checkpointInterval=2,  # frees the shuffle files of earlier iterations
    )
    model = als.fit(ratings)
    catalog = current_titles(title_dim).select("title_id")
    titles = items.join(catalog, "title_id").join(model.itemFactors, F.col("item") == F.col("id"))
    # About 60 bytes for each catalogued title, sent to every task.
    factors = viewing_fact.sparkSession.sparkContext.broadcast(
        by_length(titles.select("title_id", "item", "features").toPandas(), rank)
    )
    members = (
        ratings.groupBy("user").agg(F.collect_list("item").alias("watched"))
        .join(users, "user").join(model.userFactors, F.col("user") == F.col("id"))
    )
    return members.select("member_id", "features", "watched").mapInPandas(
        lambda batches: _best_unwatched(batches, factors.value, n), "member_id long, rank int, title_id long, score float"
    )


def by_length(titles: pd.DataFrame, rank: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, item numbers and factors of titles, those with the longest factors first."""
    factors = np.array(titles["features"].tolist(), np.float32).reshape(-1, rank)
    order = np.lexsort((titles["title_id"], -np.linalg.norm(factors, axis=1)))
    return titles["title_id"].to_numpy(np.int64)[order], titles["item"].to_numpy(np.int64)[order], factors[order]


def _best_unwatched(batches: Iterator[pd.DataFrame], titles: tuple, n: int) -> Iterator[pd.DataFrame]:
    ids, items, factors = titles
    place = np.full(items.max(initial=0) + 1, -1)
    place[items] = np.arange(len(items))
    for batch in batches:
        for start in range(0, len(batch), MEMBERS_AT_ONCE):
            part = batch.iloc[start : start + MEMBERS_AT_ONCE]
            rows = np.repeat(np.arange(len(part)), part["watched"].str.len())
            watched = np.concatenate(part["watched"].tolist())
            known = watched < len(place)
            seen = rows[known], place[watched[known]]
            row, title, score = best_titles(np.stack(part["features"].tolist()).astype(np.float32), factors, seen, ids, n)
            first = np.searchsorted(row, row)
            yield pd.DataFrame({
                "member_id": part["member_id"].to_numpy()[row],
                "rank": (np.arange(len(row)) - first + 1).astype(np.int32),
                "title_id": ids[title],
                "score": score,
            })


def best_titles(
    members: np.ndarray, titles: np.ndarray, seen: tuple[np.ndarray, np.ndarray], ids: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``n`` titles with the highest products of factors per member, without the ``seen``
    (member, title) pairs: member, title and score, best first, ties by id.

    Titles come by falling length of their factors. No product exceeds that of the two
    lengths, so the search ends where no later title can reach a member's n-th best.
    """
    lengths = np.linalg.norm(members, axis=1)
    row, title, score = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.float32)
    least = np.full(len(members), -np.inf, np.float32)
    for start in range(0, len(titles), TITLES_AT_ONCE):
        block = titles[start : start + TITLES_AT_ONCE]
        # A little more than the longest, as products are rounded.
        if (least > lengths * np.linalg.norm(block[0]) * 1.0001 + 1e-6).all():
            break
        products = members @ block.T
        here = (seen[1] >= start) & (seen[1] < start + len(block))
        products[seen[0][here], seen[1][here] - start] = -np.inf
        floor = least
        if len(block) > n and np.isinf(least).any():
            floor = np.maximum(least, np.partition(products, len(block) - n, axis=1)[:, len(block) - n])
        new_row, new_title = np.nonzero((products >= floor[:, None]) & (products > -np.inf))
        row, title = np.concatenate([row, new_row]), np.concatenate([title, new_title + start])
        score = np.concatenate([score, products[new_row, new_title]])
        order = np.lexsort((ids[title], -score, row))
        row, title, score = row[order], title[order], score[order]
        position = np.arange(len(row)) - np.searchsorted(row, row)
        least[row[position == n - 1]] = score[position == n - 1]
        kept = position < n
        row, title, score = row[kept], title[kept], score[kept]
    return row, title, score


def _dense_index(df: DataFrame, col: str, name: str) -> DataFrame:
    """(col, name): distinct values of ``col`` numbered 1..n as ints."""
    numbered = with_position(df.select(col).distinct(), [F.col(col)], name)
    return numbered.select(col, F.col(name).cast("int").alias(name))


def run_completion_classifier(spark, root):
    return completion_classifier(
        tables.viewing_fact(spark, root),
        tables.title_dim(spark, root),
        tables.member_dim(spark, root),
        model_dir=new_work_dir(spark, "completion-model"),
    )


def run_member_taste_clusters(spark, root):
    return member_taste_clusters(
        tables.viewing_fact(spark, root), tables.title_dim(spark, root), tables.member_dim(spark, root)
    )


def run_title_recommendations(spark, root):
    return title_recommendations(tables.viewing_fact(spark, root), tables.title_dim(spark, root))
