"""Which members are about to stop watching.

A member's habits up to a day tell whether they watch in the fortnight from that day.
The model learns this from the fortnight before the one it is judged on, so neither
fitting nor scoring sees anything of the judged fortnight.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.common import current_members, hours_of, viewings
from tessera.session import new_work_dir
from tessera.sources import tables
from tessera.sources.sinks import saved_table, write_table

AHEAD = 14
RECENT_DAYS = (7, 14, 28)
FEATURES = ["rate", "idle", "tenure", "hours", "cancelled", *[f"last_{d}" for d in RECENT_DAYS]]


def member_days(viewing_fact: DataFrame) -> DataFrame:
    """(member_id, day, viewings, hours) for days on which a member watched."""
    v = viewings(viewing_fact, ["member_id", "seconds", "started_at"]).filter("member_id is not null")
    per_day = v.groupBy("member_id", F.to_date("started_at").alias("day"))
    return per_day.agg(F.count("*").alias("viewings"), hours_of(F.col("seconds")).alias("hours"))


def habits(days: DataFrame, member_dim: DataFrame, start: dt.date) -> DataFrame:
    """Model inputs per member who watched before ``start``, from what was known by then, and
    ``stopped``: whether they watched nothing in the fortnight from ``start``."""
    age = F.date_diff(F.lit(start), F.col("day"))
    before = lambda value, limit=None: F.sum(F.when((age > 0) & (age <= (limit or 1 << 30)), F.col(value)))
    per_member = days.groupBy("member_id").agg(
        before("viewings").alias("n"),
        F.max(F.when(age > 0, age)).alias("known"),
        F.min(F.when(age > 0, age)).alias("idle_days"),
        before("hours").alias("total"),
        *[F.log1p(F.coalesce(before("viewings", d), F.lit(0))).alias(f"last_{d}") for d in RECENT_DAYS],
        (F.count_if((age <= 0) & (age > -AHEAD)) == 0).alias("stopped"),
    )
    profiles = current_members(member_dim.filter(F.col("updated_at") < F.lit(start))).select("member_id", "joined_on", "status")
    seen = per_member.filter("n > 0").join(profiles, "member_id", "left")
    tenure = F.greatest(F.date_diff(F.lit(start), F.col("joined_on")), F.lit(0))
    return seen.select(
        "member_id",
        "stopped",
        F.log(F.col("n") / F.greatest("known", F.lit(AHEAD))).alias("rate"),
        F.log1p("idle_days").alias("idle"),
        F.log1p(F.coalesce(tenure, F.lit(0))).alias("tenure"),
        # Corrections can make the sum negative, and faulty records make it absurdly large.
        F.log1p(F.greatest(F.coalesce("total", F.lit(0.0)), F.lit(0.0))).alias("hours"),
        F.coalesce((F.col("status") != "Actif").cast("double"), F.lit(0.0)).alias("cancelled"),
        *[f"last_{d}" for d in RECENT_DAYS],
    )


def fit_churn(known: DataFrame, path: str) -> PipelineModel | None:
    """A model of ``stopped``, saved in the new folder ``path``, or None if no member is known."""
    labelled = known.withColumn("label", F.col("stopped").cast("double"))
    if labelled.isEmpty():
        return None
    stages = [
        VectorAssembler(inputCols=FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True),
        LogisticRegression(regParam=0.01, family="binomial"),
    ]
    Pipeline(stages=stages).fit(labelled).save(path)
    # As loaded, the model lacks its training summary, which Spark can't send to tasks once a session has observed metrics.
    return PipelineModel.load(path)


def churn_risk(model: PipelineModel | None, known: DataFrame) -> DataFrame:
    """(member_id, stopped, risk); without a model every risk is even, 0.5."""
    if model is None:
        return known.select("member_id", "stopped", F.lit(0.5).alias("risk"))
    return model.transform(known).select("member_id", "stopped", vector_to_array("probability")[1].alias("risk"))


def run_member_churn_risk(spark: SparkSession, root: str) -> DataFrame:
    """Risks for the last fortnight, with its outcome. The model and the risks for the next fortnight are written."""
    fact, members = tables.viewing_fact(spark, root), tables.member_dim(spark, root)
    days = saved_table(member_days(fact), "member-days")
    last = fact.agg(F.max(F.to_date("started_at"))).first()[0] or dt.date(1970, 1, 1)
    start = last - dt.timedelta(days=AHEAD - 1)
    earlier = saved_table(habits(days, members, start - dt.timedelta(days=AHEAD)), "member-habits")
    model = fit_churn(earlier, new_work_dir(spark, "churn-model"))
    judged = saved_table(churn_risk(model, habits(days, members, start)), "churn-risk")
    outcome = judged.withColumn("label", F.col("stopped").cast("double"))
    if outcome.select("label").distinct().count() == 2:
        area = BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(outcome)
        logging.getLogger(__name__).info("churn risk: area under the ROC curve %.4f", area)
    ahead = churn_risk(model, habits(days, members, last + dt.timedelta(days=1))).drop("stopped")
    write_table(ahead, new_work_dir(spark, "churn-risk-ahead"))
    return judged
