"""Learning models over the answer and member logs, trained with Spark.

* ``item_response`` fits a penalised one-parameter logistic (Rasch) model
  per tenant by block Newton steps: each sweep updates every learner's
  ability given the difficulties, then every question's difficulty given
  the abilities.  Each step is one join and one grouped sum over the
  (learner, question) count table, so the work is distributed and the
  per-key state is two numbers.
* ``answer_model`` is a logistic regression on smoothed prior accuracies of
  the learner and the question, computed from training days only.
* ``recommend_papers`` uses implicit-feedback ALS per tenant.
* ``payer_model`` predicts a first payment within seven days of
  registration from channel, site, ad and level, for later registrations
  than those it learned from.
* ``learner_clusters`` runs k-means per tenant on standardised activity
  features.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campusflow.functions import columns as C
from campusflow.operators.ranking import top_n
from campusflow.operators.skew import broadcast_small


log = logging.getLogger(__name__)


def _sigmoid(x):
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-x))


def response_counts(answers_raw: DataFrame, keys: tuple[str, ...] = ("userid", "questionid", "dn")) -> DataFrame:
    """``keys`` -> answers n and right answers r."""
    rows = answers_raw.where(F.col("questionid").isNotNull() & F.col("userid").isNotNull() & F.col("dn").isNotNull()
                            & F.col("question_answer").isin(0, 1))
    return (rows.groupBy(*keys)
            .agg(F.count(F.lit(1)).cast("double").alias("n"),
                 F.sum(F.col("question_answer")).cast("double").alias("r")))


def _newton(pairs: DataFrame, params: DataFrame, key: str, other: DataFrame, other_key: str,
            sign: float) -> DataFrame:
    """One Newton step for every ``key`` parameter given the ``other`` parameters.

    For abilities (sign +1): logit = a - b; for difficulties (sign -1) the
    same logit with the roles swapped.  Gradient and curvature include the
    L2 penalty 0.5 * theta^2.  A step is at most 2, so that no parameter
    leaves the range in which the curvature says something.
    """
    others = other.select(other_key, "dn", F.col("theta").alias("other"))
    j = (pairs.join(others, [other_key, "dn"]).join(params.select(key, "dn", "theta"), [key, "dn"])
         .withColumn("p", _sigmoid(F.lit(sign) * (F.col("theta") - F.col("other")))))
    sums = (j.groupBy(key, "dn", "theta")
            .agg(F.sum(F.lit(sign) * (F.col("n") * F.col("p") - F.col("r"))).alias("g"),
                 F.sum(F.col("n") * F.col("p") * (1 - F.col("p"))).alias("h")))
    step = F.greatest(F.lit(-2.0), F.least(F.lit(2.0), -(F.col("g") + F.col("theta")) / (F.col("h") + F.lit(1.0))))
    return sums.withColumn("step", step).select(key, "dn", (F.col("theta") + F.col("step")).alias("theta"), "step")


def item_response(answers_raw: DataFrame, max_sweeps: int = 200,
                  tol: float = 1e-7) -> tuple[DataFrame, DataFrame]:
    """Learner abilities and question difficulties per tenant (penalised 1PL model).

    A sweep steps all abilities, then all difficulties, and then moves both by
    the tenant's mean: the likelihood depends on their difference alone, so the
    penalty sets their common level, which single steps reach only slowly.
    Sweeps end once nothing moves by more than ``tol``; a fit that has not
    settled after ``max_sweeps`` is an error.  Parameters are checkpointed at
    every step; only one row per tenant comes to the driver.
    """
    pairs = response_counts(answers_raw).checkpoint()
    a, b = (pairs.select(key, "dn").distinct().withColumn("theta", F.lit(0.0)).checkpoint()
            for key in ("userid", "questionid"))
    fits = broadcast_small(b)[0] is not b
    for sweep in range(max_sweeps):
        a = _newton(pairs, a.hint("shuffle_hash"), "userid", F.broadcast(b) if fits else b, "questionid", 1.0).checkpoint()
        b = _newton(pairs, F.broadcast(b) if fits else b, "questionid", a.hint("shuffle_hash"), "userid", -1.0).checkpoint()
        tenants = (a.select("dn", "theta", "step").unionAll(b.select("dn", "theta", "step")).groupBy("dn")
                   .agg(F.avg("theta").alias("level"), F.max(F.abs("step")).alias("moved")).collect())
        moved = max((max(t.moved, abs(t.level)) for t in tenants), default=0.0)
        log.info("item response sweep %d: largest change %s", sweep, moved)
        if moved < tol:
            return a.select("userid", "dn", F.col("theta").alias("ability")), b.select("questionid", "dn", F.col("theta").alias("difficulty"))
        level = F.lit(0.0)
        for t in tenants:
            level = F.when(F.col("dn").eqNullSafe(t.dn), F.lit(t.level)).otherwise(level)
        a, b = (side.withColumn("theta", F.col("theta") - level) for side in (a, b))
    raise RuntimeError(f"the item response fit still moves by {moved} after {max_sweeps} sweeps")


def difficulty_report(answers_raw: DataFrame, difficulties: DataFrame) -> DataFrame:
    stats = (response_counts(answers_raw, ("questionid", "dn"))
             .select("questionid", "dn", F.col("n").cast("bigint").alias("answers"), F.col("r").alias("right")))
    return (difficulties.join(stats, ["questionid", "dn"])
            .select("questionid", "dn", "difficulty", "answers",
                    (F.col("right") / F.col("answers")).alias("right_share")))


def _smoothed(rows: DataFrame, keys: list[str], prior: float, weight: float, name: str) -> DataFrame:
    return (rows.groupBy(*keys)
            .agg(((F.sum("y") + F.lit(prior * weight)) / (F.count(F.lit(1)) + F.lit(weight)))
                 .alias(name)))


def _smoothed_before(rows: DataFrame, keys: list[str], prior: float, weight: float, name: str) -> DataFrame:
    """Like ``_smoothed`` for each day, from earlier days only: no row's average holds its own label."""
    daily = rows.groupBy(*keys, "dt").agg(F.sum("y").alias("s"), F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy(*keys).orderBy("dt").rowsBetween(Window.unboundedPreceding, -1)
    seen = lambda c: F.coalesce(F.sum(c).over(before), F.lit(0))
    return daily.select(*keys, "dt", ((seen("s") + F.lit(prior * weight)) / (seen("n") + F.lit(weight))).alias(name))


def _logit(name: str):
    c = F.col(name)
    return F.log(c / (F.lit(1.0) - c))


def _without_summary(model: PipelineModel) -> PipelineModel:
    """``model`` without the training summary of its last stage.

    Scoring sends that stage to the tasks, and its summary holds the session, which cannot go there once the session has tagged a job.
    """
    stage = model.stages[-1]._java_obj
    stage.setSummary(SparkSession.active().sparkContext._jvm.scala.Option.empty())
    return model


def answer_model(answers_raw: DataFrame, cut_day: str, weight: float = 5.0):
    """Train on days before ``cut_day``; score labelled rows on or after it."""
    rows = (answers_raw.where(F.col("question_answer").isin(0, 1))
            .select("userid", "questionid", "lasttime", "dt", "dn",
                    F.col("question_answer").cast("double").alias("y")))
    train = rows.where(F.col("dt") < cut_day)
    test = rows.where(F.col("dt") >= cut_day)
    base = train.agg(F.avg("y")).first()[0]
    base = 0.5 if base is None else min(max(base, 1e-6), 1 - 1e-6)

    def features(df, averages, by_day):
        users, questions = (averages(train, [key, "dn"], base, weight, name)
                            for key, name in (("userid", "user_acc"), ("questionid", "question_acc")))
        return (df.join(users, ["userid", "dn", *by_day], "left").join(questions, ["questionid", "dn", *by_day], "left")
                .withColumn("user_acc", F.coalesce("user_acc", F.lit(base)))
                .withColumn("question_acc", F.coalesce("question_acc", F.lit(base)))
                .withColumn("f_user", _logit("user_acc")).withColumn("f_question", _logit("question_acc")))
    assembler = VectorAssembler(inputCols=["f_user", "f_question"], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="y", regParam=0.01, maxIter=50)
    model = _without_summary(Pipeline(stages=[assembler, lr]).fit(features(train, _smoothed_before, ["dt"])))
    scored = (model.transform(features(test, _smoothed, []))
              .select("userid", "questionid", "lasttime", "dt", "dn",
                      vector_to_array("probability")[1].alias("p_right"), "y"))
    return model, scored, base


def log_loss(scored: DataFrame) -> DataFrame:
    p = F.least(F.greatest(F.col("p_right"), F.lit(1e-12)), F.lit(1 - 1e-12))
    return scored.agg(F.avg(-(F.col("y") * F.log(p) + (1 - F.col("y")) * F.log(1 - p))).alias("log_loss"),
                      F.count(F.lit(1)).alias("rows"))


def numbered(ids: DataFrame, key: str, name: str, parts: int = 1024) -> DataFrame:
    """``ids`` (distinct values of ``key``) with numbers from 0 without gaps, the same in every run.

    Rows are numbered within ``parts`` hashed parts; each part starts where the one before ends.
    """
    placed = ids.withColumn("part", F.pmod(F.xxhash64(key), F.lit(parts)))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("part").count().select("part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy("part").orderBy(key)) - 1
    return (placed.withColumn("place", place).join(F.broadcast(starts), "part")
            .select(key, (F.col("start") + F.col("place")).cast("int").alias(name)))


# Each round of the fit sends a learner's factors to every block that holds a paper of theirs. Papers are few, so
# with Spark's ten blocks most learners would be sent, and later ranked, nearly ten times.
PAPER_BLOCKS = 4


def recommend_papers(answers_raw: DataFrame, tenants: list[str], k: int = 5, seed: int = 11) -> DataFrame:
    """Top ``k`` untaken papers per learner from implicit-feedback ALS, one model per tenant.

    A learner who took t papers needs the best t + ``k`` to find ``k`` new ones.  Learners
    are asked for in groups whose t lies within a factor of two, so most get few rows.
    """
    taken = (answers_raw.where(F.col("userid").isNotNull() & F.col("paperviewid").isNotNull())
             .groupBy("userid", "paperviewid", "dn").agg(F.count(F.lit(1)).cast("float").alias("n")))
    out = []
    for dn in tenants:
        mine = taken.where(F.col("dn") == dn).drop("dn").checkpoint()
        users = numbered(mine.select("userid").distinct(), "userid", "u").checkpoint()
        papers = numbered(mine.select("paperviewid").distinct(), "paperviewid", "i").checkpoint()
        rated = mine.join(users, "userid").join(papers, "paperviewid").select("u", "i", "n").checkpoint()
        als = ALS(userCol="u", itemCol="i", ratingCol="n", implicitPrefs=True, rank=8, maxIter=10,
                  regParam=0.1, alpha=1.0, seed=seed, coldStartStrategy="drop", numItemBlocks=PAPER_BLOCKS)
        model = als.fit(rated)
        sizes = rated.groupBy("u").agg(F.ceil(F.log2(F.count(F.lit(1)))).cast("int").alias("power")).checkpoint()
        for (power,) in sizes.select("power").distinct().orderBy("power").collect():
            recs = (model.recommendForUserSubset(sizes.where(F.col("power") == power), 2 ** power + k)
                    .select("u", F.explode("recommendations").alias("x"))
                    .select("u", F.col("x.i").alias("i"), F.col("x.rating").cast("double").alias("score"))
                    .join(rated, ["u", "i"], "left_anti"))
            out.append(recs.join(users, "u").join(papers, "i").select("userid", "paperviewid", "score", F.lit(dn).alias("dn")))
    if not out:
        return answers_raw.sparkSession.createDataFrame([], "userid bigint, dn string, rnk int, paperviewid bigint, score double")
    ranked = top_n(reduce(DataFrame.unionAll, out), ["userid", "dn"], [F.col("score").desc(), F.col("paperviewid").asc()], k, "rnk")
    return ranked.select("userid", "dn", "rnk", "paperviewid", "score")


def registered_members(members: DataFrame, registrations: DataFrame, payments: DataFrame,
                       horizon_days: int = 7) -> DataFrame:
    """One row per registered member: features and whether it paid within the horizon.

    The label is null while the days of the horizon are not all in ``payments``.
    """
    last_day = payments.agg(F.max(F.to_date("dt", "yyyyMMdd"))).first()[0]
    order = F.struct(F.col("createtime").isNull().alias("k0"), "createtime", "bdp_uuid",
                     "regsource", "websiteid", "dt")
    regs = (registrations.where(F.col("uid").isNotNull()).groupBy("uid", "dn")
            .agg(F.min(order).alias("r"))
            .select("uid", "dn", F.col("r.regsource").alias("regsource"),
                    F.col("r.websiteid").alias("websiteid"),
                    F.to_date(F.col("r.dt"), "yyyyMMdd").alias("reg_day")))
    level = (members.where(F.col("uid").isNotNull()).groupBy("uid", "dn")
             .agg(F.min("memberlevel").alias("memberlevel"), F.min("ad_id").alias("ad_id")))
    first_pay = (payments.where(F.col("uid").isNotNull() & (F.col("paymoney") > 0))
                 .groupBy("uid", "dn").agg(F.min(F.to_date("dt", "yyyyMMdd")).alias("pay_day")))
    paid = (F.col("pay_day").isNotNull() & (F.col("pay_day") >= F.col("reg_day"))
            & (F.col("pay_day") <= F.date_add("reg_day", horizon_days)))
    label = F.when(F.date_add("reg_day", horizon_days) <= F.lit(last_day), paid)
    return (regs.join(level, ["uid", "dn"], "left").join(first_pay, ["uid", "dn"], "left")
            .select("uid", "dn", "reg_day",
                    F.coalesce("regsource", F.lit("none")).alias("regsource"),
                    F.coalesce(F.col("websiteid").cast("string"), F.lit("none")).alias("site"),
                    F.coalesce(F.col("ad_id").cast("string"), F.lit("none")).alias("ad"),
                    F.coalesce("memberlevel", F.lit("none")).alias("memberlevel"),
                    label.cast("double").alias("label")))


def payer_model(members: DataFrame):
    """Learn from registrations whose horizon has passed, except the last such day; score that day and all later ones.

    ``paid_7d`` of a scored member is null while its horizon is open.
    """
    known = members.where(F.col("label").isNotNull())
    held_out = known.agg(F.max("reg_day")).first()[0]
    if held_out is None:
        raise ValueError("no registration is old enough to know whether the member paid")
    cats = ["dn", "regsource", "site", "ad", "memberlevel"]
    stages = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in cats]
    stages.append(OneHotEncoder(inputCols=[f"{c}_ix" for c in cats],
                                outputCols=[f"{c}_oh" for c in cats], handleInvalid="keep"))
    stages.append(VectorAssembler(inputCols=[f"{c}_oh" for c in cats], outputCol="features"))
    stages.append(LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01,
                                     maxIter=50))
    model = _without_summary(Pipeline(stages=stages).fit(known.where(F.col("reg_day") < held_out)))
    scored = (model.transform(members.where(F.col("reg_day") >= held_out))
              .select("uid", "dn", "reg_day", "regsource", "site", "ad", "memberlevel",
                      F.col("label").cast("int").alias("paid_7d"),
                      vector_to_array("probability")[1].alias("p_pay")))
    return model, scored


def learner_features(answers_raw: DataFrame) -> DataFrame:
    score = C.round_score("score")
    return (answers_raw.groupBy("userid", "dn")
            .agg(F.avg(F.when(F.col("question_answer").isin(0, 1),
                              F.col("question_answer").cast("double"))).alias("accuracy"),
                 F.avg(score.cast("double")).alias("avg_score"),
                 F.avg(F.col("spendtime").cast("double")).alias("avg_spend"),
                 F.count(F.lit(1)).alias("answers"),
                 F.countDistinct("dt").alias("active_days"))
            .fillna({"accuracy": 0.0, "avg_score": 0.0, "avg_spend": 0.0}))


def learner_clusters(answers_raw: DataFrame, tenants: list[str], k: int = 5, seed: int = 3) -> DataFrame:
    feats = learner_features(answers_raw).withColumn("activity", F.log1p("answers"))
    cols = ["accuracy", "avg_score", "avg_spend", "activity"]
    out = None
    for dn in tenants:
        t = feats.where(F.col("dn") == dn)
        pipe = Pipeline(stages=[
            VectorAssembler(inputCols=cols, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster")])
        res = pipe.fit(t).transform(t).select("userid", "dn", F.col("cluster").cast("int"),
                                               *cols, "answers")
        out = res if out is None else out.unionByName(res)
    return out
