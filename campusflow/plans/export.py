"""Answers for readers outside: learners under codes, with traits that enough others share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusflow.functions import columns as C
from campusflow.operators.skew import broadcast_small

TRAITS = ["birth_year", "memberlevel"]
PUBLISHED = ["paperviewid", "chapterid", "sitecourseid", "questionid", "useranswer", "question_answer", "spendtime", "score", "dt", "dn"]


def learner_traits(answers: DataFrame, raw_members: DataFrame, k: int) -> DataFrame:
    """Birth year and member level of each learner, both NULL where fewer than ``k`` learners of the tenant share the pair."""
    text = F.trim("birthday")
    birthday = F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}$"), text.try_cast("date"))
    members = (raw_members.select(C.parse_id("uid").alias("userid"), "dn", birthday.alias("birthday"), "memberlevel").where("userid is not null")
               .groupBy("userid", "dn").agg(F.year(F.min("birthday")).alias("birth_year"), F.min("memberlevel").alias("memberlevel")))
    learners = answers.select("userid", "dn").distinct().join(members, ["userid", "dn"], "left")
    common = (learners.groupBy("dn", *TRAITS).agg(F.count("*").alias("n")).where(F.col("n") >= k)
              .select(F.col("dn").alias("_dn"), *(F.col(t).alias(f"_{t}") for t in TRAITS)))
    same = [F.col("dn") == F.col("_dn"), *(F.col(t).eqNullSafe(F.col(f"_{t}")) for t in TRAITS)]
    return learners.join(common, same, "left").select("userid", "dn", *(F.col(f"_{t}").alias(t) for t in TRAITS))


def anonymous_answers(answers: DataFrame, raw_members: DataFrame, secret: str, k: int = 5) -> DataFrame:
    """Every clean answer with its learner's code and traits instead of the learner.

    The code is a hash of the learner and ``secret``, hashed once more with it: without the secret nobody can try out learners.
    """
    keyed = lambda text: F.sha2(F.concat_ws("\n", F.lit(secret), text), 256)
    learner = keyed(keyed(F.concat_ws("\n", F.col("userid").cast("string"), "dn")))
    # many learners are joined without salt: it would copy each of them a hundred times, and no learner holds much of the answers
    traits, = broadcast_small(learner_traits(answers, raw_members, k))
    rows = answers.join(traits, ["userid", "dn"], "left")
    return rows.select(learner.alias("learner"), *TRAITS, *PUBLISHED)


def check_traits(exported: DataFrame, k: int) -> None:
    """Raise an error if fewer than ``k`` learners of a tenant share a pair of traits that is shown."""
    shown = exported.where(F.coalesce(*(F.col(t).cast("string") for t in TRAITS)).isNotNull())
    if shown.groupBy("dn", *TRAITS).agg(F.countDistinct("learner").alias("n")).where(F.col("n") < k).limit(1).count():
        raise ValueError(f"fewer than {k} learners share traits that the export shows")
