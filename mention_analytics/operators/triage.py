"""Which posts probably need a response, learned from those that a language model has answered for."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, functions as F

from ..config import shared_root
from .positions import position_within

PARTS = 3
FEATURES = 1 << 14
STEPS = 20
#: Penalty on large weights; it acts on rare and frequent words alike.
PENALTY = 0.001


def words(text: Column) -> Column:
    """Distinct lower-case words, question marks and exclamation marks."""
    found = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[\p{L}\p{N}']+|[?!]"), F.lit(0))
    return F.array_distinct(found)


def triage_posts(staged: DataFrame, parsed: DataFrame) -> DataFrame:
    """One row per post: ``post_id, answered, response_likelihood, call_rank``.

    A post is answered when its latest insight reply is usable and says whether a response is needed.  Posts are
    dealt into parts by id, and each part is rated by a model of the words of answered posts in the other parts,
    so no reply influences its own post.  A part without answered posts elsewhere gets 0.  ``call_rank`` orders
    the posts still to be asked about, likeliest first, then by id.
    """
    shared_root(staged.sparkSession)
    latest = (parsed.where(F.col("task") == "insights").groupBy("post_id").agg(F.min_by(
        F.struct("usable", "requires_response"), F.struct((-F.col("attempt")).alias("a"), "reply_id")).alias("reply")))
    needed = F.when(F.col("reply.usable"), F.col("reply.requires_response")).cast("double")
    posts = staged.select("post_id", words(F.col("post_text")).alias("words"),
                          F.pmod(F.xxhash64("post_id"), F.lit(PARTS)).alias("part")).join(latest, "post_id", "left")
    posts = HashingTF(numFeatures=FEATURES, binary=True, inputCol="words", outputCol="features").transform(
        posts.withColumn("label", needed)).select("post_id", "part", "label", "features").checkpoint()
    counts = {r.part: r.n for r in posts.where("label is not null").groupBy("part").agg(F.count("*").alias("n")).collect()}

    rated = None
    for part in range(PARTS):
        mine = posts.where(F.col("part") == part)
        if sum(n for other, n in counts.items() if other != part):
            model = LogisticRegression(maxIter=STEPS, regParam=PENALTY, standardization=False).fit(
                posts.where((F.col("part") != part) & F.col("label").isNotNull()))
            mine = model.transform(mine).withColumn("likelihood", vector_to_array("probability")[F.lit(1)])
        else:
            mine = mine.withColumn("likelihood", F.lit(0.0))
        mine = mine.select("post_id", F.col("label").isNotNull().alias("answered"), F.col("likelihood").alias("response_likelihood"))
        rated = mine if rated is None else rated.unionByName(mine)
    waiting = position_within(rated.where(~F.col("answered")), [], [F.desc("response_likelihood"), F.asc("post_id")], "call_rank")
    return rated.where("answered").withColumn("call_rank", F.lit(None).cast("bigint")).unionByName(waiting)
