"""Strength of teams, from the odds that markets give them against each other."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StringIndexer
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaplake.operators.teams import NO_TEAMS

#: Weight of the squared ratings, which draws teams with few matches to the middle.
PENALTY = 0.05


def match_odds(outcomes: DataFrame, prices: DataFrame) -> DataFrame:
    """``a, b, share``: two teams that a market sets against each other, and the share of ``a`` in their newest prices.

    Markets with another number of outcomes, without two different teams or
    without usable prices are left out.
    """
    label = F.lower(F.regexp_replace("outcome_label", r"(?U)^\s+|\s+$", ""))
    team = F.when(~label.isin("", *NO_TEAMS), label)
    newest = (
        prices.where("probability IS NOT NULL")
        .groupBy("outcome_id")
        .agg(F.max(F.struct("snapshot_ts", "extracted_at", "probability"))["probability"].cast("double").alias("price"))
    )
    sides = outcomes.select("market_id", "outcome_id", team.alias("team")).join(newest, "outcome_id", "left")
    a, b = F.col("sides")[0], F.col("sides")[1]
    total = a["price"] + b["price"]
    return (
        sides.groupBy("market_id")
        .agg(F.count("*").alias("n"), F.sort_array(F.collect_list(F.struct("team", "outcome_id", "price"))).alias("sides"))
        .where((F.col("n") == 2) & (a["team"] != b["team"]) & (a["price"] >= 0) & (b["price"] >= 0) & (total > 0))
        .select(a["team"].alias("a"), b["team"].alias("b"), (a["price"] / total).alias("share"))
    )


def team_ratings(odds: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """``team, matches, strength`` from ``match_odds``: a team beats another with odds of their strengths.

    This is a logistic regression on which two teams meet, with each match
    counted for either side by its share of the price. Matches between the same
    teams are summed first, so its rows are pairs of teams, not markets.
    """
    pairs = odds.groupBy("a", "b").agg(F.sum("share").alias("for_a"), F.count("*").alias("matches")).persist()
    teams = pairs.select(F.explode(F.array("a", "b")).alias("team"), "matches").groupBy("team").agg(F.sum("matches").alias("matches"))
    total = pairs.agg(F.sum("matches")).first()[0]
    if not total:
        return teams.withColumn("strength", F.lit(1.0))
    indexer = StringIndexer(inputCol="team", outputCol="place").fit(teams)
    places = indexer.transform(teams)
    size = len(indexer.labels)

    @F.udf(VectorUDT())
    def meeting(a: float, b: float):
        return Vectors.sparse(size, {int(a): 1.0, int(b): -1.0})

    sides = F.array(
        F.struct(F.lit(1.0).alias("label"), F.col("for_a").alias("weight")),
        F.struct(F.lit(0.0).alias("label"), (F.col("matches") - F.col("for_a")).alias("weight")),
    )
    rows = (
        pairs.join(places.select(F.col("team").alias("a"), F.col("place").alias("at_a")), "a")
        .join(places.select(F.col("team").alias("b"), F.col("place").alias("at_b")), "b")
        .select(meeting("at_a", "at_b").alias("features"), F.inline(sides))
    )
    model = LogisticRegression(
        weightCol="weight", fitIntercept=False, standardization=False, regParam=2 * penalty / total, tol=1e-10, maxIter=200
    ).fit(rows)
    rated = list(zip(indexer.labels, model.coefficients.toArray().tolist(), strict=True))
    ratings = odds.sparkSession.createDataFrame(rated, "team string, rating double")
    pairs.unpersist()
    return teams.join(ratings, "team").select("team", "matches", F.exp("rating").alias("strength"))
