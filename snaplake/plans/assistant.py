"""Question and news jobs of the market assistant, run over whole tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snaplake.operators import analytics as A
from snaplake.operators import intent as I
from snaplake.operators import news as NW
from snaplake.operators import teams
from snaplake.operators import text as T
from snaplake.plans import rankings
from snaplake.session import prepare_session
from snaplake.sources.tables import read_table

# Team names a news digest searches for when none are derived from markets.
DEFAULT_NEWS_TERMS = ["Iron Wolves", "Polar Tide", "Kestrel.gg", "Bravo"]


def _questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare_session(spark)
    return read_table(spark, tables_dir, "questions")


def classify_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label every logged question news_only, chitchat or data."""
    return T.classify_questions(_questions(spark, tables_dir))


def route_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fixed ranking each logged question would run, or none."""
    return T.route_questions(_questions(spark, tables_dir))


def tag_question_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer topic of each logged question."""
    return T.tag_question_topics(_questions(spark, tables_dir))


def extract_team_terms(
    spark: SparkSession, tables_dir: str, max_terms: int = 8, venue_words: list[str] | None = None
) -> DataFrame:
    """Team names of each market, in order, for searching news."""
    prepare_session(spark)
    return T.extract_team_terms(read_table(spark, tables_dir, "dim_market"), max_terms, venue_words)


def parse_news_feeds(spark: SparkSession, tables_dir: str, max_items: int = 40, source: str = "feed") -> DataFrame:
    """News items of every fetched feed document, in feed order."""
    prepare_session(spark)
    return NW.parse_rss(read_table(spark, tables_dir, "news_feeds"), "xml", max_items, source)


def match_news_terms(
    spark: SparkSession, tables_dir: str, terms: list[str] | None = None, limit: int = 8
) -> DataFrame:
    """Per feed, the first items naming any of the terms (or the first items)."""
    prepare_session(spark)
    feeds = read_table(spark, tables_dir, "news_feeds")
    chosen = NW.match_news(feeds, DEFAULT_NEWS_TERMS if terms is None else terms, limit)
    return chosen.select("feed_id", "pos", "title", "hit")


def terms_of_titles(spark: SparkSession, titles: list[str], max_terms: int = 10) -> list[str]:
    """Team terms of a short, ordered list of titles (one small expression)."""
    if not titles:
        return []
    arr = F.array(*[F.lit(t).cast("string") for t in titles])
    row = spark.range(1).select(T.team_terms(arr, max_terms).alias("t")).collect()[0]
    return list(row["t"] or [])


def top_market_terms(spark: SparkSession, tables_dir: str, as_of=None, k: int = 5, max_terms: int = 10) -> list[str]:
    """Team terms of the current top-volume markets' titles, in rank order.

    Collects the ``k`` ranked titles only, a size set by ``k``.
    """
    top = rankings.top_volume_24h(spark, tables_dir, as_of=as_of, k=k)
    titles = [r["title"] for r in top.collect()]
    return terms_of_titles(spark, titles, max_terms)


def news_for_top_markets(spark: SparkSession, tables_dir: str, as_of=None, limit: int = 8) -> DataFrame:
    """Per feed, headlines naming teams of the current top-volume markets."""
    terms = top_market_terms(spark, tables_dir, as_of)
    feeds = read_table(spark, tables_dir, "news_feeds")
    return NW.match_news(feeds, terms, limit).drop("hit")


#: Ranking behind each route, and its column that an answer shows.
ROUTE_REPORTS = {
    "top_volume_24h": (rankings.top_volume_24h, "volume_24h"),
    "top_volume_default": (rankings.top_volume_default, "volume_24h"),
    "top_volume_7d": (rankings.top_volume_7d, "volume_7d"),
    "top_probability_change_24h": (rankings.top_probability_change_24h, "prob_change_24h"),
    "top_liquidity_change_24h": (rankings.top_liquidity_change_24h, "liquidity_change_24h"),
    "top_liquidity_change_7d": (rankings.top_liquidity_change_7d, "liquidity_change_7d"),
}
ITEMS = "array<struct<item_kind: string, item_rank: int, item_title: string, item_value: double>>"


def newest_feeds(questions: DataFrame, feeds: DataFrame) -> DataFrame:
    """``asked_at, feed_id``: the newest feed fetched by each time that a question was asked.

    Within an hour, questions and feeds are passed over in order of time; the last
    feed of earlier hours is carried into each hour. So the work grows with the
    number of rows, not with that of pairs.
    """
    asked = questions.select(F.date_trunc("hour", "asked_at").alias("hour"), "asked_at").where("hour IS NOT NULL")
    fetched = feeds.groupBy(F.date_trunc("hour", "fetched_at").alias("hour"), "fetched_at").agg(F.max("feed_id").alias("feed_id"))
    # One row per hour: bounded by calendar time.
    newest = fetched.groupBy("hour").agg(F.max_by("feed_id", "fetched_at").alias("newest"))
    earlier = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = asked.select("hour").distinct().join(newest, "hour", "full_outer")
    carried = hours.select("hour", F.last("newest", ignorenulls=True).over(earlier).alias("carried"))
    return (
        teams.nearest(asked, fetched, "hour", "asked_at", "fetched_at")
        .join(F.broadcast(carried), "hour", "left")
        .select("asked_at", F.coalesce("before.feed_id", "carried").alias("feed_id"))
    )


def headlines_by_route(feeds: DataFrame, terms: dict[str, list[str]]) -> DataFrame:
    """``feed_id, fetched_at, news`` of well-formed feeds; ``news`` maps each route to the headlines that match its ``terms``."""
    parsed = feeds.select("feed_id", "fetched_at", NW.feed_items(F.col("xml")).alias("items")).where("items IS NOT NULL AND fetched_at IS NOT NULL")

    def headlines(words: list[str]):
        return F.transform(
            NW.matching_items(F.col("items"), words),
            lambda item, i: F.struct(F.lit("news"), (i + 1).cast("int"), item.getField("title"), F.lit(None).cast("double")),
        ).cast(ITEMS)

    news = F.create_map(*[c for route, words in terms.items() for c in (F.lit(route), headlines(words))])
    return parsed.select("feed_id", "fetched_at", news.alias("news"))


def answer_question_log(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Answer every logged question as the assistant does, but for the whole log.

    A data question with a route gets that ranking's rows. A question that asks
    for news gets headlines of the newest well-formed feed fetched by the time
    it was asked: those that name teams of its ranking, or the first ones. One
    row per question and item; a question with nothing to show keeps one row
    with NULL item.

    The rankings have at most 20 rows each and are collected.
    """
    questions = T.label_and_route(_questions(spark, tables_dir), "asked_at")
    if as_of is None:
        as_of = A.close_of_newest_hour(read_table(spark, tables_dir, "fact_market_snapshot")) or dt.datetime(1970, 1, 1)
    found = {route: (report(spark, tables_dir, as_of=as_of).collect(), value) for route, (report, value) in ROUTE_REPORTS.items()}
    found["most_active_markets"] = rankings.most_active_markets(spark, tables_dir).collect(), None
    answers, terms = [], {"": []}
    for route, (rows, value) in found.items():
        texts = [[r["title"], *([r["outcome_label"]] if "outcome_label" in r else [])] for r in rows]
        items = [("ranking", i, " / ".join(filter(None, t)) or None, r[value] if value else None) for i, (t, r) in enumerate(zip(texts, rows, strict=True), 1)]
        answers.append((route, items))
        terms[route] = terms_of_titles(spark, [x for t in texts for x in t])
    ranked = spark.createDataFrame(answers, f"answer_route string, ranked {ITEMS}")

    news = headlines_by_route(read_table(spark, tables_dir, "news_feeds"), terms)
    route = F.when(F.col("label") == "data", F.col("route"))
    no_items = F.array().cast(ITEMS)
    items = F.concat(
        F.coalesce("ranked", no_items),
        F.coalesce(F.when(F.col("wants_news"), F.try_element_at("news", F.coalesce(route, F.lit("")))), no_items),
    )
    return (
        questions.join(F.broadcast(ranked), route == F.col("answer_route"), "left")
        .join(newest_feeds(questions, news), "asked_at", "left")
        .join(news.drop("fetched_at"), "feed_id", "left")
        .select("question_id", "label", "wants_news", "route", F.explode_outer(items).alias("item"))
        .select("question_id", "label", "wants_news", "route", "item.*")
    )


def answer_team_odds(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Answer questions that name a team with its current prices, which no fixed ranking holds."""
    prices, outcomes, facts = (read_table(spark, tables_dir, n) for n in ("fact_outcome_snapshot", "dim_outcome", "fact_market_snapshot"))
    return teams.answer_team_odds(_questions(spark, tables_dir), teams.team_quotes(outcomes, prices, facts, k))


def news_and_price_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily price moves of teams beside the number of headlines about them, to see whether they go together."""
    prepare_session(spark)
    return teams.news_and_price_moves(*(read_table(spark, tables_dir, n) for n in ("fact_outcome_snapshot", "dim_outcome", "news_feeds")))


def prices_around_headlines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each headline with the last price of its teams before it and the first one after, to see how markets react."""
    prepare_session(spark)
    return teams.prices_around_headlines(*(read_table(spark, tables_dir, n) for n in ("news_feeds", "dim_outcome", "fact_outcome_snapshot")))


def team_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every team named in headlines, questions and market texts, so that these can be joined by team."""
    prepare_session(spark)
    return teams.team_mentions(*(read_table(spark, tables_dir, n) for n in ("dim_outcome", "dim_market", "news_feeds", "questions")))


def learn_question_intent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learn askers' intents from the labelled questions and predict every
    question's intent, including those no fixed rule routes.

    Training uses labelled questions outside the held-out fold; the held-out
    labels are only for measuring accuracy.
    """
    questions = _questions(spark, tables_dir)
    train, _ = I.holdout_split(questions)
    model = I.fit_intent_model(train)
    return I.predict_intent(model, questions)


# Reference SQL (DuckDB dialect, tables as views under their names).

ROUTE_QUESTIONS_SQL = """
WITH q AS (SELECT question_id, lower(coalesce(question, '')) AS q FROM questions),
f AS (
  SELECT question_id, q,
         (q LIKE '%24%' OR q LIKE '%últim%' OR q LIKE '%ultim%') AS day,
         (q LIKE '%semana%' OR q LIKE '%7%') AS week,
         (q LIKE '%liquidez%' OR q LIKE '%liquidity%') AND (q LIKE '%cambio%' OR q LIKE '%change%') AS liq
  FROM q
)
SELECT question_id,
  CASE WHEN q LIKE '%volumen%' AND day THEN 'top_volume_24h'
       WHEN q LIKE '%volumen%' AND (q LIKE '%más%' OR q LIKE '%mas%') AND NOT day AND NOT week THEN 'top_volume_default'
       WHEN q LIKE '%volumen%' AND week THEN 'top_volume_7d'
       WHEN q LIKE '%prob%' AND day THEN 'top_probability_change_24h'
       WHEN liq AND day THEN 'top_liquidity_change_24h'
       WHEN liq AND week THEN 'top_liquidity_change_7d'
       WHEN q LIKE '%más activo%' OR q LIKE '%mas activo%' OR regexp_matches(q, '\\bactivos actualmente\\b') THEN 'most_active_markets'
  END AS route
FROM f
"""

TAG_QUESTION_TOPICS_SQL = """
WITH q AS (SELECT question_id, lower(coalesce(question, '')) AS q FROM questions)
SELECT question_id,
  CASE WHEN q LIKE '%más activo%' OR q LIKE '%mas activo%' OR q LIKE '%activos actualmente%'
            OR regexp_matches(q, 'mercados? (más )?activos') THEN 'active'
       WHEN (q LIKE '%liquidez%' OR q LIKE '%liquidity%') AND (q LIKE '%cambio%' OR q LIKE '%change%')
            AND (q LIKE '%24%' OR q LIKE '%últim%' OR q LIKE '%ultim%' OR q LIKE '%semana%' OR q LIKE '%7%') THEN 'liquidity_change'
       WHEN regexp_matches(q, '\\bvolumen\\b|\\bvolume\\b') THEN 'volume'
  END AS topic
FROM q
"""

ANSWER_TEAM_ODDS_SQL = """
WITH teams AS (
  SELECT DISTINCT lower(regexp_replace(outcome_label, '^\\s+|\\s+$', '', 'g')) AS team, outcome_id, market_id FROM dim_outcome
),
newest AS (
  SELECT outcome_id, probability FROM fact_outcome_snapshot WHERE probability IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY outcome_id ORDER BY snapshot_ts DESC, extracted_at DESC NULLS LAST) = 1
),
quotes AS (
  SELECT team, market_id, outcome_id, probability, row_number() OVER (PARTITION BY team ORDER BY volume DESC NULLS LAST, outcome_id) AS rank
  FROM teams JOIN newest USING (outcome_id)
  LEFT JOIN (SELECT market_id, max(volume) AS volume FROM fact_market_snapshot GROUP BY market_id) USING (market_id)
  WHERE team NOT IN ('', 'yes', 'no', 'over', 'under')
)
SELECT question_id, team, CAST(rank AS INTEGER) AS rank, market_id, outcome_id, CAST(probability AS DOUBLE) AS probability
FROM questions JOIN quotes ON contains(lower(question), team) WHERE rank <= 5
"""
