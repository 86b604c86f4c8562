"""Teams behind market outcomes: who is named in a text, at what price, and how that price moves."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snaplake.operators.news import parse_rss

#: Outcome labels that name no team.
NO_TEAMS = ("yes", "no", "over", "under")
#: Names are looked up by this many of their characters.
GRAM = 3
ALL_ITEMS = 1 << 30


def team_outcomes(outcomes: DataFrame) -> DataFrame:
    """``outcome_id, market_id, team`` of the outcomes that name a team, without white space around it."""
    team = F.regexp_replace("outcome_label", r"(?U)^\s+|\s+$", "")
    named = outcomes.select("outcome_id", "market_id", team.alias("team")).where("team <> ''")
    return named.where(~F.lower("team").isin(*NO_TEAMS)).distinct()


def _grams(text: Column, sizes: list[int]) -> Column:
    """All distinct runs of so many characters in ``text``."""

    def of(size: int) -> Column:
        starts = F.when(F.length(text) >= size, F.sequence(F.lit(1), F.length(text) - (size - 1)))
        return F.coalesce(F.transform(starts, lambda i: F.substring(text, i, F.lit(size))), F.array().cast("array<string>"))

    return F.array_distinct(F.concat(*[of(size) for size in sizes]))


def mention_candidates(texts: DataFrame, names: DataFrame) -> DataFrame:
    """``text, name``: texts that hold the rarest three characters of a name.

    How rare characters are is counted in ``texts``. Only these few pairs need
    to be compared. A name that has characters no text has gives none.
    """
    lengths = names.select(F.least(F.length("name"), F.lit(GRAM)).alias("n")).where("n > 0").distinct()
    sizes = sorted(x.n for x in lengths.collect()) or [GRAM]
    in_texts = texts.select("text", F.explode(_grams(F.col("text"), sizes)).alias("gram"))
    own = F.filter(_grams(F.col("name"), sizes), lambda x: F.length(x) == F.least(F.length("name"), F.lit(GRAM)))
    in_names = names.select("name", F.explode(own).alias("gram"))

    def among(grams: DataFrame) -> DataFrame:
        # There are only so many different runs of three characters.
        return in_texts.join(F.broadcast(grams.select("gram").distinct()), "gram", "left_semi")

    counts = among(in_names).groupBy("gram").agg(F.count("*").alias("texts"))
    rarest = in_names.join(counts, "gram", "left").groupBy("name").agg(F.min(F.struct(F.coalesce("texts", F.lit(0)), "gram"))["gram"].alias("gram"))
    # Spark takes exploded rows to be as small as the texts, and would broadcast them all.
    return among(rarest).join(rarest.hint("merge"), "gram").select("text", "name")


def mentions(texts: DataFrame, text: str, names: DataFrame) -> DataFrame:
    """Each of ``texts`` with each of ``names`` (``name``, lower-case) that its column ``text`` contains, ignoring case.

    Names may stand anywhere, also within words. Equal texts are searched once.
    A NULL text contains nothing.
    """
    low = F.lower(F.col(text))
    distinct = texts.select(low.alias("text")).where("text <> ''").distinct()
    found = mention_candidates(distinct, names.select("name").distinct()).where(F.contains("text", "name"))
    # Texts that repeat take little room in files, by which Spark would choose to broadcast them.
    found = found.withColumnRenamed("text", "_low").hint("merge")
    return texts.withColumn("_low", low).join(found, "_low").drop("_low").join(names, "name")


def team_quotes(outcomes: DataFrame, prices: DataFrame, facts: DataFrame, k: int = 5) -> DataFrame:
    """``name, quotes`` per team: current prices in its ``k`` markets of most volume.

    Outcomes that never had a price are left out. ``quotes`` holds ``rank,
    market_id, outcome_id, probability``.
    """
    newest = (
        prices.where("probability IS NOT NULL")
        .groupBy("outcome_id")
        .agg(F.max_by("probability", F.struct("snapshot_ts", "extracted_at")).cast("double").alias("probability"))
    )
    volumes = facts.groupBy("market_id").agg(F.max("volume").alias("volume"))
    ranking = Window.partitionBy("name").orderBy(F.col("volume").desc_nulls_last(), "outcome_id")
    return (
        team_outcomes(outcomes)
        .select(F.lower("team").alias("name"), "outcome_id", "market_id")
        .distinct()
        .join(newest, "outcome_id")
        .join(volumes, "market_id", "left")
        .withColumn("rank", F.row_number().over(ranking))
        .where(F.col("rank") <= k)
        .groupBy("name")
        .agg(F.sort_array(F.collect_list(F.struct("rank", "market_id", "outcome_id", "probability"))).alias("quotes"))
    )


def answer_team_odds(questions: DataFrame, quotes: DataFrame) -> DataFrame:
    """The quotes of every team that a question names: a row per question, team and rank."""
    asked = mentions(questions.select("question_id", "question"), "question", quotes)
    return asked.select("question_id", F.col("name").alias("team"), F.inline("quotes")).select(
        "question_id", "team", "rank", "market_id", "outcome_id", "probability"
    )


def published_at(text: Column) -> Column:
    """The instant of an RSS date such as ``Sat, 28 Mar 2026 10:15:00 +0000``; NULL for other text."""
    day = F.regexp_extract(text, r"^[A-Z][a-z]{2}, (\d{2} [A-Z][a-z]{2} \d{4} \d{2}:\d{2}:\d{2} [+-]\d{4})$", 1)
    return F.try_to_timestamp(F.nullif(day, F.lit("")), F.lit("dd MMM yyyy HH:mm:ss xx"))


def headlines_per_day(feeds: DataFrame, names: DataFrame) -> DataFrame:
    """``name, day, headlines``: news items published that day whose title names ``name``.

    Feeds repeat items; those with equal title, address and date count once.
    """
    items = parse_rss(feeds, max_items=ALL_ITEMS).select("title", "url", "published").distinct()
    dated = items.withColumn("day", F.to_date(published_at(F.col("published")))).where("day IS NOT NULL")
    return mentions(dated, "title", names).groupBy("name", "day").agg(F.count("*").alias("headlines"))


def news_and_price_moves(prices: DataFrame, outcomes: DataFrame, feeds: DataFrame) -> DataFrame:
    """Per team outcome and day: first and last price, their difference and the headlines that name the team."""
    time = F.unix_micros("snapshot_ts")
    daily = (
        prices.where("probability IS NOT NULL")
        .groupBy("outcome_id", F.to_date("snapshot_ts").alias("day"))
        .agg(
            F.max_by("probability", F.struct(-time, "extracted_at")).alias("open"),
            F.max_by("probability", F.struct(time, "extracted_at")).alias("close"),
        )
    )
    teams = team_outcomes(outcomes).select("outcome_id", "team", F.lower("team").alias("name"))
    news = headlines_per_day(feeds, teams.select("name").distinct())
    return (
        daily.join(teams, "outcome_id")
        .join(news, ["name", "day"], "left")
        .select(
            "outcome_id",
            "day",
            "team",
            F.col("open").cast("double").alias("open_price"),
            F.col("close").cast("double").alias("close_price"),
            (F.col("close") - F.col("open")).cast("double").alias("price_change"),
            F.coalesce("headlines", F.lit(0)).cast("long").alias("headlines"),
        )
    )


def news_items(feeds: DataFrame) -> DataFrame:
    """``title, url, published_at`` of all dated news items; feeds repeat items, which count once."""
    items = parse_rss(feeds, max_items=ALL_ITEMS).select("title", "url", published_at(F.col("published")).alias("published_at"))
    return items.where("published_at IS NOT NULL").distinct()


def hourly_prices(prices: DataFrame) -> DataFrame:
    """``outcome_id, snapshot_ts, price``: one price an hour; of repeated rows that with the greatest ``extracted_at``."""
    newest = F.max(F.struct("extracted_at", "probability"))["probability"]
    known = prices.where("probability IS NOT NULL")
    return known.groupBy("outcome_id", "snapshot_ts").agg(newest.cast("double").alias("price"))


def nearest(points: DataFrame, series: DataFrame, key: str, at: str, time: str) -> DataFrame:
    """As-of join: for each ``key, at`` of ``points``, the last row of ``series`` up to then and the first from then on.

    They are the structs ``before`` and ``after`` of ``series``'s columns, NULL
    if there is none. Rows are compared by ``time`` within their ``key``, in one
    sorted pass over both tables.
    """
    rows = series.select(key, F.col(time).alias(at), F.struct(*[c for c in series.columns if c != key]).alias("_row"), F.lit(False).alias("_point"))
    both = rows.unionByName(points.select(key, at, F.lit(True).alias("_point")).distinct(), allowMissingColumns=True)
    in_order = Window.partitionBy(key).orderBy(at)
    before = F.last("_row", ignorenulls=True).over(in_order.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    after = F.first("_row", ignorenulls=True).over(in_order.rangeBetween(Window.currentRow, Window.unboundedFollowing))
    return both.select(key, at, "_point", before.alias("before"), after.alias("after")).where("_point").drop("_point")


def prices_around_hours(prices: DataFrame) -> DataFrame:
    """``outcome_id, last_hour, before, next, later``: the newest price up to each hour and the two that follow it.

    Prices are structs of ``snapshot_ts`` and ``price``. There is a row for every
    hour from an outcome's first price until its last one.
    """
    in_order = Window.partitionBy("outcome_id").orderBy("snapshot_ts")
    price, step = F.struct("snapshot_ts", "price"), F.expr("INTERVAL 1 HOUR")
    followed = hourly_prices(prices).select(
        "outcome_id", price.alias("before"), F.lead(price).over(in_order).alias("next"), F.lead(price, 2).over(in_order).alias("later")
    )

    def full_hour(time: str) -> Column:
        return F.date_trunc("hour", F.col(time) + F.expr("INTERVAL 1 HOUR - INTERVAL 1 MICROSECOND"))

    first, last = full_hour("before.snapshot_ts"), full_hour("next.snapshot_ts") - step
    hours = F.when(first <= last, F.sequence(first, last, step))
    return followed.select("outcome_id", F.explode(hours).alias("last_hour"), "before", "next", "later")


def prices_around_headlines(feeds: DataFrame, outcomes: DataFrame, prices: DataFrame) -> DataFrame:
    """Each headline and outcome whose team it names, with the last price before and the first one after.

    A price was taken at some time within its hour. So the hour before must
    have ended when the headline was published, and the hour after begins then
    or later. Headlines without both prices are left out.

    A team has many outcomes, so headlines meet them only in the last join,
    whose rows are the result and aren't shuffled again.
    """
    teams = team_outcomes(outcomes).select("outcome_id", F.lower("team").alias("name"))
    named = mentions(news_items(feeds), "title", teams.select("name").distinct())
    named = named.withColumn("last_hour", F.date_trunc("hour", "published_at") - F.expr("INTERVAL 1 HOUR"))
    after = F.when(F.col("next.snapshot_ts") >= F.col("published_at"), F.col("next")).otherwise(F.col("later"))
    return (
        named.join(prices_around_hours(prices).join(teams, "outcome_id"), ["name", "last_hour"])
        .withColumn("after", after)
        .where("after IS NOT NULL")
        .select(
            "title",
            "url",
            "published_at",
            "outcome_id",
            F.col("before.snapshot_ts").alias("before_ts"),
            F.col("before.price").alias("price_before"),
            F.col("after.snapshot_ts").alias("after_ts"),
            F.col("after.price").alias("price_after"),
        )
    )


def team_mentions(outcomes: DataFrame, markets: DataFrame, feeds: DataFrame, questions: DataFrame) -> DataFrame:
    """``source, text_id, team``: every team named in a headline, a question or a market's title or question."""
    names = team_outcomes(outcomes).select(F.lower("team").alias("name")).distinct()

    def texts(df: DataFrame, source: str, text_id: str, text: str) -> DataFrame:
        return df.select(F.lit(source).alias("source"), F.expr(text_id).cast("string").alias("text_id"), F.col(text).alias("words"))

    everything = (
        texts(parse_rss(feeds, max_items=ALL_ITEMS), "headline", "concat(feed_id, ':', pos)", "title")
        .union(texts(questions, "question", "question_id", "question"))
        .union(texts(markets, "market", "market_id", "title"))
        .union(texts(markets, "market", "market_id", "question"))
    )
    return mentions(everything, "words", names).select("source", "text_id", F.col("name").alias("team")).distinct()
