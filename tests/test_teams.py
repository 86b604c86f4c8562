"""Teams in questions and headlines, and the whole hourly job, on small tables made up here."""

import datetime as dt
import itertools
import json
import math
import random
import re

from pyspark.sql import functions as F

from snaplake.operators import ratings, teams
from snaplake.plans.ingest import hourly_cycle
from snaplake.schemas import WAREHOUSE_TABLES
from snaplake.sources.warehouse import Warehouse


def at(hour, minute=0):
    return dt.datetime(2026, 3, 1, hour, minute)


def test_mentions_equal_a_comparison_of_all_pairs(spark):
    texts = ["", None, "Odds for ÉCLAIR or bravo?", "bravobravo", "a", "xx g2 y", "100% [sure]"]
    names = ["bravo", "éclair", "g2", "a", "rav", "100%", "[sure]", "bravos"]
    got = teams.mentions(
        spark.createDataFrame(list(enumerate(texts)), "id int, text string"), "text", spark.createDataFrame([(n,) for n in names], "name string")
    )
    want = sorted((i, n) for i, t in enumerate(texts) for n in names if t and n in t.lower())
    assert sorted((r.id, r.name) for r in got.collect()) == want


def test_price_moves_and_headlines(spark):
    prices = spark.createDataFrame(
        [
            ("m:0", at(3), "b", 0.5), ("m:0", at(3), None, 0.4), ("m:0", at(9), "a", 0.7), ("m:0", at(11), "a", None),
            ("m:1", at(3), "a", 0.1), ("n:0", at(3), "a", 0.1),
        ],
        "outcome_id string, snapshot_ts timestamp, extracted_at string, probability double",
    )
    outcomes = spark.createDataFrame([("m:0", "m", " Polar Tide\t"), ("m:1", "m", "YES")], "outcome_id string, market_id string, outcome_label string")
    item = "<item><title>{}</title><link>{}</link><pubDate>{}</pubDate></item>"
    day = "Sun, 01 Mar 2026 10:15:00 +0000"
    items = [
        ("POLAR TIDE win", "a", day), ("POLAR TIDE win", "a", day), ("polar tide lose", "b", "Mon, 02 Mar 2026 00:30:00 +0100"),
        ("Polar Tide", "c", "yesterday"), ("Polar Tide", "d", "Mon, 02 Mar 2026 00:30:00 +0000"), ("Polar", "e", day),
    ]
    xml = "<rss><channel>" + "".join(item.format(*x) for x in items) + "</channel></rss>"
    feeds = spark.createDataFrame([(1, xml), (2, xml), (3, "<rss><chan")], "feed_id long, xml string")
    rows = teams.news_and_price_moves(prices, outcomes, feeds).collect()
    assert [(r.outcome_id, r.day, r.team, r.open_price, r.close_price, round(r.price_change, 6), r.headlines) for r in rows] == [
        ("m:0", dt.date(2026, 3, 1), "Polar Tide", 0.5, 0.7, 0.2, 2)
    ]


def test_hourly_cycle_goes_on_with_what_it_finds(spark, scratch):
    def pages(*runs):
        record = {"title": "csgo: A vs B", "active": True, "outcomes": ["A", "B"], "outcomePrices": [0.4, 0.6]}
        rows = [(i, i, at(h, m), 0, json.dumps([record | {"id": k, "volume": v} for k, v in found])) for i, h, m, found in runs]
        return spark.createDataFrame(rows, "page_id long, run_id long, fetched_at timestamp, page_no int, body string")

    def volumes():
        return {(r.snapshot_ts.hour, r.market_id): int(r.volume) for r in warehouse.read("fact_market_snapshot").collect()}

    def cycle(*runs):
        return hourly_cycle(spark, pages(*runs), f"{scratch}/lake", f"{scratch}/manifest", warehouse)

    warehouse = Warehouse(spark, f"{scratch}/warehouse")
    assert [r.rows for r in cycle((1, 1, 0, [])).collect()] == [0]
    assert volumes() == {}
    cycle((3, 2, 40, [("x", 30)]), (2, 2, 5, [("x", 20), ("y", 5)]))
    assert volumes() == {(2, "x"): 30, (2, "y"): 5}
    cycle((4, 2, 20, [("x", 25)]), (5, 3, 0, [("y", 6)]))  # a late run doesn't replace newer values
    assert volumes() == {(2, "x"): 30, (2, "y"): 5, (3, "y"): 6}
    stored = {n: sorted(map(repr, warehouse.read(n).collect())) for n in WAREHOUSE_TABLES}
    warehouse.load(spark.read.parquet(f"{scratch}/lake").withColumn("_dt", F.col("_dt").cast("string")))
    assert {n: sorted(map(repr, warehouse.read(n).collect())) for n in WAREHOUSE_TABLES} == stored
    assert spark.read.parquet(f"{scratch}/manifest").count() == 5


def test_few_texts_are_compared_with_a_name(spark):
    """Names share their beginnings with most texts, but their rarest characters with few."""
    texts = [f"iron match {i} of the day" for i in range(300)] + ["iron wolves win", "the iron wolf"]
    names = spark.createDataFrame([("iron wolves",), ("iron z",)], "name string")
    found = teams.mention_candidates(spark.createDataFrame([(t,) for t in texts], "text string"), names)
    assert [tuple(x) for x in found.collect()] == [("iron wolves win", "iron wolves")]


def test_runs_of_characters_are_not_broadcast(spark, scratch):
    """They take far more room than the texts, which Spark judges them by."""
    spark.createDataFrame([(f"match {i} of iron wolves",) for i in range(300)], "text string").write.parquet(f"{scratch}/texts")
    spark.createDataFrame([(f"wolves{i}",) for i in range(400)] + [("iron wolves",)], "name string").write.parquet(f"{scratch}/names")
    found = teams.mentions(*(spark.read.parquet(f"{scratch}/texts"), "text", spark.read.parquet(f"{scratch}/names")))
    assert len(found.collect()) == 300
    final = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    lines = [(re.search(r"[^\s:+-]", x).start(), x) for x in final.splitlines() if x.strip(" :+-")]
    collected = []
    for i, (depth, line) in enumerate(lines):
        if "BroadcastExchange" in line:
            below = itertools.takewhile(lambda x: x[0] > depth and "ShuffleQueryStage" not in x[1], lines[i + 1 :])
            collected.append(" ".join(x for _, x in below))
    assert collected and not any(re.search(r"Generate .*\[text#", x) for x in collected)


def test_headlines_are_not_shuffled_once_per_outcome(spark):
    feeds = spark.createDataFrame([], "feed_id long, xml string")
    outcomes = spark.createDataFrame([], "outcome_id string, market_id string, outcome_label string")
    prices = spark.createDataFrame([], "outcome_id string, snapshot_ts timestamp, extracted_at string, probability double")
    plan = teams.prices_around_headlines(feeds, outcomes, prices)._jdf.queryExecution().executedPlan().toString().splitlines()
    shuffled = [rows for exchange, rows in zip(plan, plan[1:]) if " Exchange " in exchange]
    assert any("title#" in x for x in shuffled) and not any("title#" in x and "outcome_id#" in x for x in shuffled)


def test_prices_around_headlines_equal_a_comparison_of_all_pairs(spark):
    made = random.Random(3)
    outcomes = [("m:0", "m", " Polar Tide\t"), ("m:1", "m", "Bravo"), ("n:0", "n", "YES"), ("n:1", "n", "bravo"), ("o:0", "o", None)]
    prices = [(made.choice(outcomes)[0], at(made.randrange(24)), made.choice(["a", "b", None]), made.choice([None, 0.1, 0.5, 0.9])) for _ in range(60)]
    item = "<item><title>{}</title><link>x</link><pubDate>Sun, 01 Mar 2026 {:02}:{:02}:00 +0000</pubDate></item>"
    headlines = [(made.choice(["POLAR TIDE beat Bravo", "Bravo lose", "yes", "Other news"]), made.randrange(24), made.choice([0, 0, 30])) for _ in range(30)]
    xml = "<rss><channel>" + "".join(item.format(*x) for x in headlines) + "</channel></rss>"
    got = teams.prices_around_headlines(
        spark.createDataFrame([(1, xml), (2, xml)], "feed_id long, xml string"),
        spark.createDataFrame(outcomes, "outcome_id string, market_id string, outcome_label string"),
        spark.createDataFrame(prices, "outcome_id string, snapshot_ts timestamp, extracted_at string, probability double"),
    )
    want = set()
    for title, hour, minute in headlines:
        for outcome, _, label in outcomes:
            name = (label or "").strip().lower()
            known = {}
            for _, ts, extracted, p in sorted((x for x in prices if x[0] == outcome and x[3]), key=lambda x: (x[2] or "", x[3])):
                known[ts] = p
            before = [ts for ts in known if ts + dt.timedelta(hours=1) <= at(hour, minute)]
            after = [ts for ts in known if ts >= at(hour, minute)]
            if name not in ("", "yes") and name in title.lower() and before and after:
                want.add((title, "x", at(hour, minute), outcome, max(before), known[max(before)], min(after), known[min(after)]))
    assert want and sorted(map(tuple, got.collect())) == sorted(want)


def test_team_mentions_equal_a_comparison_of_all_pairs(spark):
    outcomes = spark.createDataFrame([("m:0", "m", " Bravo"), ("m:1", "m", "G2"), ("m:2", "m", "No"), ("m:3", "m", "")], "outcome_id string, market_id string, outcome_label string")
    markets = spark.createDataFrame([("m", "BRAVO v x", "bravo?"), ("n", None, "no g2"), ("o", None, None)], "market_id string, title string, question string")
    feeds = spark.createDataFrame([(7, "<rss><channel><item><title>none</title></item><item><title>ng2x</title></item></channel></rss>")], "feed_id long, xml string")
    questions = spark.createDataFrame([(1, "Bravo or G2"), (2, None)], "question_id long, question string")
    got = sorted(map(tuple, teams.team_mentions(outcomes, markets, feeds, questions).collect()))
    assert got == [("headline", "7:1", "g2"), ("market", "m", "bravo"), ("market", "n", "g2"), ("question", "1", "bravo"), ("question", "1", "g2")]


def test_ratings_are_the_minimum(spark):
    """The slope of the sum that ratings minimise is zero for every team."""
    made = random.Random(8)
    names = ["a", "b", "c", "d", "e"]
    pairs = [sorted(made.sample(names[:4], 2)) for _ in range(40)] + [["d", "e"]]
    odds = [(a, b, made.random()) for a, b in pairs]
    got = {x.team: x for x in ratings.team_ratings(spark.createDataFrame(odds, "a string, b string, share double")).collect()}
    for team in names:
        r = {k: math.log(v.strength) for k, v in got.items()}
        slope = 2 * 0.05 * r[team]
        for a, b, share in odds:
            expected = 1 / (1 + math.exp(r[b] - r[a]))
            slope += (expected - share) * ((team == a) - (team == b))
        assert abs(slope) < 1e-3
        assert got[team].matches == sum(team in x[:2] for x in odds)


def test_odds_need_two_teams_with_prices(spark):
    labels = {"m": ["A", " b "], "n": ["A", "a"], "o": ["A", "Yes"], "p": ["A", "B", "C"], "q": ["A", "C"], "r": ["B", "C"]}
    outcomes = [(f"{m}:{i}", m, x) for m, own in labels.items() for i, x in enumerate(own)]
    prices = [(o, at(1), "a", 0.6 if o.endswith("0") else 0.2) for o, _, _ in outcomes if o != "q:1"]
    prices += [("m:0", at(2), None, 0.9), ("m:0", at(2), "a", 0.3), ("m:0", at(3), "b", None), ("r:0", at(2), "a", 0.0), ("r:1", at(2), "a", 0.0)]
    got = ratings.match_odds(
        spark.createDataFrame(outcomes, "outcome_id string, market_id string, outcome_label string"),
        spark.createDataFrame(prices, "outcome_id string, snapshot_ts timestamp, extracted_at string, probability double"),
    ).collect()
    assert [(x.a, x.b, round(x.share, 6)) for x in got] == [("a", "b", 0.6)]
