"""Page ingest, in one go and as a stream, and the answered question log, on small tables made up here."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from snaplake.operators.intent import accuracy, holdout_split
from snaplake.plans import assistant
from snaplake.plans.ingest import ingest_snapshot
from snaplake.sources.lake import column_names, evolve_schema, read_lake, read_manifest
from snaplake.sources.tables import read_table

PAGES = "page_id long, run_id long, fetched_at timestamp, page_no int, body string"


def record(i, **more):
    return {"id": str(i), "title": "CSGO: A vs B", **more}


def made_up_pages(spark):
    start = dt.datetime(2026, 3, 1, 10, 5)
    odd = {"a.b": 1, "pos": "p", "Title": "T", "it's": [1], "_dt": "x", "run_id": 7}
    bodies = [
        (1, [record(1, **odd), record(2)]),
        (1, [record(3)]),
        (2, [{"id": "9", "title": "other"}]),
        (3, {"data": [record(4, closed=True), record(5)]}),
    ]
    rows = [(i, run, start + dt.timedelta(hours=run, seconds=i), i, json.dumps(body)) for i, (run, body) in enumerate(bodies)]
    rows.append((9, 3, start + dt.timedelta(hours=3, seconds=9), 9, '[{"id": 1, "id": 6, "title": "csgo"}, {"id": 7, "title": "csgo", "n": NaN}]'))
    return spark.createDataFrame(rows, PAGES)


def test_ingest_twice_doubles_rows_and_marks_each_run_once_more(spark, scratch):
    pages, paths = made_up_pages(spark), (f"{scratch}/lake", f"{scratch}/manifest")
    for times in (1, 2):
        report = ingest_snapshot(spark, pages, *paths).orderBy("run_id").collect()
        assert [(r.run_id, r._hour, r.rows) for r in report] == [(1, 11, 3), (2, 12, 0), (3, 13, 3)]
        lake = read_lake(spark, paths[0])
        assert lake.count() == 6 * times and read_manifest(spark, paths[1]).count() == 3 * times
    assert {"a.b", "pos", "title", "run_id", "it's"} <= set(lake.columns) or {"a.b", "pos", "Title", "run_id", "it's"} <= set(lake.columns)
    first = lake.where("id = '1'").first().asDict()
    names = column_names(["title", "Title"], [])
    assert (first["a.b"], first["pos"], first["it's"], first["_dt"]) == ("1", "p", "[1]", "2026-03-01")
    assert (first[names["title"]], first[names["Title"]]) == ("CSGO: A vs B", "T")
    assert sorted(r._seq for r in lake.where("_hour = 11").select("_seq").distinct().collect()) == [0, 1, 2]


def test_case_variants_keep_their_columns():
    first = column_names(["title", "Title"], [])
    assert len({x.lower() for x in first.values()}) == 2
    assert column_names(["Title", "title"], list(first.values())) == first
    assert column_names(["title"], ["title", "id"]) == {"title": "title"}


def test_each_question_gets_the_news_of_its_time(spark):
    def feed(*titles):
        return "<rss><channel>" + "".join(f"<item><title>{t}</title></item>" for t in titles) + "</channel></rss>"

    day = dt.datetime(2026, 3, 1)
    feeds = spark.createDataFrame(
        [(1, day, feed("Old", "Polar Tide win")), (2, day + dt.timedelta(days=2), feed("New")), (3, day + dt.timedelta(days=3), "<rss><chan")],
        "feed_id long, fetched_at timestamp, xml string",
    )
    news = assistant.headlines_by_route(feeds, {"": [], "r": ["Polar Tide"]})
    titles = {r.feed_id: {k: [x.item_title for x in v] for k, v in r.news.items()} for r in news.collect()}
    assert titles == {1: {"": ["Old", "Polar Tide win"], "r": ["Polar Tide win"]}, 2: {"": ["New"], "r": ["New"]}}
    # Before any feed, at a fetch, within its hour, days later, and just before and after the next fetch.
    hours = {-1: None, 0: 1, 0.5: 1, 30: 1, 47.999: 1, 48: 2, 200: 2}
    asked = spark.createDataFrame([(day + dt.timedelta(hours=h),) for h in hours] * 2, "asked_at timestamp")
    got = {(r.asked_at - day) / dt.timedelta(hours=1): r.feed_id for r in assistant.newest_feeds(asked, news).collect()}
    assert got == pytest.approx(hours)
    assert assistant.terms_of_titles(spark, ["Polar Tide", None, "Iron Wolves"]) == ["Polar Tide", "Iron Wolves"]


def test_a_batch_keeps_the_table_columns_and_adds_its_own(spark):
    table = spark.createDataFrame([("1", 2.0)], "id string, price double")
    batch = spark.createDataFrame([(7, "x", "y")], "id int, tags string, Price_2 string")
    got = evolve_schema(batch, table)
    assert got.dtypes == [("id", "string"), ("price", "double"), ("tags", "string"), ("Price_2", "string")]
    assert tuple(got.first()) == ("7", None, "x", "y") and evolve_schema(batch, None) is batch


def test_intents_are_learned_from_texts_alone(spark, sf001):
    questions = read_table(spark, sf001, "questions")
    predicted = assistant.learn_question_intent(spark, sf001)
    texts = predicted.join(questions.select("question_id", "question"), "question_id").groupBy("question").agg(F.countDistinct("intent").alias("n"))
    assert predicted.count() == questions.count() and texts.where("n <> 1").isEmpty()
    assert accuracy(predicted, holdout_split(questions)[1]) >= 0.85
