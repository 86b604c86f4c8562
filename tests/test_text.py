"""Question labels, routes, topics, team terms and news matching."""

from pyspark.sql import functions as F
from snaplake.operators import text as T

QUESTIONS = [
    ("VOLUMEN semana 12", "data", False, "top_volume_7d"),
    ("is prob up since 24h?", "data", False, "top_probability_change_24h"),
    ("mas activo ahora", "data", False, "most_active_markets"),
    ("volumen ultimo dia", "data", False, "top_volume_24h"),
    ("liquidez baja", "data", False, None),
    ("volumen de la última semana", "data", False, "top_volume_24h"),
    ("¿Cuál tiene más volumen?", "data", False, "top_volume_default"),
    ("liquidity change 24h", "data", False, "top_liquidity_change_24h"),
    ("cambio de liquidez esta semana", "data", False, "top_liquidity_change_7d"),
    ("top volume 24h", "data", False, None),
    ("noticias y volumen 24h", "data", True, "top_volume_24h"),
    ("noticias de hoy", "news_only", True, None),
    ("¡Hola!", "chitchat", False, None),
    ("", "chitchat", False, None),
    (None, "chitchat", False, None),
    ("hola, ¿cómo estás?", "chitchat", False, None),
    ("hi show me markets", "data", False, None),
]


def test_classify_and_route(spark):
    df = spark.createDataFrame([(i, q) for i, (q, *_rest) in enumerate(QUESTIONS)], "question_id long, question string")
    labels = {r.question_id: (r.label, r.wants_news) for r in T.classify_questions(df).collect()}
    routes = {r.question_id: r.route for r in T.route_questions(df).collect()}
    for i, (q, label, news, route) in enumerate(QUESTIONS):
        assert labels[i] == (label, news), q
        assert routes[i] == route, q


def test_topics_are_looser_than_routes(spark):
    df = spark.createDataFrame(
        [(0, "top volume 24h"), (1, "mercados activos"), (2, "cambio de liquidez 7 dias"), (3, "volumenes")],
        "question_id long, question string",
    )
    got = {r.question_id: r.topic for r in T.tag_question_topics(df).collect()}
    assert got == {0: "volume", 1: "active", 2: "liquidity_change", 3: None}


def _terms(spark, title, question=None, **kw):
    df = spark.createDataFrame([("m", title, question)], "market_id string, title string, question string")
    return [r.term for r in T.extract_team_terms(df, **kw).orderBy("term_pos").collect()]


def test_team_terms(spark):
    assert _terms(spark, "Counter-Strike: Alpha vs. Bravo - BO3") == ["Counter", "Strike Alpha", "Bravo"]
    assert _terms(spark, "Nova v Thunder") == []
    assert _terms(spark, "G2 vs 100") == ["G2"]
    assert _terms(spark, "  ", "Alpha VS Bravo") == ["Alpha", "Bravo"]
    assert _terms(spark, "Alpha vs Bravo", "Bravo vs Alpha") == ["Alpha", "Bravo"]
    assert _terms(spark, "Alpha vs Bravo at Arena", venue_words=["arena"]) == ["Alpha"]


# Made-up feed documents for the test.
FEED = (
    "<rss><channel><item><title>  Alpha wins </title><link>u0</link><pubDate>d0</pubDate></item>"
    "<item><title>Second</title><pubDate>d1</pubDate></item>"
    "<item><title><![CDATA[BRAVO &amp; co]]></title><link>u2</link></item></channel></rss>"
)
