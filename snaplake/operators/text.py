"""Text labelling of whole tables: question classes, routes, topics, team terms.

Every rule is a Spark expression (``contains``, ``rlike``, array functions),
so a question log or a market table is labelled in one narrow pass with no
shuffle. Java's ``\\s`` and ``\\b`` are ASCII-only unless ``(?U)`` is given,
so patterns carry it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words that show a question asks about market data (substring tests), plus
# two that must stand as whole words.
DATA_INTENT_WORDS = [
    "mercad", "volumen", "volume", "probabilidad", "liquidez", "liquidity", "snapshot",
    "dato", "activo", "noticia", "news", "hltv", "csgo", "cs2", "counter", "precio",
    "apuesta", "bet", "outcome", "dim_", "fact_",
]
DATA_INTENT_WHOLE_WORDS = ["prob", "sql"]

# Words that ask for news.
NEWS_WORDS = ["noticia", "news", "hltv"]

# Phrases that make a news question an analytics question too.
ANALYTICS_WORDS = [
    "volumen", "volume", "probabilidad", "liquidez", "liquidity", "más activo",
    "mas activo", "activos actualmente", "mercados con mayor",
]

# Whole-question greetings (after punctuation is turned into spaces); accents optional.
GREETING_PATTERNS = [
    r"^(hola|hi|hello|hey|buenas|buenos d[ií]as|buenas tardes|buenas noches|qu[eé] tal|"
    r"gracias|muchas gracias|thanks|thank you|ok|vale|genial|perfecto|adi[oó]s|chao|bye|"
    r"hasta luego|nos vemos)$",
    r"^(hola|hi|hello|hey|buenas) c[oó]mo (est[aá]s|te va|va)$",
    r"^c[oó]mo est[aá]s$",
]
# Punctuation runs replaced by a space before matching greetings.
GREETING_PUNCTUATION = r"[¡!¿?.…,:;'\-]+"
MAX_GREETING_LENGTH = 88

# Fixed ranking queries, in the order their rules are tried.
ROUTES = [
    "top_volume_24h",
    "top_volume_default",
    "top_volume_7d",
    "top_probability_change_24h",
    "top_liquidity_change_24h",
    "top_liquidity_change_7d",
    "most_active_markets",
]

# Parts of market titles that are not team names (compared lower-cased).
TERM_STOP_WORDS = [
    "csgo", "cs2", "counter strike", "counter-strike", "match", "map", "bo1", "bo3",
    "bo5", "winner", "win", "who wins", "will",
]
# A part containing any of these is not a team name.
TERM_EXCLUDED_SUBSTRINGS = ["yes", "no", "over", "under"]
# Where titles split into parts: a hyphen with any white space around it, or
# vs / vs. / v / v. between white space, in any case.
TERM_SPLIT = r"(?iU)\s+(?:vs\.?|v\.?)\s+|\s*-\s*"
# Characters kept inside a part; everything else becomes a space.
TERM_DROP_CHARS = r"[^0-9A-Za-zÁÉÍÓÚÜÑáéíóúüñ ._'-]"

_STRIP_WS = r"(?U)^\s+|\s+$"


def _lower_text(c: Column) -> Column:
    return F.lower(F.coalesce(c, F.lit("")))


def _any_contains(q: Column, words: list[str]) -> Column:
    cond = F.lit(False)
    for w in words:
        cond = cond | q.contains(w)
    return cond


def _is_blank(q: Column) -> Column:
    return F.regexp_replace(q, _STRIP_WS, "") == ""


def wants_news(q: Column) -> Column:
    """The lower-cased question asks for news."""
    return _any_contains(q, NEWS_WORDS)


def is_news_only(q: Column) -> Column:
    """News without any analytics phrase."""
    return ~_is_blank(q) & wants_news(q) & ~_any_contains(q, ANALYTICS_WORDS) & ~q.rlike(r"(?U)prob\b")


def is_chitchat(q: Column) -> Column:
    """Blank, or a short greeting with no data word in it."""
    has_data = _any_contains(q, DATA_INTENT_WORDS)
    for w in DATA_INTENT_WHOLE_WORDS:
        has_data = has_data | q.rlike(rf"(?U)\b{w}\b")
    norm = F.regexp_replace(
        F.regexp_replace(F.regexp_replace(q, GREETING_PUNCTUATION, " "), r"(?U)\s+", " "), _STRIP_WS, ""
    )
    greeting = F.lit(False)
    for p in GREETING_PATTERNS:
        greeting = greeting | norm.rlike(p)
    return _is_blank(q) | (~has_data & (F.length(norm) <= MAX_GREETING_LENGTH) & greeting)


def classify_questions(df: DataFrame, col: str = "question", id_col: str = "question_id") -> DataFrame:
    """Label each question ``news_only``, ``chitchat`` or ``data`` (tested in
    that order) and flag whether it asks for news."""
    q = _lower_text(F.col(col))
    label = F.when(is_news_only(q), "news_only").when(is_chitchat(q), "chitchat").otherwise("data")
    return df.select(id_col, label.alias("label"), wants_news(q).alias("wants_news"))


def route_of(question: Column) -> Column:
    """The fixed ranking a question is answered with, or NULL.

    Substring tests on the lower-cased question; the first rule that applies
    wins. "Day" is 24, últim or ultim; "week" is semana or 7.
    """
    q = _lower_text(question)
    day = _any_contains(q, ["24", "últim", "ultim"])
    week = _any_contains(q, ["semana", "7"])
    volumen = q.contains("volumen")
    liquidity = _any_contains(q, ["liquidez", "liquidity"]) & _any_contains(q, ["cambio", "change"])
    return (
        F.when(volumen & day, ROUTES[0])
        .when(volumen & _any_contains(q, ["más", "mas"]) & ~day & ~week, ROUTES[1])
        .when(volumen & week, ROUTES[2])
        .when(q.contains("prob") & day, ROUTES[3])
        .when(liquidity & day, ROUTES[4])
        .when(liquidity & week, ROUTES[5])
        .when(
            _any_contains(q, ["más activo", "mas activo"]) | q.rlike(r"(?U)\bactivos actualmente\b"),
            ROUTES[6],
        )
    )


def route_questions(df: DataFrame, col: str = "question", id_col: str = "question_id") -> DataFrame:
    """Each question with the fixed ranking query it routes to (or NULL)."""
    return df.select(id_col, route_of(F.col(col)).alias("route"))


def topic_of(question: Column) -> Column:
    """Answer topic: ``active``, ``liquidity_change`` or ``volume``, in that
    priority, or NULL. Looser than routing: English ``volume`` and
    ``mercados activos`` count here."""
    q = _lower_text(question)
    active = _any_contains(q, ["más activo", "mas activo", "activos actualmente"]) | q.rlike(
        r"mercados? (más )?activos"
    )
    liquidity = (
        _any_contains(q, ["liquidez", "liquidity"])
        & _any_contains(q, ["cambio", "change"])
        & _any_contains(q, ["24", "últim", "ultim", "semana", "7"])
    )
    volume = q.rlike(r"(?U)\bvolumen\b|\bvolume\b")
    return F.when(active, "active").when(liquidity, "liquidity_change").when(volume, "volume")


def label_and_route(questions: DataFrame, *keep: str) -> DataFrame:
    """Class, news flag and route of each question, judged on its text alone, in one pass."""
    q = F.lower(F.coalesce(F.col("question"), F.lit("")))
    label = F.when(is_news_only(q), "news_only").when(is_chitchat(q), "chitchat").otherwise("data")
    return questions.select(
        "question_id", *keep, label.alias("label"), wants_news(q).alias("wants_news"), route_of(F.col("question")).alias("route")
    )


def tag_question_topics(df: DataFrame, col: str = "question", id_col: str = "question_id") -> DataFrame:
    """Each question with its answer topic."""
    return df.select(id_col, topic_of(F.col(col)).alias("topic"))


def team_terms(texts: Column, max_terms: int = 8, venue_words: list[str] | None = None) -> Column:
    """Ordered, distinct team names found in an array of texts.

    Each text is stripped and skipped when blank, split at hyphens and at
    ``vs``/``v`` separators, cleaned of unusual characters and filtered of
    stop words, parts containing excluded substrings or venue words, all-digit
    parts and parts of more than five words. First occurrences are kept,
    case-sensitively, up to ``max_terms``.
    """
    excluded = TERM_EXCLUDED_SUBSTRINGS + [w.lower() for w in (venue_words or []) if w.strip()]
    stripped = F.transform(texts, lambda t: F.regexp_replace(t, _STRIP_WS, ""))
    kept_texts = F.filter(stripped, lambda t: t.isNotNull() & (t != ""))
    parts = F.flatten(F.transform(kept_texts, lambda t: F.split(t, TERM_SPLIT)))
    cleaned = F.transform(
        parts,
        lambda p: F.regexp_replace(F.trim(F.regexp_replace(p, TERM_DROP_CHARS, " ")), " {2,}", " "),
    )

    def keep(p: Column) -> Column:
        lc = F.lower(p)
        cond = (F.length(p) >= 2) & (F.length(p) <= 40)
        cond = cond & ~lc.isin(*TERM_STOP_WORDS)
        for w in excluded:
            cond = cond & ~lc.contains(w)
        cond = cond & ~lc.rlike(r"^[0-9]+$")
        cond = cond & (F.size(F.split(F.trim(lc), " +")) <= 5)
        return cond

    return F.slice(F.array_distinct(F.filter(cleaned, keep)), 1, max_terms)


def extract_team_terms(
    dim_market: DataFrame, max_terms: int = 8, venue_words: list[str] | None = None
) -> DataFrame:
    """Per market: its team names from title then question, one row per term."""
    terms = team_terms(F.array(F.col("title"), F.col("question")), max_terms, venue_words)
    return dim_market.select("market_id", F.posexplode(terms).alias("term_pos", "term")).select(
        "market_id", F.col("term_pos").cast("int").alias("term_pos"), "term"
    )
