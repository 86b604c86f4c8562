"""Keys and display labels of markets and outcomes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaplake.functions.columns import first_present

# Fields that may carry a market's id, in order of preference.
MARKET_ID_ALIASES = ["id", "marketId", "market_id"]


def market_id_of(df: DataFrame) -> Column:
    """The market id of a raw record: the first alias neither NULL nor ``''``."""
    return first_present(df, MARKET_ID_ALIASES)


def outcome_key(market_id: Column | str, index: Column | str) -> Column:
    """Positional outcome id: market id, a colon, the zero-based index."""
    m = F.col(market_id) if isinstance(market_id, str) else market_id
    i = F.col(index) if isinstance(index, str) else index
    return F.concat(m, F.lit(":"), i.cast("string"))


def strip_spaces(c: Column | str) -> Column:
    """Remove leading and trailing spaces only; tabs and other white space stay."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(c, r"^ +| +$", "")


def display_title(title="title", question="question", market_id="market_id") -> Column:
    """Ranking title: first non-NULL of title, question and id, untrimmed.

    A blank title wins over the question.
    """
    cols = [F.col(x) if isinstance(x, str) else x for x in (title, question, market_id)]
    return F.coalesce(*cols)


def display_title_trimmed(title="title", question="question", market_id="market_id") -> Column:
    """Active-market title: space-trimmed title if not empty, else the question
    trimmed likewise if not empty, else the id."""
    t, q, m = [F.col(x) if isinstance(x, str) else x for x in (title, question, market_id)]
    return F.coalesce(
        F.nullif(strip_spaces(t), F.lit("")),
        F.nullif(strip_spaces(q), F.lit("")),
        m,
    )
