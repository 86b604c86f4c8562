"""Format-preserving pseudonyms for personal numbers, dates and addresses.

Values are validated, read as a number within their format and permuted by a
keyed Feistel network over exactly the values of that format. Equal values so
get equal pseudonyms in every document, however they are punctuated, different
values stay different, and a pseudonym passes the same validation. Without the
key it can't be traced back.
"""

from __future__ import annotations

import datetime as dt
import re
import secrets
import string
from collections.abc import Callable
from hashlib import blake2b, shake_256

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplake.sources.tables import read_table

ROUNDS = 8
FIRST_DAY, LAST_DAY = dt.date(1900, 1, 1).toordinal(), dt.date(2099, 12, 31).toordinal()
#: Characters permuted as one number.
BLOCK = 256
ALPHABETS = (string.digits, string.ascii_lowercase, string.ascii_uppercase)

#: Kinds of values, tried in this order where several could start.
PATTERNS = {
    # Only the start of a run of such characters can begin an address, so a long
    # run is read once.
    "email": r"(?<![A-Za-z0-9._%+-])[._%+-]*+[A-Za-z0-9][A-Za-z0-9._%+-]*+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "hex_token": r"(?=[A-Fa-f]*\d)(?:[0-9A-Fa-f]{64}|[0-9A-Fa-f]{40}|[0-9A-Fa-f]{32})(?![A-Za-z0-9])",
    "iban": r"[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
    "access_key": r"AKIA[0-9A-Z]{16}(?![A-Za-z0-9])",
    "password": r"(?i:password|passwd|secret|api_key)[=:] ?[^\s\"']{6,}",
    "ip": r"(?<!\d\.)\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)",
    "date": r"(?:\d{4}-\d\d-\d\d|\d\d?([./-])\d\d?\1\d{4})(?!\d)",
    "ssn": r"\d{3}-\d\d-\d{4}(?!\d)",
    "card": r"(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})(?!\d)",
    "phone": r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)|\+\d{1,3}(?:[ .-]?\(?\d{2,5}\)?){2,5}(?!\d)",
}
FOUND = re.compile(r"(?<![A-Za-z0-9])(?:" + "|".join(f"(?P<{k}>{v})" for k, v in PATTERNS.items()).replace(r"\1", r"(?P=sign)").replace("([./-])", "(?P<sign>[./-])") + ")")


def permute(value: int, size: int, key: bytes, kind: str) -> int:
    """A keyed permutation of the numbers below ``size``.

    The Feistel network permutes a power of four that is just large enough;
    values that leave the range go through it again until they are back. Each
    round's hash is as wide as the half that it changes.
    """
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask = (1 << half) - 1
    wide = half > 512
    base = "x" if wide else "d"  # Python refuses to write very long numbers as decimals
    while True:
        left, right = value >> half, value & mask
        for k in range(ROUNDS):
            mixed = blake2b(f"{kind}/{size:{base}}/{k}/{right:{base}}".encode(), key=key, digest_size=64).digest()
            if wide:
                mixed = shake_256(mixed).digest(half // 8 + 1)
            left, right = right, left ^ (int.from_bytes(mixed) & mask)
        value = left << half | right
        if value < size:
            return value


def permute_places(places: list[int], sizes: list[int], key: bytes, kind: str) -> list[int]:
    """Permute a number written with a digit below ``sizes[i]`` in each place."""
    value, size = 0, 1
    for place, n in zip(places, sizes, strict=True):
        value, size = value * n + place, size * n
    value, out = permute(value, size, key, kind), []
    for n in reversed(sizes):
        value, place = divmod(value, n)
        out.append(place)
    return out[::-1]


def permute_blocks(places: list[int], sizes: list[int], key: bytes, kind: str) -> list[int]:
    """``permute_places`` for any length, in time that grows with the length.

    Long values are permuted in blocks, forwards and backwards. Each block's
    permutation depends on all blocks done before it, so every character counts
    for all of them.
    """
    if len(places) <= BLOCK:
        return permute_places(places, sizes, key, kind)
    starts = range(0, len(places), BLOCK)
    for order in (starts, reversed(starts)):
        done = blake2b(key=key, digest_size=16)
        for k in order:
            at = slice(k, k + BLOCK)
            places[at] = permute_places(places[at], sizes[at], key, f"{kind}/{done.hexdigest()}")
            done.update(bytes(places[at]))
    return places


def _characters(text: str, key: bytes, kind: str, alphabets: tuple[str, ...] = ALPHABETS) -> str:
    """Permute letters and digits within their alphabets; other characters stay."""
    of = {c: (a, k) for a in alphabets for k, c in enumerate(a)}
    at = [i for i, c in enumerate(text) if c in of]
    new = permute_blocks([of[text[i]][1] for i in at], [len(of[text[i]][0]) for i in at], key, kind)
    out = list(text)
    for i, place in zip(at, new, strict=True):
        out[i] = of[text[i]][0][place]
    return "".join(out)


def _refill(text: str, digits: str) -> str:
    """``text`` with its digits replaced in order."""
    rest = iter(digits)
    return "".join(next(rest) if c.isdigit() else c for c in text)


def _luhn(digits: str) -> int:
    """Remainder of the card checksum; 0 for a valid number."""
    return sum(int(c) if k % 2 == 0 else sum(divmod(2 * int(c), 10)) for k, c in enumerate(reversed(digits))) % 10


def _card(text: str, key: bytes) -> str | None:
    digits = "".join(filter(str.isdigit, text))
    if _luhn(digits) or len(set(digits)) == 1:
        return None
    body = digits[0] + _characters(digits[1:-1], key, "card")
    return _refill(text, body + str(-_luhn(body + "0") % 10))


def _iban(text: str, key: bytes) -> str | None:
    plain = text.replace(" ", "")

    def check(body: str, digits: str) -> int:
        return int("".join(str(int(c, 36)) for c in body + plain[:2] + digits)) % 97

    if check(plain[4:], plain[2:4]) != 1:
        return None
    body = _characters(plain[4:], key, "iban")
    rest = iter(f"{plain[:2]}{98 - check(body, '00'):02}{body}")
    return "".join(c if c == " " else next(rest) for c in text)


def _ip(text: str, key: bytes) -> str | None:
    parts = [int(x) for x in text.split(".")]
    return ".".join(map(str, permute_places(parts, [256] * 4, key, "ip"))) if max(parts) < 256 else None


def _date(text: str, key: bytes) -> str | None:
    sign = re.search(r"\D", text)[0]
    a, b, c = text.split(sign)
    for order in ((2, 1, 0), (1, 2, 0)) if len(c) == 4 else ((0, 1, 2),):
        parts = (c, b, a) if order == (2, 1, 0) else (c, a, b) if order == (1, 2, 0) else (a, b, c)
        try:
            day = dt.date(*map(int, parts)).toordinal()
        except ValueError:
            continue
        if FIRST_DAY <= day <= LAST_DAY:
            new = dt.date.fromordinal(FIRST_DAY + permute(day - FIRST_DAY, LAST_DAY - FIRST_DAY + 1, key, "date"))
            y, m, d = f"{new.year}", f"{new.month:02}", f"{new.day:02}"
            return sign.join({(2, 1, 0): (d, m, y), (1, 2, 0): (m, d, y), (0, 1, 2): (y, m, d)}[order])
    return None


def _ssn(text: str, key: bytes) -> str | None:
    area, group, serial = map(int, text.split("-"))
    if area in (0, 666) or area >= 900 or not group or not serial:
        return None
    area, group, serial = permute_places([area - 1 - (area > 666), group - 1, serial - 1], [898, 99, 9999], key, "ssn")
    area += 1
    return f"{area + (area >= 666):03}-{group + 1:02}-{serial + 1:04}"


def _phone(text: str, key: bytes) -> str | None:
    digits = "".join(filter(str.isdigit, text))
    if text[0] == "+" and digits[0] != "1":
        country = min(3, len(re.match(r"\+(\d+)", text)[1]))
        return _refill(text, digits[:country] + _characters(digits[country:], key, "phone")) if 8 <= len(digits) <= 15 else None
    number = digits[-10:]
    if len(digits) not in (10, 11):
        return None
    first = [2 if number[k] >= "2" else 0 for k in (0, 3)]  # area and exchange codes start with 2 to 9
    sizes = [10] * 10
    places = [int(c) for c in number]
    for k, least in zip((0, 3), first, strict=True):
        sizes[k], places[k] = (8, places[k] - least) if least else (2, places[k])
    new = permute_places(places, sizes, key, "phone")
    for k, least in zip((0, 3), first, strict=True):
        new[k] += least
    return _refill(text, digits[:-10] + "".join(map(str, new)))


def _email(text: str, key: bytes) -> str | None:
    name, _, host = text.partition("@")
    return f"{_characters(name, key, 'email')}@{host}"


def _password(text: str, key: bytes) -> str | None:
    name, sign, value = re.split("([=:])", text, maxsplit=1)
    return f"{name}{sign}{_characters(value, key, 'password')}"


def _hex_token(text: str, key: bytes) -> str | None:
    """Tokens in one case keep it, and equal ones stay linked in either; in mixed case each character keeps its own."""
    one_case = [a for a, same in (("0123456789abcdef", text.lower()), ("0123456789ABCDEF", text.upper())) if text == same]
    return _characters(text, key, "hex_token", tuple(one_case[:1]) or (string.digits, "abcdef", "ABCDEF"))


RULES: dict[str, Callable[[str, bytes], str | None]] = {
    "email": _email,
    "iban": _iban,
    "access_key": lambda text, key: text[:4] + _characters(text[4:], key, "access_key", (string.ascii_uppercase + string.digits,)),
    "password": _password,
    "hex_token": _hex_token,
    "ip": _ip,
    "date": _date,
    "ssn": _ssn,
    "card": _card,
    "phone": _phone,
}


def pseudonymise(text: str | None, key: bytes) -> tuple[str | None, list[str]]:
    """The text with every valid value replaced, and the kinds replaced in order."""
    kinds: list[str] = []

    def replace(match: re.Match) -> str:
        kind = match.lastgroup if match.lastgroup != "sign" else "date"
        new = RULES[kind](match[0], key)
        if new is None:
            return match[0]
        kinds.append(kind)
        return new

    return (FOUND.sub(replace, text) if text else text), kinds


def pseudonym_column(text: Column, key: bytes | None = None) -> Column:
    """Struct of ``text`` with pseudonyms and the ``kinds`` of the values replaced.

    Without a ``key`` a new random one links values within this column only.
    """
    key = key or secrets.token_bytes(32)

    @F.pandas_udf("text string, kinds array<string>")
    def of(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([pseudonymise(x, key) for x in texts], columns=["text", "kinds"])

    return of(text)


def hide_values(docs: DataFrame, key: bytes | None = None) -> DataFrame:
    """``docs`` with pseudonyms in ``text``; all else stays, but for ``n_chars``, the new length where a text changed."""
    replaced = docs.select(F.struct("*").alias("row"), pseudonym_column(F.col("text"), key)["text"].alias("new"))
    out = {"text": F.col("new")}
    if "n_chars" in docs.columns:
        out["n_chars"] = F.when(F.col("new") == F.col("row.text"), F.col("row.n_chars")).otherwise(F.length("new").cast("long"))
    return replaced.select([out[c].alias(c) if c in out else F.col("row").getField(c).alias(c) for c in docs.columns])


def private_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All ``documents`` with pseudonyms for personal values, and how many values each had."""
    docs = read_table(spark, tables_dir, "documents")
    return docs.select("doc_id", pseudonym_column(F.col("text")).alias("new")).select(
        "doc_id", "new.text", F.coalesce(F.size("new.kinds"), F.lit(0)).alias("n_values"), "new.kinds"
    )
