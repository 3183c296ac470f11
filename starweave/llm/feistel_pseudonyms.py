"""Pseudonyms for personal numbers, dates and addresses that keep their format.

A keyed Feistel network permutes all values of one format among themselves.  A card number
becomes another card number with a valid check digit, a date another date.  Equal values get
equal pseudonyms wherever they stand, also when they are punctuated differently, and the key
turns them back.  Only dates as day/month/year have pseudonyms of their own.
"""

from __future__ import annotations

import datetime
import hashlib
import re
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
FIRST_DAY, DAYS = datetime.date(1900, 1, 1).toordinal(), 73_049  # to 2099-12-31
#: Days after the 12th of a month, which day/month/year can't be mistaken for month/day/year.
LATE_DAYS = [d for d in range(DAYS) if datetime.date.fromordinal(FIRST_DAY + d).day > 12]
#: No country code is the start of another: +1 and +7, these of two digits, all others of three.
_COUNTRY = re.compile(r"[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3}")


def permute(value: int, size: int, key: bytes, kind: str, back: bool = False) -> int:
    """Keyed permutation of 0 .. ``size`` - 1.

    A Feistel network permutes a square domain that holds ``size`` values; it is applied again
    until the result falls inside ``size``.
    """
    half = max(2, int((size - 1) ** 0.5) + 1)
    while half * half < size:
        half += 1
    rounds = range(ROUNDS)
    while True:
        left, right = divmod(value, half)
        for r in reversed(rounds) if back else rounds:
            word = left if back else right
            noise = int.from_bytes(hashlib.blake2b(f"{kind}|{size}|{r}|{word}".encode(), key=key,
                                                   digest_size=16).digest())
            left, right = ((right - noise) % half, left) if back else (right, (left + noise) % half)
        value = left * half + right
        if value < size:
            return value


def luhn_digit(digits: str) -> str:
    """Check digit that makes ``digits`` plus it a valid card number."""
    total = sum(int(d) if i % 2 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits)))
    return str(-total % 10)


def _digits(text: str, key: bytes, kind: str, back: bool) -> str:
    return str(permute(int(text), 10 ** len(text), key, f"{kind}{len(text)}", back)).zfill(len(text))


def _refill(shape: str, digits: str) -> str:
    """``shape`` with its digits replaced in order."""
    new = iter(digits)
    return "".join(next(new) if c.isdigit() else c for c in shape)


def _card(found: str, key: bytes, back: bool) -> str | None:
    """Card numbers with a right check digit; other long numbers are no cards and stay."""
    digits = re.sub(r"\D", "", found)
    if not 13 <= len(digits) <= 19 or digits[-1] != luhn_digit(digits[:-1]):
        return None
    body = _digits(digits[:-1], key, "card", back)
    return _refill(found, body + luhn_digit(body))


def _phone(found: str, key: bytes, back: bool) -> str | None:
    """Phone numbers keep their country code, read from the digits; the others are permuted."""
    digits = re.sub(r"\D", "", found)
    if not 7 <= len(digits) <= 15:
        return None
    country = _COUNTRY.match(digits)[0] if found[0] == "+" else ""
    kind = f"phone+{country}" if country else "phone"
    return _refill(found, country + _digits(digits[len(country):], key, kind, back))


def _ssn(found: str, key: bytes, back: bool) -> str | None:
    area, group, serial = found.split("-")
    if area in ("000", "666") or area > "899" or group == "00" or serial == "0000":
        return None
    areas = [a for a in range(1, 900) if a != 666]
    value = (areas.index(int(area)) * 99 + int(group) - 1) * 9999 + int(serial) - 1
    value, serial_ = divmod(permute(value, len(areas) * 99 * 9999, key, "ssn", back), 9999)
    area_, group_ = divmod(value, 99)
    return f"{areas[area_]:03}-{group_ + 1:02}-{serial_ + 1:04}"


def _ip(found: str, key: bytes, back: bool) -> str | None:
    parts = [int(p) for p in found.split(".")]
    if max(parts) > 255:
        return None
    value = permute(int.from_bytes(bytes(parts)), 1 << 32, key, "ip", back)
    return ".".join(map(str, value.to_bytes(4)))


def _date(found: str, key: bytes, back: bool) -> str | None:
    """Dates as year-month-day, day.month.year, month/day/year or day/month/year, from 1900 to 2099.

    With slashes, the day comes first only if it is over 12.  Such dates are permuted among
    themselves, so that their pseudonyms are read in the same way.
    """
    sign = re.search(r"\D", found)[0]
    late = sign == "/" and int(found[:2]) > 12
    layout = "%d/%m/%Y" if late else {"-": "%Y-%m-%d", ".": "%d.%m.%Y", "/": "%m/%d/%Y"}[sign]
    try:
        day = datetime.datetime.strptime(found, layout).toordinal() - FIRST_DAY
    except ValueError:
        return None
    if not 0 <= day < DAYS:
        return None
    if late:
        new = LATE_DAYS[permute(bisect_left(LATE_DAYS, day), len(LATE_DAYS), key, "late date", back)]
    else:
        new = permute(day, DAYS, key, "date", back)
    return format(datetime.date.fromordinal(FIRST_DAY + new), layout)


def _mail(found: str, key: bytes, back: bool) -> str | None:
    """Mail addresses: before the @, letters become letters of the same case and digits digits."""
    name, domain = found.rsplit("@", 1)
    signs = [(26, ord("A" if c.isupper() else "a")) if c.isalpha() else (10, ord("0")) for c in name if c.isalnum()]
    value, size = 0, 1
    for c, (base, first) in zip(filter(str.isalnum, name), signs, strict=True):
        value, size = value * base + ord(c) - first, size * base
    value = permute(value, size, key, "mail" + "".join("a" if base == 26 else "0" for base, _ in signs), back)
    new = []
    for base, first in reversed(signs):
        value, place = divmod(value, base)
        new.append(chr(first + place))
    return "".join(new.pop() if c.isalnum() else c for c in name) + "@" + domain


#: Pattern and permutation of each kind, in order of precedence.
KINDS: dict[str, tuple[str, Callable[[str, bytes, bool], str | None]]] = {
    "mail": (r"(?<![A-Za-z0-9._%+-])[._%+-]*+[A-Za-z0-9][A-Za-z0-9._%+-]*+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", _mail),
    "date": (r"(?<![\d.-])(?:\d{4}-\d\d-\d\d|\d\d\.\d\d\.\d{4}|\d\d/\d\d/\d{4})(?![\d-])", _date),
    "ip": (r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)", _ip),
    "ssn": (r"(?<![\d-])\d{3}-\d\d-\d{4}(?![\d-])", _ssn),
    "card": (r"(?<![\w+-])\d(?:[ -]?\d){12,18}(?![\w-])", _card),
    "phone": (r"\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{1,4}(?:[ .-]?\d{2,4}){1,4}(?!\d)"
              r"|(?<![\w(+])\(?\d{3}\)?[ .-]\d{3}[ .-]\d{4}(?!\d)", _phone),
}
_ANY = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, (pattern, _) in KINDS.items()))
_HINT = re.compile(r"[0-9@]")


def pseudonymise(text: str, key: bytes, back: bool = False) -> tuple[str, int]:
    """The text with all validated values permuted, and their number; ``back`` reverses it."""
    count = 0

    def replaced(m: re.Match) -> str:
        nonlocal count
        new = KINDS[m.lastgroup][1](m[0], key, back)
        count += new is not None
        return m[0] if new is None else new

    if not _HINT.search(text):
        return text, 0
    return _ANY.sub(replaced, text), count


def pseudonymise_documents(docs: DataFrame, key: str, id_col: str = "doc_id",
                           text_col: str = "text") -> DataFrame:
    """``id_col``, the changed ``text_col`` and ``n_replaced`` for each row; a null text stays null."""
    secret = hashlib.blake2b(key.encode(), digest_size=32).digest()

    def changed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            found = [(None, 0) if t is None else pseudonymise(t, secret) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([t for t, _ in found], pa.string()),
                 pa.array([n for _, n in found], pa.int64())], names=["id", "text", "n_replaced"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return (rows.mapInArrow(changed, f"id {kind}, text string, n_replaced long")
            .withColumnsRenamed({"id": id_col, "text": text_col}))
