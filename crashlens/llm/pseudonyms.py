"""Replace personal numbers, dates and addresses by pseudonyms of the same format.

A value is replaced only if it is valid: a card number by its check digit, a
date by the calendar, and so on.  Its variable part is read as a number below
the count of valid values and permuted by a keyed Feistel network, which gives
another valid value in the same format.  Equal values get equal pseudonyms in
every document, different ones stay different, and who has the key can undo
the permutation.

Phone numbers written with +1 are replaced even if no such number can be
dialled: the country code leaves no doubt what they are.
"""

from __future__ import annotations

import datetime
import hashlib
import ipaddress
import math
import re
from collections import Counter
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.words import with_text_column

ROUNDS = 8
_FIRST_DAY, _DAYS = datetime.date(1900, 1, 1).toordinal(), 73_049  # up to 2099-12-31


def permute(value: int, size: int, key: bytes, undo: bool = False) -> int:
    """A keyed permutation of the numbers below ``size``.

    The number is split into two digits of mixed radix a and b with a * b just
    above ``size``; results beyond ``size`` are permuted again.
    """
    a = math.isqrt(size - 1) + 1
    b = -(-size // a)

    def f(k: int, x: int, radix: int) -> int:
        digest = hashlib.blake2b(f"{size}:{k}:{x}".encode(), key=key, digest_size=24).digest()
        return int.from_bytes(digest, "big") % radix

    while True:
        left, right = value % a, value // a
        for k in range(ROUNDS)[:: -1 if undo else 1]:
            if k % 2:
                right = (right + (-1 if undo else 1) * f(k, left, b)) % b
            else:
                left = (left + (-1 if undo else 1) * f(k, right, a)) % a
        value = right * a + left
        if value < size:
            return value


def _mixed(parts: list[tuple[int, int]], key: bytes, undo: bool) -> list[int]:
    """Permute several (digit, radix) together."""
    value = 0
    for digit, radix in parts:
        value = value * radix + digit
    value, out = permute(value, math.prod(r for _, r in parts), key, undo), []
    for _, radix in reversed(parts):
        value, digit = divmod(value, radix)
        out.append(digit)
    return out[::-1]


def _refill(text: str, digits: str) -> str:
    """Put digits in place of those of the text, keeping its separators."""
    rest = iter(digits)
    return re.sub(r"[0-9]", lambda _: next(rest), text)


def _check_digit(digits: str) -> str:
    total = sum(sum(divmod(int(d) * (2 - k % 2), 10)) for k, d in enumerate(reversed(digits)))
    return str(-total % 10)


def _card(m: re.Match, key: bytes, undo: bool) -> str | None:
    digits = re.sub(r"[^0-9]", "", m[0])
    if _check_digit(digits[:-1]) != digits[-1]:
        return None
    body = digits[0] + f"{permute(int(digits[1:-1]), 10 ** (len(digits) - 2), key, undo):0{len(digits) - 2}}"
    return _refill(m[0], body + _check_digit(body))


def _phone(m: re.Match, key: bytes, undo: bool) -> str | None:
    digits = re.sub(r"[^0-9]", "", m[0])
    country, area, exchange, line = digits[:-10], int(digits[-10:-7]), int(digits[-7:-4]), int(digits[-4:])
    if area >= 200 and exchange >= 200:
        area, exchange, line = _mixed([(area - 200, 800), (exchange - 200, 800), (line, 10_000)], key, undo)
        area, exchange = area + 200, exchange + 200
    elif m[0].startswith("+"):  # stays outside the dialling plan: 200 areas with any exchange, 800 with 200 exchanges
        place = 1000 * area + exchange if area < 200 else 200_000 + 200 * (area - 200) + exchange
        place, line = _mixed([(place, 360_000), (line, 10_000)], key, undo)
        area, exchange = divmod(place, 1000) if place < 200_000 else (200 + (place - 200_000) // 200, place % 200)
    else:
        return None
    return _refill(m[0], f"{country}{area:03}{exchange:03}{line:04}")


def _social(m: re.Match, key: bytes, undo: bool) -> str | None:
    area, group, serial = map(int, m[0].split("-"))
    if area in (0, 666) or area > 899 or not group or not serial:
        return None
    area, group, serial = _mixed([(area - 1 - (area > 666), 898), (group - 1, 99), (serial - 1, 9_999)], key, undo)
    return f"{area + 1 + (area >= 665):03}-{group + 1:02}-{serial + 1:04}"


def _address(m: re.Match, key: bytes, undo: bool) -> str | None:
    try:
        return str(ipaddress.IPv4Address(permute(int(ipaddress.IPv4Address(m[0])), 1 << 32, key, undo)))
    except ValueError:
        return None


def _date(m: re.Match, key: bytes, undo: bool) -> str | None:
    """Year first, day first, or month first where that is the only reading."""
    parts, marks = re.findall(r"[0-9]+", m[0]), re.findall(r"[^0-9]", m[0])
    for order in [(0, 1, 2)] if len(parts[0]) == 4 else [(2, 1, 0), (2, 0, 1)]:
        try:
            day = datetime.date(*(int(parts[k]) for k in order)).toordinal() - _FIRST_DAY
        except ValueError:
            continue
        if not 0 <= day < _DAYS:
            return None
        while True:
            day = permute(day, _DAYS, key, undo)
            new = datetime.date.fromordinal(day + _FIRST_DAY)
            if order != (2, 0, 1) or new.day > 12:
                break
        for k, x in zip(order, (new.year, new.month, new.day)):
            parts[k] = f"{x:0{len(parts[k])}}"
        return parts[0] + marks[0] + parts[1] + marks[1] + parts[2]
    return None


def _mail(m: re.Match, key: bytes, undo: bool) -> str:
    """Letters stay letters and digits digits in the name before the @; case and other characters stay."""
    name, at, domain = m[0].rpartition("@")
    kinds = [(ord(c) - 48, 10) if c.isdigit() else (ord(c.lower()) - 97, 26) for c in name if c.isalnum()]
    new = iter(_mixed(kinds, key, undo)) if kinds else iter(())
    letter = lambda c: chr(next(new) + (48 if c.isdigit() else 65 if c.isupper() else 97)) if c.isalnum() else c
    return "".join(map(letter, name)) + at + domain


#: Each kind's pattern, and what replaces a match or gives None if the value is not valid.
KINDS: dict[str, tuple[str, Callable[[re.Match, bytes, bool], str | None]]] = {
    "mail": (r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", _mail),
    "ipv4": (r"(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?!\.?[0-9])", _address),
    "date": (r"(?<![0-9/.-])(?:[0-9]{4}(?P<a>[-/.])[0-9]{2}(?P=a)[0-9]{2}|[0-9]{2}(?P<b>[-/.])[0-9]{2}(?P=b)[0-9]{4})(?![/-]?[0-9])", _date),
    "social": (r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?!-?[0-9])", _social),
    "phone": (r"(?<![0-9])(?:\+?1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])", _phone),
    "card": (r"(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}(?P<c>[ -])[0-9]{4}(?P=c)[0-9]{4}(?P=c)[0-9]{1,7})(?![0-9])", _card),
}
_ANY = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, (pattern, _) in KINDS.items()), re.ASCII)
_WORTH_A_LOOK = re.compile(r"[0-9@]")


def pseudonymise(text: str, key: bytes, undo: bool = False) -> tuple[str, Counter]:
    """The text with pseudonyms, and how many values of each kind it had."""
    found: Counter = Counter()
    keys = {kind: hashlib.blake2b(kind.encode(), key=key, digest_size=32).digest() for kind in KINDS}

    def replace(m: re.Match) -> str:
        kind = next(k for k in KINDS if m[k] is not None)
        new = KINDS[kind][1](m, keys[kind], undo)
        found[kind] += new is not None
        return m[0] if new is None else new

    return _ANY.sub(replace, text) if _WORTH_A_LOOK.search(text) else text, found


def with_pseudonyms(docs: DataFrame, key: bytes, text_col: str = "text", out_col: str = "replaced", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with pseudonyms in its texts, and a struct that counts the replaced values of each kind.

    ``key`` has 1 to 64 bytes; who holds it can undo the replacement.  Null
    stays null and a text without valid values stays as it is.  Repeated rows
    get equal texts.  All columns of ``docs`` stay, or those of ``keep``; an
    earlier column called ``out_col`` is replaced.
    """
    keep = [c for c in (docs.columns if keep is None else keep) if c != out_col]

    def start():
        def replace(texts: pa.Array, _: pa.RecordBatch) -> dict:
            done = [(None, Counter()) if t is None else pseudonymise(t, key) for t in texts.to_pylist()]
            return {"text": [t for t, _ in done]} | {kind: [n[kind] for _, n in done] for kind in KINDS}

        return replace

    made = with_text_column(docs, text_col, out_col, "text string, " + ", ".join(f"{k} long" for k in KINDS), start, [c for c in keep if c != text_col])
    new = F.col(f"`{out_col}`")
    return made.select(*((new.getField("text") if c == text_col else F.col(f"`{c}`")).alias(c) for c in keep), F.struct(*(new.getField(k).alias(k) for k in KINDS)).alias(out_col))
