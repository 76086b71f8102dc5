"""Replace personal numbers, dates and addresses by keyed pseudonyms of the same format.

A Feistel network permutes the values of each format under a secret key.  Equal values get
equal pseudonyms in every document, different values get different ones, and a card number
stays a valid card number.
"""

from __future__ import annotations

import datetime
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

from corsia.llm.texts import slices, utf8

ROUNDS = 10
FIRST_DAY, DAYS = datetime.date(1900, 1, 1).toordinal(), 73_049  # to the end of 2099

_NUMBERS = re.compile(r"""(?<![\w.+-])(?:
    (?P<ip>\d{1,3}(?:\.\d{1,3}){3})(?!\.?\d)
  | (?P<iso>\d{4}-\d{2}-\d{2})(?:(?=T\d{2})|(?![\w-]))
  | (?P<day>\d{1,2}(?P<sep>[/.])\d{1,2}(?P=sep)\d{4})(?!\w)
  | (?P<ssn>\d{3}-\d{2}-\d{4})(?![\w-])
  )""", re.VERBOSE | re.ASCII)
_PHONES = re.compile(r"""(?<![\w.+-])(?:
    (?P<other>\d{4}(?:[ -]?\d{4}){3}|\d{4}[ -]?\d{6}[ -]?\d{5})(?![\w-])  # a card number but for its check digit
  | (?P<phone>\+\d{8,15}
      | (?:\+\d{1,3}[ .-]?\d|0\d)(?:[ .-]\d{2}){4}
      | (?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{2,4}[ .-])\d{3,4}[ .-]?\d{3,4}
      | \+\d(?:[ .-]?\d){7,14})(?![\w-])
  )""", re.VERBOSE | re.ASCII)
#: Calling codes: one digit, two, or else three.
_COUNTRY = re.compile(r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})", re.ASCII)
_DIGITS = re.compile(r"(?<![\w.+-])\d(?:[ -]?\d){12,}(?![\w-])", re.ASCII)
#: Digits in each part of a card number as most cards print them.
CARD_PARTS = ([16], [4, 4, 4, 4], [15], [4, 6, 5])
_IBAN = re.compile(r"\b[A-Z]{2}\d{2}(?= ?[A-Z0-9])", re.ASCII)
#: Characters of an IBAN by country.
IBAN_SIZES = {country: size for size, countries in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}.items() for country in countries.split()}
_IBAN_REST = {size: re.compile(rf"(?: ?[A-Z0-9]){{{size - 4}}}(?!\w)", re.ASCII) for size in range(34, 14, -1)}
_SECRET = re.compile(r"""\bAKIA(?P<id>[A-Z0-9]{16})\b
  | (?:password|passwd|token|secret|api[_-]?key)(?:key|[_-][\w-]{0,64})?["']?\s{0,3}[=:]\s{0,3}
    (?:"(?P<double>(?:[^"\\\n]|\\.){8,})"|'(?P<single>(?:[^'\\\n]|\\.){8,})'|["']?(?P<bare>[^\s"']\S{6,}[^\s"',;.)\]}>]))""",
                     re.ASCII | re.IGNORECASE | re.VERBOSE)
_MAILBOX = re.compile(r"[\w.+%-]{1,64}$")
_DOMAIN = re.compile(r"(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}(?![A-Za-z])")


def permute(values: list[int], sizes: list[int], key: bytes, kind: str) -> list[int]:
    """A keyed permutation of all lists with ``values[i]`` in 0..``sizes[i]``-1 (at most 256 each).

    A single value is moved by a keyed distance, never by none.
    """
    if len(values) == 1:
        shift = int.from_bytes(hashlib.shake_256(b"%s|%s" % (key, kind.encode())).digest(8))
        return [(values[0] + 1 + shift % max(sizes[0] - 1, 1)) % sizes[0]]
    values, half = list(values), len(values) // 2
    sides = (range(half), range(half, len(values)))
    for r in range(ROUNDS):
        change, hold = sides[r % 2], sides[1 - r % 2]
        seed = b"%s|%d|%s|%s" % (key, r, kind.encode(), bytes(values[i] for i in hold))
        stream = hashlib.shake_256(seed).digest(8 * len(change))
        for k, i in enumerate(change):
            values[i] = (values[i] + int.from_bytes(stream[8 * k:8 * k + 8])) % sizes[i]
    return values


def _like(letter: str) -> str:
    """The letters of the same case in the 16 code points around one beyond ASCII; nothing for other characters."""
    if letter.isascii() or not letter.isalpha():
        return ""
    start = ord(letter) & ~15
    return "".join(c for c in map(chr, range(start, start + 16)) if c.isalpha() and c.islower() == letter.islower())


def permute_text(text: str, key: bytes, kind: str) -> str:
    """Permute digits among digits and letters among letters of their case and alphabet; all else stays.

    A credential of hexadecimal digits in one case stays hexadecimal.
    """
    hexadecimal = kind == "secret" and re.fullmatch(r"[0-9a-f]+|[0-9A-F]+", text) and not text.isdigit()
    letters = ("abcdef", "ABCDEF") if hexadecimal else ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
    sets = [next((s for s in ("0123456789", *letters) if c in s), _like(c)) for c in text]
    at = [i for i, s in enumerate(sets) if s]
    new = permute([sets[i].index(text[i]) for i in at], [len(sets[i]) for i in at], key, kind)
    out = list(text)
    for i, v in zip(at, new, strict=True):
        out[i] = sets[i][v]
    return "".join(out)


def _luhn(digits: list[int]) -> int:
    """The check digit that follows ``digits``."""
    twice = [d * (2 - i % 2) for i, d in enumerate(reversed(digits))]
    return -sum(d - 9 * (d > 9) for d in twice) % 10


def _redigit(text: str, digits: list[int]) -> str:
    new = iter(digits)
    return re.sub(r"\d", lambda _: str(next(new)), text, flags=re.ASCII)


def _card(text: str, key: bytes) -> str | None:
    digits = [int(c) for c in text if c.isdigit()]
    if _luhn(digits[:-1]) != digits[-1]:
        return None
    new = permute(digits[:-1], [10] * (len(digits) - 1), key, "card")
    return _redigit(text, [*new, _luhn(new)])


def _cards(text: str, start: int, stop: int, key: bytes) -> Iterator[tuple[int, int, str]]:
    """Valid card numbers, also with other numbers beside them: usual forms first, then the longest."""
    for run in _DIGITS.finditer(text, start, stop):
        parts = [m.span() for m in re.finditer(r"\d+", run[0], re.ASCII)]
        sizes, tries = [b - a for a, b in parts], []
        for i in range(len(parts)):
            for j in range(i + 1, min(len(parts), i + 19) + 1):
                own = sizes[i:j]
                if 13 <= sum(own) <= 19:
                    regular = j - i == 1 or own[0] == 4 and min(own[:-1]) >= 4
                    if regular or j - i == len(parts):
                        tries.append((own not in CARD_PARTS, not regular, -sum(own), parts[i][0], parts[j - 1][1]))
        taken: list[tuple[int, int]] = []
        for *_, a, b in sorted(tries):
            if all(b <= c or d <= a for c, d in taken) and (new := _card(run[0][a:b], key)) is not None:
                taken.append((a, b))
                yield run.start() + a, run.start() + b, new


def _address(text: str, key: bytes) -> str | None:
    parts = [int(p) for p in text.split(".")]
    return ".".join(map(str, permute(parts, [256] * 4, key, "ip"))) if max(parts) < 256 else None


def _date(text: str, key: bytes) -> str | None:
    """The same day gets the same other day however it is written; days stand before months if they can."""
    a, b, c = (int(x) for x in re.split(r"[-/.]", text))
    iso = "-" in text
    for year, month, day, back in ((a, b, c, False),) if iso else ((c, b, a, False), (c, a, b, True)):
        try:
            number = datetime.date(year, month, day).toordinal() - FIRST_DAY
        except ValueError:
            continue
        if not 0 <= number < DAYS:
            return None
        number = _day(number, key)
        new = datetime.date.fromordinal(number + FIRST_DAY)
        if iso:
            return new.isoformat()
        first, second = (new.month, new.day) if back else (new.day, new.month)
        sep = "/" if "/" in text else "."
        return f"{first:02d}{sep}{second:02d}{sep}{new.year:04d}"
    return None


def _day(number: int, key: bytes) -> int:
    """Permutes 0..2**17-1 again and again until it meets a day of the calendar."""
    while True:
        high, middle, low = permute([number >> 9, number >> 1 & 255, number & 1], [256, 256, 2], key, "date")
        number = high << 9 | middle << 1 | low
        if number < DAYS:
            return number


def _phone(text: str, key: bytes) -> str | None:
    """The country code stays."""
    code = _COUNTRY.match(text)
    head = code[0] if code else ""
    rest = [int(c) for c in text[len(head):] if c.isdigit()]
    if not (5 if head else 7) <= len(rest) <= 14:
        return None
    return head + _redigit(text[len(head):], permute(rest, [10] * len(rest), key, "phone"))


def _iban(text: str, key: bytes) -> str | None:
    plain = text.replace(" ", "")
    check = lambda s: int("".join(str(int(c, 36)) for c in s[4:] + s[:4])) % 97
    if check(plain) != 1:
        return None
    account = permute_text(plain[4:], key, "iban" + plain[:2])
    new = iter(f"{plain[:2]}{98 - check(plain[:2] + '00' + account):02d}{account}")
    return "".join(c if c == " " else next(new) for c in text)


def _ibans(text: str, start: int, stop: int, key: bytes) -> Iterator[tuple[int, int, str]]:
    """Valid account numbers of their country's length; other countries' may have any length."""
    end = start
    for head in _IBAN.finditer(text, start, stop):
        size = IBAN_SIZES.get(head[0][:2])
        for rest in [_IBAN_REST[size]] if size else _IBAN_REST.values():
            if head.start() >= end and (m := rest.match(text, head.end(), stop)) and (new := _iban(text[head.start():m.end()], key)) is not None:
                end = m.end()
                yield head.start(), end, new
                break


def _numbered(match: re.Match, key: bytes) -> str | None:
    kind, text = match.lastgroup, match[0]
    if kind in ("iso", "day", "sep"):
        return _date(text, key)
    if kind == "ssn":
        return _redigit(text, permute([int(c) for c in text if c.isdigit()], [10] * 9, key, "ssn"))
    return _address(text, key) if kind == "ip" else _phone(text, key) if kind == "phone" else None


def _mailboxes(text: str, start: int, stop: int, key: bytes) -> Iterator[tuple[int, int, str]]:
    at = text.find("@", start, stop)
    while at >= 0:
        box, domain = _MAILBOX.search(text, max(start, at - 64), at), _DOMAIN.match(text, at + 1)
        if box and domain:
            yield box.start(), at, permute_text(box[0], key, "mail")
        at = text.find("@", at + 1, stop)


def _secrets(text: str, start: int, stop: int, key: bytes) -> Iterator[tuple[int, int, str]]:
    for m in _SECRET.finditer(text, start, stop):
        yield *m.span(m.lastgroup), permute_text(m[m.lastgroup], key, "secret")


def _numbers(pattern: re.Pattern):
    def run(text: str, start: int, stop: int, key: bytes) -> Iterator[tuple[int, int, str]]:
        return ((*m.span(), new) for m in pattern.finditer(text, start, stop) if (new := _numbered(m, key)) is not None)

    return run


#: Each looks only at what the ones before it left.
FINDERS = (_secrets, _mailboxes, _ibans, _numbers(_NUMBERS), _cards, _numbers(_PHONES))


def pseudonymised(text: str, key: bytes) -> tuple[str, int]:
    """The text with every personal value replaced, and how many there were."""
    found: list[tuple[int, int, str]] = []
    for find in FINDERS:
        edges = [0, *(edge for start, stop, _ in found for edge in (start, stop)), len(text)]
        found = sorted([*found, *(x for a, b in zip(edges[::2], edges[1::2], strict=True) for x in find(text, a, b, key))])
    parts, end = [], 0
    for start, stop, new in found:
        parts += [text[end:start], new]
        end = stop
    return "".join([*parts, text[end:]]), len(found)


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with pseudonyms in its text, and n_replaced, the number of values replaced.

    Replaced are mail boxes, card numbers with a valid check digit, IBANs, telephone and social
    security numbers, IPv4 addresses, calendar dates from 1900 to 2099, and credentials of eight
    characters or more, whole to their closing quote or white space.  A null
    text stays null with n_replaced 0; a text without such values and all other columns stay as
    they are.  A column n_replaced that ``docs`` already has gives way.
    """
    secret, rows = key.encode(), docs.drop("n_replaced")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            at, given = batch.schema.get_field_index("text"), batch.column("text").is_valid().to_pylist()
            new = [pseudonymised(t.decode("utf-8", "replace"), secret) for t in utf8(batch.column("text"))]
            texts = pa.array([t if ok else None for (t, _), ok in zip(new, given, strict=True)], pa.string())
            columns = [texts if i == at else c for i, c in enumerate(batch.columns)]
            yield pa.record_batch([*columns, pa.array([n for _, n in new], pa.int64())], names=[*batch.schema.names, "n_replaced"])

    return rows.mapInArrow(run, StructType([*rows.schema.fields, StructField("n_replaced", LongType())]))
