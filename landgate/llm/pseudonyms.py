"""Format-preserving pseudonyms for personal numbers, dates and addresses in texts.

A value that passes its kind's check is replaced by another value of the same kind and
format: a card number by a card number with a right check digit, a date by a date. A keyed
Feistel network permutes all values of a format, so equal values get equal pseudonyms in
every document, different values stay different, and whoever holds the key can undo it.

Defined results for odd input: null texts stay null; texts without personal values are
returned as they are; repeated rows are each treated; only the named columns are read.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
FIRST_DAY, LAST_DAY = dt.date(1900, 1, 1), dt.date(2099, 12, 31)

# What may stand between the digits of a phone number. Where its length is open, a blank does
# not lead on to a value of another kind.
SPACER = r"(?:[ ]?\(|\)[ ]?|[ ./-])?"
GAP = r"""(?:[ ]?\(|\)[ ]?|[./-]|[ ](?!
    \d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)|\d{4}-\d\d-\d\d(?!\d)|\d\d?\.\d\d?\.\d{4}|\d\d/\d\d/\d{4}|\d{3}-\d\d-\d{4}|\d{13}
    |\d{4}(?:[ -]\d{4}){2}[ -]\d|\d{4}[ -]\d{6}[ -]\d{4}))?"""
COUNTRY = r"1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|(?:2[1-689]|3[578]|42|5[09]|6[7-9]|8[0578]|9[679])\d"
PHONES = "|".join([
    r"\+\d{1,3}[ ]?\(\d{3}\)[ ]?\d{3}[ -]\d{4}(?!\d)",
    r"(?<![\d(])\(\d{3}\)[ ]?\d{3}-\d{4}(?!\d)",
    # With a country code: first the countries whose numbers all have one length.
    rf"(?<![\w+])\+(?:(?:1|7|44)(?:[ ]?\(0\))?(?:{SPACER}\d){{10}}|(?:3[134]|4[18]|351)(?:[ ]?\(0\))?(?:{SPACER}\d){{9}}"
    rf"|4[57](?:{SPACER}\d){{8}}|(?:{COUNTRY})(?:[ ]?\(0\))?(?:{GAP}\d){{6,12}})(?!\d)",
    # North America: 521-555-6210.
    r"(?<![\d.-])(?:1-)?[2-9]\d\d-[2-9]\d\d-\d{4}(?![\d-])|(?<![\d.-])[2-9]\d\d\.[2-9]\d\d\.\d{4}(?!\.?\d)",
    r"(?<![\d.-])(?<!\d[ ])[2-9]\d\d[ ][2-9]\d\d[ ]\d{4}(?![ -]?\d)",
    # France (06 12 34 56 78) and Spain (612 34 56 78, 91 123 45 67), but no tables of small numbers.
    r"(?<![\d.-])(?<![ ]\d\d[ ])(?:0[1-9](?:(?:[ ]\d\d){4}|(?:\.\d\d){4}|(?:-\d\d){4})"
    r"|[6-9]\d\d(?:[ ]\d\d){3}|[89]\d[ ]\d{3}[ ]\d\d[ ]\d\d)(?![\d-]|\.\d|[ ]\d\d?(?![\d./-]))",
    # Germany: 030 1234567, 0171/1234567, (030) 123 45 67.
    r"(?<![\d.-])(?<!\d[ ])0[1-9]\d{1,3}(?:[ ]/[ ]|[ /-])(?:\d{6,8}(?![\d-])|\d{3,4}[ -]\d{2,4}(?:[ -]\d\d)?(?![ -]?\d))",
    r"\(0[1-9]\d{1,3}\)[ ]?(?!\d{4}(?:[ -]\d{4}){2})(?:\d{6,8}|\d{3,4}[ -]\d{2,4}(?:[ -]\d\d(?!\d))?)(?![\d-])",
])

PATTERNS = re.compile(rf"""
    (?P<email>(?<![\w.+-])[A-Za-z0-9][\w.+-]*(?=@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+))
  | (?P<secret>(?<=["'])[0-9A-Fa-f]{{32,128}}(?=["']))
  | (?=[\d+(])(?:
        (?P<iso_date>(?<![\d-])\d{{4}}-\d\d-\d\d(?![\d-]))
      | (?P<day_date>(?<![\d/])\d\d/\d\d/\d{{4}}(?![\d/]))
      | (?P<dot_date>(?<![\d.])\d\d?\.[ ]?\d\d?\.[ ]?\d{{4}}(?!\.?\d))
      | (?P<ip>(?<![\d.])\d{{1,3}}(?:\.\d{{1,3}}){{3}}(?!\.?\d))
      | (?P<ssn>(?<![\d-])\d{{3}}-\d\d-\d{{4}}(?![\d-]))
      | (?P<phone>{PHONES})
    )
""", re.VERBOSE | re.ASCII)
PHONE_HEAD = re.compile(rf"\+\d{{1,3}}(?=[ ]?\(\d{{3}}\)[ ]?\d{{3}}[ -]\d{{4}}$)|\+(?:{COUNTRY})(?:[ ]?\(0\))?|1-|\(?0(?=[1-9][\d ./()-]*$)|", re.ASCII)

# A card number may stand in a longer row of digit groups, next to its security code or expiry.
DIGIT_ROWS = re.compile(r"(?<![\d-])\d(?:[ -]?\d){12,}(?![\d-])", re.ASCII)
DIGITS = re.compile(r"\d+", re.ASCII)
CARD_DIGITS = range(13, 20)


def permute(value: int, size: int, key: bytes, tweak: str, undo: bool = False) -> int:
    """A keyed permutation of ``range(size)``: a balanced Feistel network, walked until it lands inside."""
    half = max(1, -(-(size - 1).bit_length() // 2))
    mask = (1 << half) - 1
    width = -(-half // 8)

    def mix(number: int, part: int) -> int:
        data = f"{tweak}|{size}|{number}|".encode() + part.to_bytes(width, "big")
        return int.from_bytes(hashlib.blake2b(data, key=key, digest_size=min(64, width + 1)).digest(), "big") & mask

    while True:
        left, right = value >> half, value & mask
        for number in reversed(range(ROUNDS)) if undo else range(ROUNDS):
            if undo:
                left, right = right ^ mix(number, left), left
            else:
                left, right = right, left ^ mix(number, right)
        value = left << half | right
        if value < size:
            return value


def check_digit(digits: str) -> str:
    """The last digit that makes a card number valid."""
    doubled = (2 * int(d) - 9 * (d > "4") if i % 2 == 0 else int(d) for i, d in enumerate(reversed(digits)))
    return str(-sum(doubled) % 10)


def _refill(template: str, digits: str) -> str:
    """``template`` with its digits replaced in order."""
    new = iter(digits)
    return "".join(next(new) if c.isdigit() else c for c in template)


def _spell(value: str, alphabets: list[str], key: bytes, tweak: str, undo: bool) -> str:
    """Permute characters that belong to an alphabet among all spellings with the same layout."""
    sets = [next((a for a in alphabets if c in a), "") for c in value]
    number, size = 0, 1
    for c, letters in zip(value, sets):
        if letters:
            number, size = number * len(letters) + letters.index(c), size * len(letters)
    number = permute(number, size, key, tweak, undo) if size > 1 else 0
    out = []
    for c, letters in zip(reversed(value), reversed(sets)):
        if letters:
            number, at = divmod(number, len(letters))
            c = letters[at]
        out.append(c)
    return "".join(reversed(out))


def _number_range(number: str) -> tuple[int, bool]:
    """What the phone patterns check of a national number; a pseudonym keeps it."""
    return sum(number[0] >= low for low in "12689"), len(number) == 10 and number[3] > "1"


def pseudonym(kind: str, value: str, key: bytes, undo: bool = False) -> str | None:
    """Another value of the same kind and format; none when ``value`` fails the kind's check."""
    digits = "".join(c for c in value if c.isdigit())
    if kind == "card":
        if check_digit(digits[:-1]) != digits[-1] or not digits.strip("0"):
            return None
        # The first digit names the network and stays.
        size = 10 ** (len(digits) - 2)
        body = digits[0] + str(permute(int(digits[1:-1]), size, key, f"card{digits[0]}", undo)).zfill(len(digits) - 2)
        return _refill(value, body + check_digit(body))
    if kind in ("iso_date", "day_date"):
        form = "%Y-%m-%d" if kind == "iso_date" else "%d/%m/%Y"
        try:
            day = dt.datetime.strptime(value, form).date()
        except ValueError:
            return None
        if not FIRST_DAY <= day <= LAST_DAY:
            return None
        days = (LAST_DAY - FIRST_DAY).days + 1
        return (FIRST_DAY + dt.timedelta(permute((day - FIRST_DAY).days, days, key, "date", undo))).strftime(form)
    if kind == "dot_date":
        day, month, year = DIGITS.findall(value)
        try:
            new = dt.date(int(year), int(month), int(day))
        except ValueError:
            return None
        if not FIRST_DAY <= new <= LAST_DAY:
            return None
        days = (LAST_DAY - FIRST_DAY).days + 1
        while True:
            new = FIRST_DAY + dt.timedelta(permute((new - FIRST_DAY).days, days, key, "date", undo))
            # A day or month written with one digit gets another one with one digit.
            spelt = f"{new.day:0{len(day)}}{new.month:0{len(month)}}{new.year}"
            if len(spelt) == len(day + month + year) and (len(day) > 1 or new.day < 10):
                return _refill(value, spelt)
    if kind == "ip":
        parts = [int(p) for p in value.split(".")]
        if max(parts) > 255 or any(str(int(p)) != p for p in value.split(".")):
            return None
        return ".".join(map(str, permute(int.from_bytes(bytes(parts), "big"), 1 << 32, key, "ip", undo).to_bytes(4, "big")))
    if kind == "ssn":
        return _refill(value, str(permute(int(digits), 10 ** len(digits), key, kind, undo)).zfill(len(digits)))
    if kind == "phone":
        # A country code or a leading zero stays; the national number is permuted.
        head = PHONE_HEAD.match(value).group()
        own = "".join(DIGITS.findall(value[len(head):]))
        new = own
        while True:
            new = str(permute(int(new), 10 ** len(own), key, kind, undo)).zfill(len(own))
            if _number_range(new) == _number_range(own):
                return head + _refill(value[len(head):], new)
    alphabets = [string.ascii_lowercase, string.ascii_uppercase, string.digits]
    if kind == "secret" and value.upper() in (value, value.swapcase()):
        alphabets = [string.digits + ("ABCDEF" if value.isupper() else "abcdef")]
    elif kind == "secret":
        alphabets = ["abcdef", "ABCDEF", string.digits]
    while True:
        value, capitals = _spell(value, alphabets, key, kind, undo), value.isupper()
        if value.isupper() == capitals:
            return value


def card_spans(row: str) -> list[tuple[int, int]]:
    """Where card numbers stand in a row of digit groups: whole groups that end in the right check digit.

    Groups of one or two digits only count as the last of a card number or when the whole row
    is one number; else most tables of small numbers would hold a card number by chance.
    """
    groups = [m.span() for m in DIGITS.finditer(row)]
    found = []
    for first, (start, _) in enumerate(groups):
        digits, short = "", 0
        for last in range(first, min(first + CARD_DIGITS[-1], len(groups))):
            low, end = groups[last]
            if len(digits) + end - low > CARD_DIGITS[-1] or short and (first or len(groups) > CARD_DIGITS[-1]):
                break
            digits += row[low:end]
            whole = first == 0 and last == len(groups) - 1
            if len(digits) in CARD_DIGITS and (whole or not short) and check_digit(digits[:-1]) == digits[-1] and digits.strip("0"):
                # Where two overlap, the likelier one counts: unbroken, without a short group, of a large network, longer.
                rank = (first != last, end - low < 3, digits[0] not in "3456", -len(digits))
                found.append((rank, start, end))
            short += end - low < 3
    taken: list[tuple[int, int]] = []
    used = bytearray(len(row))
    for _, start, end in sorted(found):
        if not any(used[start:end]):
            used[start:end] = b"\1" * (end - start)
            taken.append((start, end))
    return sorted(taken)


def replace_values(text: str, key: bytes, undo: bool = False) -> tuple[str, list[tuple[str, str]]]:
    """The text with pseudonyms in place, and the (kind, pseudonym) pairs in order.

    Each pseudonym can be undone by itself. In a whole text, a card number written in groups may
    by chance form another valid number with the digits beside it, and is then undone as that one.
    """
    found: list[tuple[str, str]] = []
    parts: list[str] = []
    done = 0

    def put(kind: str, start: int, end: int, new: str) -> None:
        nonlocal done
        parts.extend((text[done:start], new))
        found.append((kind, new))
        done = end

    def put_cards(stop: int) -> None:
        for row in DIGIT_ROWS.finditer(text, done, stop):
            for start, end in card_spans(row.group()):
                start, end = row.start() + start, row.start() + end
                put("card", start, end, pseudonym("card", text[start:end], key, undo))

    at = 0
    while match := PATTERNS.search(text, at):
        new = pseudonym(match.lastgroup, match.group(), key, undo)
        if new is None:
            at = DIGITS.search(text, match.start()).end()
            continue
        put_cards(match.start())
        put(match.lastgroup, *match.span(), new)
        at = match.end()
    put_cards(len(text))
    return "".join([*parts, text[done:]]), found


def pseudonymise(docs: DataFrame, key: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, the text with pseudonyms, ``n_values`` and the ``pseudonyms`` by kind."""
    schema = "id long, text string, n_values int, pseudonyms array<struct<kind: string, value: string>>"
    pairs = pa.list_(pa.struct([("kind", pa.string()), ("value", pa.string())]))

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = [(None, []) if t is None else replace_values(t, key) for t in batch.column("text").to_pylist()]
            values = [[{"kind": k, "value": v} for k, v in found] for _, found in done]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([t for t, _ in done], pa.string()),
                 pa.array([len(v) for v in values], pa.int32()), pa.array(values, pairs)], ["id", "text", "n_values", "pseudonyms"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(replace, schema).withColumnsRenamed({"id": id_col, "text": text_col})
