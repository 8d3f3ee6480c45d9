"""Format-preserving pseudonyms for personal data in texts.

Card and bank account numbers, phone numbers, IP addresses, dates, e-mail addresses
and secrets (quoted, or behind a name like `api_key`) are found by pattern and
validated (check digits, octets up to 255, real calendar dates). Each valid value is then moved by a keyed permutation to another
value of its own format: a Feistel network over the positions of the value in the
list of all values of that format, walked on until the result is valid again.
Equal values get equal pseudonyms in every document, also if one is written with
other separators, and the key holder can undo it.
"""

from __future__ import annotations

import datetime
import hashlib
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

ROUNDS = 8
FIRST_DAY = datetime.date(1900, 1, 1).toordinal()
DAYS = datetime.date(2100, 1, 1).toordinal() - FIRST_DAY
OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
FOUND = re.compile(
    r"(?P<email>[A-Za-z0-9][A-Za-z0-9._%+-]{0,63}@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)"
    r"|(?<![A-Za-z0-9])(?=[aksptAKSPT])(?P<named>(?i:(?:api|access|private|secret)[_-]?key|secret|token|password|passwd|pwd)[\"']?\s{0,3}[:=]\s{0,3}[\"']?"
    r"(?=[A-Za-z_+/-]{0,99}\d)[A-Za-z0-9_+/-]{8,})"
    r"|(?P<secret>(?<==)\s?[\"'][A-Za-z0-9_+/-]{16,}=*[\"'])"
    r"|(?<![A-Za-z0-9])(?P<iban>[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)(?![A-Za-z0-9])"
    r"|(?=[\d+(])(?:"  # one look rules out all of these at most places
    rf"(?<![\d.])(?P<ip>{OCTET}(?:\.{OCTET}){{3}})(?!\.?\d)"
    r"|(?<![\d-])(?P<date>(?:19|20)\d\d-\d\d-\d\d)(?![\d-])"
    r"|(?<![\d./])(?P<date_other>\d\d(?:/\d\d/|\.\d\d\.)(?:19|20)\d\d|(?:19|20)\d\d/\d\d/\d\d)(?![./]?\d)"
    r"|(?P<phone>\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d(?:[ .-]?\d){5,11})(?!\.?\d)"
    r"|(?<!\d)(?P<phone_local>\(\d{3}\) ?\d{3}-\d{4}|\d{3}-\d{3}-\d{4})(?!\d)"
    r"|(?<!\d)(?P<ssn>\d{3}-\d\d-\d{4})(?!\d)"
    r"|(?<!\d)(?P<card>(?:\d{4}[ -]?){3}\d{4}|\d{4}[ -]?\d{6}[ -]?\d{5}|\d{13,19})(?!\d))",
    re.ASCII,
)
#: Calling codes of one and two digits; all others have three.
SHORT_CODES = set(
    "1 7 20 27 30 31 32 33 34 36 39 40 41 43 44 45 46 47 48 49 51 52 53 54 55 56 57 58 60 61 62 63 64 65 66 81 82 84 86 "
    "90 91 92 93 94 95 98".split()
)
ALPHABETS = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
HEX = re.compile(r"[\W_]*(?:[0-9a-f]+|[0-9A-F]+)[\W_]*")


def permute(value: int, size: int, key: bytes, tweak: str, undo: bool = False) -> int:
    """A keyed permutation of 0 .. size - 1."""
    if size < 2:
        return value
    half = (size - 1).bit_length() + 1 >> 1
    mask, width = (1 << half) - 1, half + 15 >> 3
    while True:  # values past the end are moved on until one falls inside
        left, right = value >> half, value & mask
        for number in range(ROUNDS)[:: -1 if undo else 1]:
            turned = left if undo else right
            digest = hashlib.blake2b(turned.to_bytes(width, "big"), digest_size=min(width, 64), key=key, person=hashlib.blake2b(f"{tweak}{number}{size}".encode(), digest_size=16).digest()).digest()
            mixed = int.from_bytes(digest * (width // len(digest) + 1), "big") & mask
            left, right = (right ^ mixed, left) if undo else (right, left ^ mixed)
        value = left << half | right
        if value < size:
            return value


def _is_hex(value: str) -> bool:
    return len(value) >= 16 and HEX.fullmatch(value) is not None and not value.isdecimal()


def _letters(value: str, key: bytes, tweak: str, undo: bool) -> str:
    """Permute digits and letters among values with the same kinds of characters in the same places.

    Long hexadecimal values stay hexadecimal.
    """
    hexadecimal, numbered = _is_hex(value), any(c in ALPHABETS[0] for c in value)
    alphabets = [("0123456789abcdef" if value.lower() == value else "0123456789ABCDEF")] if hexadecimal else ALPHABETS
    kinds = [next((a for a in alphabets if c in a), None) for c in value]
    number, size = 0, 1
    for c, kind in zip(value, kinds):
        if kind:
            number, size = number * len(kind) + kind.index(c), size * len(kind)
    while True:  # walk on until the value would be found and read in the same way again
        number = rest = permute(number, size, key, tweak, undo)
        out = []
        for c, kind in zip(reversed(value), reversed(kinds)):
            if kind:
                rest, digit = divmod(rest, len(kind))
                c = kind[digit]
            out.append(c)
        new = "".join(reversed(out))
        if _is_hex(new) == hexadecimal and any(c in ALPHABETS[0] for c in new) == numbered and (not hexadecimal or (new.lower() == new) == (value.lower() == value)):
            return new


def _named(value: str, key: bytes, undo: bool) -> str:
    start = re.search(r"[:=]\s*[\"']?", value).end()
    return value[:start] + _letters(value[start:], key, "secret", undo)


def _iban(value: str, key: bytes, undo: bool) -> str | None:
    plain = value.replace(" ", "")

    def check_digits(account: str) -> str:
        return str(98 - int("".join(str(int(c, 36)) for c in f"{account}{plain[:2]}00")) % 97).zfill(2)

    if not 15 <= len(plain) <= 34 or check_digits(plain[4:]) != plain[2:4]:
        return None
    account = _letters(plain[4:], key, f"iban{plain[:2]}", undo)
    new = iter(plain[:2] + check_digits(account) + account)
    return "".join(c if c == " " else next(new) for c in value)


def luhn_digit(digits: str) -> str:
    """The check digit that completes `digits`."""
    total = sum(sum(divmod(int(c) * (2 - i % 2), 10)) for i, c in enumerate(reversed(digits)))
    return str(-total % 10)


def _digits(value: str, key: bytes, tweak: str, undo: bool, keep: int = 0) -> str:
    """Permute the digits after the first `keep`; separators stay and do not matter."""
    digits = re.sub(r"\D", "", value)
    moved = permute(int(digits[keep:]), 10 ** (len(digits) - keep), key, f"{tweak}{digits[:keep]}", undo)
    new = iter(digits[:keep] + str(moved).zfill(len(digits) - keep))
    return re.sub(r"\d", lambda _: next(new), value)


def _card(value: str, key: bytes, undo: bool) -> str | None:
    digits = re.sub(r"\D", "", value)
    if luhn_digit(digits[:-1]) != digits[-1] or len(set(digits)) == 1:
        return None
    body = _digits(digits[:-1], key, "card", undo)
    new = iter(body + luhn_digit(body))
    return re.sub(r"\d", lambda _: next(new), value)


def _date(value: str, key: bytes, undo: bool) -> str | None:
    """Dates keep their form. Those that end in the year start with the day, unless only the month can come first."""
    mark = value[4] if value[4] in "-/" else value[2]
    year_first = value[4] == mark
    forms = [f"%Y{mark}%m{mark}%d"] if year_first else [f"%d{mark}%m{mark}%Y", f"%m{mark}%d{mark}%Y"]

    def read(text: str) -> tuple[str, int] | None:
        for form in forms:
            try:
                return form, datetime.datetime.strptime(text, form).toordinal() - FIRST_DAY
            except ValueError:
                pass
        return None

    found = read(value)
    if found is None:
        return None
    form, day = found
    while True:
        day = permute(day, DAYS, key, "date", undo)
        new = datetime.date.fromordinal(FIRST_DAY + day).strftime(form)
        if read(new) == (form, day):
            return new


def _phone(value: str, key: bytes, undo: bool) -> str:
    """Keep the calling code. Numbers without one count as North American, whose format they have."""
    if value[0] != "+":
        return _digits(f"1{value}", key, "phone", undo, keep=1)[1:]
    digits = re.sub(r"\D", "", value)
    return _digits(value, key, "phone", undo, keep=next((n for n in (1, 2) if digits[:n] in SHORT_CODES), 3))


def _ip(value: str, key: bytes, undo: bool) -> str:
    number = int.from_bytes(bytes(map(int, value.split("."))), "big")
    return ".".join(map(str, permute(number, 1 << 32, key, "ip", undo).to_bytes(4, "big")))


def _email(value: str, key: bytes, undo: bool) -> str:
    name, _, host = value.partition("@")
    return f"{_letters(name, key, 'email' + host.lower(), undo)}@{host}"


KINDS: dict[str, Callable[[str, bytes, bool], str | None]] = {
    "email": _email,
    "secret": lambda value, key, undo: _letters(value, key, "secret", undo),
    "ip": _ip,
    "named": _named,
    "iban": _iban,
    "date": _date,
    "date_other": _date,
    "phone": _phone,
    "phone_local": _phone,
    "ssn": lambda value, key, undo: _digits(value, key, "ssn", undo),
    "card": _card,
}


def replace_values(text: str, key: bytes, undo: bool = False) -> tuple[str, int]:
    """The text with every valid value permuted, and their number."""
    count = 0

    def change(match: re.Match) -> str:
        nonlocal count
        new = _changed(match.lastgroup, match.group(), key, undo)
        count += new is not None
        return match.group() if new is None else new

    return FOUND.sub(change, text), count


@lru_cache(maxsize=50_000)
def _changed(kind: str, value: str, key: bytes, undo: bool) -> str | None:
    return KINDS[kind](value, key, undo)


def pseudonymize(text: Column, key: bytes, undo: bool = False) -> Column:
    """A struct per text: `text` with pseudonyms, `values` replaced. Null and empty texts stay as they are, with 0 values.

    `key` has 1 to 64 bytes; keep it outside the data. With `undo` the same key restores
    the text.
    """
    if not 1 <= len(key) <= 64:
        raise ValueError("the key must have 1 to 64 bytes")

    @F.arrow_udf("text string, values int")
    def replace(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = [(None, 0) if t is None else replace_values(t, key, undo) for t in texts.to_pylist()]
            yield pa.StructArray.from_arrays([pa.array([t for t, _ in found], pa.string()), pa.array([n for _, n in found], pa.int32())], ["text", "values"])

    return replace(text)
