"""Detection patterns, validation and format-preserving permutation for each kind of PII."""

from __future__ import annotations

import ipaddress
import re
from collections.abc import Callable, Sequence
from datetime import date
from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

from tillwise.llm.feistel import FeistelCipher

DATE_ORDINALS = range(date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal())

_MONTHS = "January February March April May June July August September October November December".split()
_SHORT_MONTHS = [month[:3] for month in _MONTHS]
_OCTETS_BY_WIDTH = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
_SSN_FIELDS = (
    [area for area in range(1, 900) if area != 666],
    range(1, 100),
    range(1, 10_000),
)


class PiiKind(NamedTuple):
    """A PII type. ``permute`` returns the replacement for the pattern's ``value`` group, or None if it is invalid."""

    name: str
    pattern: re.Pattern[str]
    permute: Callable[[re.Match[str], FeistelCipher], str | None]


def _permute_chars(
    text: str, cipher: FeistelCipher, alphabets: Sequence[str] = (digits,)
) -> str:
    """Permute the characters that belong to one of ``alphabets``, leaving the rest unchanged."""
    char_alphabets = [
        next((alphabet for alphabet in alphabets if char in alphabet), char)
        for char in text
    ]
    return "".join(cipher.shift_symbols(text, char_alphabets))


def _permute_preserving_case(
    text: str, cipher: FeistelCipher, alphabets: Sequence[str]
) -> str:
    permuted = _permute_chars(text.lower(), cipher, alphabets)
    return "".join(
        new.upper() if old.isupper() else new for old, new in zip(text, permuted)
    )


def luhn_check_digit(payload: str) -> str:
    """Compute the Luhn check digit for a card number payload."""
    reversed_digits = [int(digit) for digit in reversed(payload) if digit in digits]
    return str(
        -(
            sum(sum(divmod(2 * digit, 10)) for digit in reversed_digits[::2])
            + sum(reversed_digits[1::2])
        )
        % 10
    )


def _permute_card(match: re.Match[str], cipher: FeistelCipher) -> str | None:
    number = match["value"]
    if luhn_check_digit(number[:-1]) != number[-1]:
        return None
    payload = number[0] + _permute_chars(number[1:-1], cipher)
    return payload + luhn_check_digit(payload)


def _build_iban(country: str, account: str) -> str:
    number = "".join(str(int(char, 36)) for char in account.replace(" ", "") + country)
    return f"{country}{98 - int(number + '00') % 97:02}{account}"


def _permute_iban(match: re.Match[str], cipher: FeistelCipher) -> str | None:
    country = match["value"][:2]
    account = match["value"][4:]
    if _build_iban(country, account) != match["value"]:
        return None
    return _build_iban(
        country, _permute_chars(account, cipher, (digits, ascii_uppercase))
    )


def _fields(
    text: str, separator: str, ranges: Sequence[Sequence[int]], cipher: FeistelCipher
) -> str | None:
    fields = text.split(separator)
    if not all(int(field) in allowed for field, allowed in zip(fields, ranges)):
        return None
    permuted = cipher.shift_symbols([int(field) for field in fields], ranges)
    return separator.join(
        str(number).zfill(len(field)) for number, field in zip(permuted, fields)
    )


def _permute_ssn(match: re.Match[str], cipher: FeistelCipher) -> str | None:
    return _fields(match["value"], "-", _SSN_FIELDS, cipher)


def _permute_ipv4(match: re.Match[str], cipher: FeistelCipher) -> str | None:
    return _fields(
        match["value"],
        ".",
        [_OCTETS_BY_WIDTH[len(octet)] for octet in match["value"].split(".")],
        cipher,
    )


def _permute_hex(match: re.Match[str], cipher: FeistelCipher) -> str:
    return _permute_preserving_case(match["value"], cipher, (digits, "abcdef"))


def _permute_ipv6(match: re.Match[str], cipher: FeistelCipher) -> str | None:
    try:
        ipaddress.IPv6Address(match["value"])
    except ValueError:
        return None
    return _permute_hex(match, cipher)


def _permute_phone(match: re.Match[str], cipher: FeistelCipher) -> str:
    return _permute_chars(match["value"], cipher)


def _permute_email(match: re.Match[str], cipher: FeistelCipher) -> str:
    return _permute_preserving_case(match["value"], cipher, (digits, ascii_lowercase))


def _permute_secret(match: re.Match[str], cipher: FeistelCipher) -> str:
    return _permute_chars(
        match["value"], cipher, (digits, ascii_lowercase, ascii_uppercase)
    )


def _permute_date(match: re.Match[str], cipher: FeistelCipher) -> str | None:
    year, month, day = match.group("year", "month", "day")
    try:
        month_number = (
            int(month) if month.isdigit() else _SHORT_MONTHS.index(month[:3]) + 1
        )
        date_index = DATE_ORDINALS.index(
            date(int(year), month_number, int(day)).toordinal()
        )
    except ValueError:
        return None
    permuted_date = date.fromordinal(
        DATE_ORDINALS[cipher.shift(date_index, len(DATE_ORDINALS))]
    )
    pad_width = (
        min(len(month), len(day)) if month.isdigit() else 1 + day.startswith("0")
    )
    month_names = _MONTHS if month in _MONTHS else _SHORT_MONTHS
    parts = {
        "year": str(permuted_date.year),
        "month": (
            str(permuted_date.month).zfill(pad_width)
            if month.isdigit()
            else month_names[permuted_date.month - 1]
        ),
        "day": str(permuted_date.day).zfill(pad_width),
    }
    first, second, third = sorted(parts, key=match.start)
    separators = (
        match.string[match.end(left) : match.start(right)]
        for left, right in ((first, second), (second, third))
    )
    return (
        parts[first]
        + next(separators)
        + parts[second]
        + next(separators)
        + parts[third]
    )


def _make_pii_kind(
    name: str, permute: Callable, value_pattern: str, before: str = "", after: str = ""
) -> PiiKind:
    """Build a ``PiiKind`` that matches the value and its required context, except inside a longer word or number."""
    pattern = rf"(?<![0-9A-Za-z])(?<!\d\.){before}(?P<value>{value_pattern}){after}(?![0-9A-Za-z]|\.\d)"
    return PiiKind(name, re.compile(pattern, re.ASCII), permute)


_YEAR = r"(?P<year>\d{4})"
_MONTH = r"(?P<month>\d\d?)"
_DAY = r"(?P<day>\d\d?)"
_MONTH_NAME = f"(?P<month>{'|'.join(_MONTHS + _SHORT_MONTHS)})"
_KEY_PREFIX = "(?:AKIA|ASIA|AIza|gh[pousr]_|xox[abprs]-|[sr]k_live_)"
_SECRET_NAME = (
    r"(?i:pass(?:word|wd)|secret|token|(?:api|access|secret|private)[_-]?key)"
)
_SECRET_VALUE = r"(?=[^\s\"',;]{0,2048}\d|[a-f]{8}|[A-F]{8})[^\s\"',;]{6,2048}"
_MAC = r"[0-9A-Fa-f]{2}(?::[0-9A-Fa-f]{2}){5}"

# Listed in priority order: when matches overlap, the earlier kind takes precedence.
PII_KINDS = (
    _make_pii_kind(
        "email",
        _permute_email,
        r"[\w.%+-]{1,64}@[\w-]{1,63}(?:\.[\w-]{1,63}){0,8}",
        after=r"\.[A-Za-z]{2,24}",
    ),
    _make_pii_kind("secret", _permute_secret, r"[\w-]{16,255}", before=_KEY_PREFIX),
    _make_pii_kind(
        "secret",
        _permute_secret,
        _SECRET_VALUE,
        before=rf"{_SECRET_NAME}[\"']? ?[=:] ?[\"']?",
    ),
    _make_pii_kind(
        "iban",
        _permute_iban,
        r"[A-Z]{2}\d\d(?: ?[0-9A-Z]{4}){2,7}(?: ?[0-9A-Z]{1,3})?(?<![A-Z]{3})",
    ),
    _make_pii_kind(
        "card",
        _permute_card,
        r"[2-6]\d{3}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5})",
    ),
    _make_pii_kind("ssn", _permute_ssn, r"\d{3}-\d\d-\d{4}"),
    _make_pii_kind("ip", _permute_ipv4, r"\d{1,3}(?:\.\d{1,3}){3}"),
    _make_pii_kind("ip", _permute_ipv6, r"[0-9A-Fa-f]{4}(?:::?[0-9A-Fa-f]{1,4}){2,7}"),
    _make_pii_kind("mac", _permute_hex, _MAC),
    _make_pii_kind(
        "phone",
        _permute_phone,
        r"(?:\(\d{3}\) ?|\d{3}[ .-]?)\d{3}[ .-]?\d{4}",
        before=r"\+1[ .-]?",
    ),
    _make_pii_kind("phone", _permute_phone, r"(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}"),
    _make_pii_kind(
        "phone",
        _permute_phone,
        r"\d(?:[ .()-]{0,2}\d){6,11}",
        before=r"\+(?:7|[2-9]\d(?:\d(?=[ .-]))?)[ .(-]{0,2}",
    ),
    _make_pii_kind(
        "date", _permute_date, f"{_YEAR}[/-]{_MONTH}[/-]{_DAY}", after=r"(?:T\d\d)?"
    ),
    _make_pii_kind("date", _permute_date, f"{_MONTH}/{_DAY}/{_YEAR}"),
    _make_pii_kind("date", _permute_date, f"{_DAY}[./-]{_MONTH}[./-]{_YEAR}"),
    _make_pii_kind("date", _permute_date, f"{_MONTH_NAME} {_DAY},? {_YEAR}"),
    _make_pii_kind("date", _permute_date, f"{_DAY} {_MONTH_NAME},? {_YEAR}"),
)

# Every PII match contains this pattern, so texts without it can be skipped.
PREFILTER_PATTERN = rf"[0-9@]|[=:] ?[\"']?[A-Fa-f]{{2}}|{_KEY_PREFIX}"
