"""Detection, validation and format-preserving replacement of personal identifiers (PII).

Each identifier type encodes a valid value as an integer, permutes it, and decodes the result to the
same format and length. Invalid values return ``None`` and are left unchanged.
"""

import re
import string
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from math import prod

# Takes an integer, its domain size and an optional validity predicate; returns the permuted integer.
Permute = Callable[..., int]

_FIRST_DAY = date(1900, 1, 1)
_LAST_DAY = date(2099, 12, 31)
# Valid IPv4 octet ranges, keyed by number of digits.
_OCTETS = {1: range(10), 2: range(10, 100), 3: range(100, 256)}


@dataclass(frozen=True)
class Identifier:
    kind: str
    pattern: re.Pattern
    replace: Callable[[str, Permute], str | None]


def _replace_email(value: str, permute: Permute) -> str:
    """Replace an address, preserving the TLD. Equal domains map to the same pseudonym."""
    local, domain, tld = re.fullmatch(r"(.+)@(.+)\.(.+)", value).groups()
    return f"{_permute_characters(local, permute)}@{_permute_characters(domain, permute)}.{tld}"


def _replace_iban(value: str, permute: Permute) -> str | None:
    """Replace an IBAN, preserving its letters and recomputing the two check digits."""

    def compute_check_digits(account: str) -> str:
        numeric = "".join(
            str(int(char, 36)) for char in account.replace(" ", "") + value[:2]
        )
        return f"{98 - int(numeric) * 100 % 97:02d}"

    if compute_check_digits(value[4:]) != value[2:4]:
        return None
    account = _substitute_digits(
        value[4:], _permute_characters(_extract_digits(value[4:]), permute)
    )
    return value[:2] + compute_check_digits(account) + account


def _replace_card_number(value: str, permute: Permute) -> str | None:
    """Replace a card number, preserving the first (network) digit and recomputing the Luhn digit."""

    def append_luhn_digit(payload: str) -> str:
        weighted = (
            int(digit) * (2 - i % 2) for i, digit in enumerate(reversed(payload))
        )
        return payload + str(-sum(sum(divmod(number, 10)) for number in weighted) % 10)

    digits = _extract_digits(value)
    if append_luhn_digit(digits[:-1]) != digits:
        return None
    return _substitute_digits(
        value, append_luhn_digit(digits[0] + _permute_characters(digits[1:-1], permute))
    )


def _replace_ssn(value: str, permute: Permute) -> str | None:
    def is_valid(number: int) -> bool:
        area = number // 10**6
        group = number // 10**4 % 100
        serial = number % 10**4
        return 0 < area < 900 and area != 666 and group > 0 and serial > 0

    number = int(_extract_digits(value))
    return (
        _substitute_digits(value, f"{permute(number, 10**9, is_valid):09d}")
        if is_valid(number)
        else None
    )


def _replace_phone(value: str, permute: Permute) -> str | None:
    """Replace all but the start of the country code, so a number maps alike with or without +1."""
    digits = _extract_digits(value)
    if not 8 <= len(digits) <= 15:
        return None
    prefix_len = 1 if value.startswith("+1") else 2 if value.startswith("+") else 0
    return _substitute_digits(
        value, digits[:prefix_len] + _permute_characters(digits[prefix_len:], permute)
    )


def _replace_ip_address(value: str, permute: Permute) -> str | None:
    octets = [int(octet) for octet in value.split(".")]
    domains = [_OCTETS[len(octet)] for octet in value.split(".")]
    if not all(octet in domain for octet, domain in zip(octets, domains)):
        return None
    return ".".join(map(str, _permute_mixed_radix(octets, domains, permute)))


def _replace_date(value: str, permute: Permute) -> str | None:
    """Replace a date, preferring MM/DD/YYYY to DD/MM/YYYY. The latter keeps its day above 12."""
    first, second, third = map(int, re.findall(r"\d+", value))
    min_day = 13 if "/" in value and 12 < first < 100 else 1
    if value[:4].isdigit():
        parts = (first, second, third)
        date_format = "%Y%m%d"
    elif "/" in value and first <= 12:
        parts = (third, first, second)
        date_format = "%m%d%Y"
    else:
        parts = (third, second, first)
        date_format = "%d%m%Y"
    try:
        parsed_date = date(*parts)
    except ValueError:
        return None
    if not _FIRST_DAY <= parsed_date <= _LAST_DAY:
        return None
    new_offset = permute(
        (parsed_date - _FIRST_DAY).days,
        (_LAST_DAY - _FIRST_DAY).days + 1,
        lambda days: (_FIRST_DAY + timedelta(days)).day >= min_day,
    )
    return _substitute_digits(
        value, (_FIRST_DAY + timedelta(new_offset)).strftime(date_format)
    )


def _extract_digits(value: str) -> str:
    return re.sub(r"\D", "", value)


def _substitute_digits(template: str, digits: Iterable[str]) -> str:
    digit_iter = iter(digits)
    return re.sub(r"\d", lambda _: next(digit_iter), template)


def _permute_characters(value: str, permute: Permute) -> str:
    """Map digits to digits, and letters to letters of the same script and case."""
    indices = [
        i for i, char in enumerate(value) if char.isalpha() or char in string.digits
    ]
    chars = [_reversible_lower(value[i]) for i in indices]
    result = list(value)
    for i, old, new in zip(
        indices, chars, _permute_mixed_radix(chars, [*map(_alphabet, chars)], permute)
    ):
        result[i] = new if old == value[i] else new.upper()
    return "".join(result)


def _reversible_lower(sign: str) -> str:
    return sign.lower() if sign.lower().upper() == sign else sign


def _alphabet(sign: str) -> Sequence[str]:
    """Return a character's substitution alphabet: for non-ASCII, similar nearby Unicode letters."""

    def has_uppercase(letter: str) -> bool:
        return letter != letter.upper() and letter == letter.upper().lower()

    if sign.isascii():
        return string.digits if sign.isdigit() else string.ascii_lowercase
    block = map(chr, range(ord(sign) & ~127, (ord(sign) | 127) + 1))
    letters = (
        char for char in block if char.isalpha() and char == _reversible_lower(char)
    )
    return [
        letter for letter in letters if has_uppercase(letter) == has_uppercase(sign)
    ]


def _permute_mixed_radix(
    values: Sequence, domains: Sequence[Sequence], permute: Permute
) -> list:
    """Permute ``values`` as one mixed-radix number, where each digit's base is its domain size."""
    number = 0
    for value, domain in zip(values, domains):
        number = number * len(domain) + domain.index(value)
    number = permute(number, prod(map(len, domains)))
    permuted = []
    for domain in reversed(domains):
        number, index = divmod(number, len(domain))
        permuted.append(domain[index])
    return permuted[::-1]


def _compile_with_boundaries(pattern: str) -> re.Pattern:
    """Compile ``pattern`` so that it cannot match inside a longer word or dotted number."""
    return re.compile(rf"(?<!\w)(?<!\d\.)(?:{pattern})(?!\w|\.\d)", re.ASCII)


# When matches overlap, the identifier listed first takes precedence.
IDENTIFIERS = (
    Identifier(
        "email",
        re.compile(
            r"(?<![\w.%+-])[\w.%+-]{1,64}+@(?:[\w-]{1,63}+\.){1,8}[A-Za-z]{2,24}"
        ),
        _replace_email,
    ),
    Identifier(
        "iban",
        _compile_with_boundaries(r"[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?\d{1,3})?"),
        _replace_iban,
    ),
    Identifier(
        "card",
        _compile_with_boundaries(
            r"\d{13,19}|\d{4}([ -])(?:\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{4,5})"
        ),
        _replace_card_number,
    ),
    Identifier(
        "social_security", _compile_with_boundaries(r"\d{3}-\d\d-\d{4}"), _replace_ssn
    ),
    Identifier(
        "phone",
        _compile_with_boundaries(
            r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}"
            r"|\+1(?: ?\d{3}){2} ?\d{4}"
            r"|\+[2-9]\d{0,2}(?: ?\(\d{1,4}\))?(?:[ -]?\d){6,12}"
        ),
        _replace_phone,
    ),
    Identifier(
        "ip_address",
        _compile_with_boundaries(r"\d{1,3}(?:\.\d{1,3}){3}"),
        _replace_ip_address,
    ),
    Identifier(
        "date",
        _compile_with_boundaries(r"\d{4}([-/])\d\d\1\d\d|\d\d([-./])\d\d\2\d{4}"),
        _replace_date,
    ),
)
