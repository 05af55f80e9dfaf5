"""Format-preserving pseudonymisation of PII using a keyed Feistel permutation.

Only valid values are replaced, and their pseudonyms are also valid: checksums pass and dates exist. A pseudonym
depends only on the value and the key, not on spacing or formatting, so equal values stay linkable across documents
and runs without a lookup table or shuffle. Anyone with the key can reverse the mapping.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterable
from datetime import date
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from reelrank.llm.batches import to_numpy_mask
from reelrank.llm.feistel import FeistelCipher
from reelrank.llm.frames import with_batch_results

_RESULT_SCHEMA = "text string, spans array<struct<kind: string, start: int, end: int>>"
_FIRST_DAY = date(1900, 1, 1).toordinal()
_LAST_DAY = date(2099, 12, 31).toordinal()
_MONTHS = "January February March April May June July August September October November December".split()
_MONTH_PATTERN = f"(?i:{'|'.join(_MONTHS)})"
_ALPHABETS = (string.digits, string.ascii_lowercase, string.ascii_uppercase)
_OCTET_RANGES = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
_SSN_FIELD_RANGES = (
    [area for area in range(1, 900) if area != 666],
    range(1, 100),
    range(1, 10_000),
)
_SUBSCRIBER_DIGITS = 10


def pseudonymise(docs: DataFrame, key: bytes) -> DataFrame:
    """Replace PII in `text` with pseudonyms and add their `spans` (kind, start, end).

    Supported kinds are email, iban, date, ssn, ipv4, card and phone. Spans are zero-based, end-exclusive character
    offsets into the output text. Null text stays null and, like text without PII, has no spans. Texts are scanned in
    full regardless of length, and duplicate rows get the same result.
    """
    return _replace_pii_in_docs(docs, FeistelCipher(key))


def depseudonymise(docs: DataFrame, key: bytes) -> DataFrame:
    """Reverse `pseudonymise`. Single-digit days and months may be restored with a leading zero."""
    return _replace_pii_in_docs(docs, FeistelCipher(key, backwards=True))


def _replace_pii_in_docs(docs: DataFrame, cipher: FeistelCipher) -> DataFrame:
    if not cipher.key:
        raise ValueError("the key must not be empty")
    return with_batch_results(
        docs, "text", partial(_replace_pii_in_batch, cipher), _RESULT_SCHEMA
    )


def _replace_pii_in_batch(cipher: FeistelCipher, texts: pa.Array) -> dict:
    candidate_mask = to_numpy_mask(pc.match_substring_regex(texts, "[0-9@]"))
    results = [
        replace_pii(text, cipher) if is_candidate else (text, [])
        for text, is_candidate in zip(texts.to_pylist(), candidate_mask)
    ]
    return dict(zip(("text", "spans"), map(list, zip(*results))))


def replace_pii(
    text: str, cipher: FeistelCipher
) -> tuple[str, list[tuple[str, int, int]]]:
    """Replace valid PII values from left to right and return the new text with the replacement spans."""
    parts = []
    spans = []
    last_end = 0
    offset_shift = 0
    position = 0
    while match := _PII_CANDIDATE_RE.search(text, position):
        replacement = _PII_TYPES[match.lastgroup][1](match[0], cipher)
        if replacement is None:
            position = match.start() + 1
            continue
        parts += [text[last_end : match.start()], replacement]
        spans.append(
            (
                match.lastgroup,
                match.start() + offset_shift,
                match.start() + offset_shift + len(replacement),
            )
        )
        offset_shift += len(replacement) - len(match[0])
        last_end = position = match.end()
    return "".join(parts) + text[last_end:], spans


def _extract_alphanumerics(value: str) -> str:
    return "".join(re.findall("[0-9A-Za-z]", value))


def _apply_format(value: str, chars: Iterable[str]) -> str:
    """Replace the letters and digits of `value` with `chars`, in order, preserving separators."""
    char_iter = iter(chars)
    return re.sub("[0-9A-Za-z]", lambda _: next(char_iter), value)


def _encrypt_alphanumerics(chars: str, cipher: FeistelCipher, domain: str) -> str:
    """Encrypt `chars`, mapping digits to digits and letters to letters of the same case."""
    alphabets = [
        next(alphabet for alphabet in _ALPHABETS if char in alphabet) for char in chars
    ]
    return "".join(cipher.fields(chars, alphabets, domain))


def _encrypt_email(value: str, cipher: FeistelCipher) -> str | None:
    """Encrypt an email address, preserving the top-level domain and capitalisation."""
    address, _, tld = value.rpartition(".")
    if not (chars := _extract_alphanumerics(address)):
        return None
    char_pairs = zip(chars, _encrypt_alphanumerics(chars.lower(), cipher, "email"))
    return f"{_apply_format(address, (new.upper() if old.isupper() else new for old, new in char_pairs))}.{tld}"


def _encrypt_iban(value: str, cipher: FeistelCipher) -> str | None:
    """Encrypt an IBAN, preserving the country code and recomputing the check digits."""

    def build_iban(account: str) -> str:
        number = int("".join(str(int(char, 36)) for char in f"{account}{value[:2]}00"))
        return f"{value[:2]}{98 - number % 97:02d}{account}"

    chars = _extract_alphanumerics(value)
    if len(chars) < 15 or build_iban(chars[4:]) != chars:
        return None
    return _apply_format(
        value,
        build_iban(_encrypt_alphanumerics(chars[4:], cipher, f"iban/{value[:2]}")),
    )


def _encrypt_card(value: str, cipher: FeistelCipher) -> str | None:
    """Encrypt a card number, preserving the first digit (the issuer category) and recomputing the Luhn digit."""

    def append_luhn_digit(digits: str) -> str:
        luhn_terms = (
            sum(divmod(int(digit) * (2 - i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        return f"{digits}{-sum(luhn_terms) % 10}"

    digits = _extract_alphanumerics(value)
    if append_luhn_digit(digits[:-1]) != digits:
        return None
    return _apply_format(
        value,
        append_luhn_digit(
            digits[0]
            + _encrypt_alphanumerics(digits[1:-1], cipher, f"card/{digits[0]}")
        ),
    )


def _encrypt_phone(value: str, cipher: FeistelCipher) -> str | None:
    """Encrypt at most the last ten digits, so a number maps the same way with or without its country code."""
    digits = _extract_alphanumerics(value)
    if not 8 <= len(digits) <= 15:
        return None
    country_match = re.match(r"\+(\d{1,3})\D", value)
    prefix_len = max(
        len(country_match[1]) if country_match else 0, len(digits) - _SUBSCRIBER_DIGITS
    )
    return _apply_format(
        value,
        digits[:prefix_len]
        + _encrypt_alphanumerics(digits[prefix_len:], cipher, "phone"),
    )


def _encrypt_ssn(value: str, cipher: FeistelCipher) -> str | None:
    numbers = [int(field) for field in value.split("-")]
    if not all(
        number in valid_range for number, valid_range in zip(numbers, _SSN_FIELD_RANGES)
    ):
        return None
    return "{:03d}-{:02d}-{:04d}".format(
        *cipher.fields(numbers, _SSN_FIELD_RANGES, "ssn")
    )


def _encrypt_ipv4(value: str, cipher: FeistelCipher) -> str | None:
    """Encrypt an IPv4 address, preserving the number of digits in each octet."""
    octets, valid_ranges = zip(
        *((int(part), _OCTET_RANGES[len(part)]) for part in value.split("."))
    )
    if not all(
        octet in valid_range for octet, valid_range in zip(octets, valid_ranges)
    ):
        return None
    return ".".join(map(str, cipher.fields(octets, valid_ranges, "ipv4")))


def _encrypt_date(value: str, cipher: FeistelCipher) -> str | None:
    """Encrypt a date within the years 1900 to 2099, preserving its format."""
    order = _infer_date_order(value)
    fields = dict(zip(order, re.findall(r"\w+", value)))
    month = (
        int(fields["m"])
        if fields["m"].isdigit()
        else _MONTHS.index(fields["m"].capitalize()) + 1
    )
    try:
        ordinal = date(int(fields["y"]), month, int(fields["d"])).toordinal()
    except ValueError:
        return None
    if not _FIRST_DAY <= ordinal <= _LAST_DAY:
        return None
    while True:
        ordinal = _FIRST_DAY + cipher.number(
            ordinal - _FIRST_DAY, _LAST_DAY - _FIRST_DAY + 1, "date"
        )
        formatted = _format_date_like(value, order, date.fromordinal(ordinal))
        if _infer_date_order(formatted) == order:
            return formatted


def _infer_date_order(value: str) -> str:
    """Infer a date's field order. Slash-separated dates are month-first unless the first field exceeds 12."""
    first_field = re.match(r"\w+", value)[0]
    if not first_field.isdigit():
        return "mdy"
    if len(first_field) == 4:
        return "ymd"
    return "mdy" if "/" in value and int(first_field) <= 12 else "dmy"


def _format_date_like(value: str, order: str, new_date: date) -> str:
    field_values = (
        {"y": new_date.year, "m": new_date.month, "d": new_date.day}[field]
        for field in order
    )

    def format_field(match: re.Match) -> str:
        if match[0].isdigit():
            return str(next(field_values)).zfill(len(match[0]))
        month_name = _MONTHS[next(field_values) - 1]
        return (
            month_name.upper()
            if match[0].isupper()
            else month_name.lower() if match[0].islower() else month_name
        )

    return re.sub(r"\w+", format_field, value)


# Maps each PII type, in order of precedence, to its regex and the function that validates and encrypts a match.
_PII_TYPES = {
    "email": (
        r"(?u:[\w.%+-]{1,64}+@(?:[\w-]{1,63}+\.){1,8})[A-Za-z]{2,24}",
        _encrypt_email,
    ),
    "iban": (
        r"[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: \d{1,3})?)",
        _encrypt_iban,
    ),
    "date": (
        r"\d{4}(?:-\d\d-\d\d|/\d\d?/\d\d?)|\d\d?(?:/\d\d?/|\.\d\d?\.|-\d\d?-)\d{4}"
        rf"|\d\d? {_MONTH_PATTERN} \d{{4}}|{_MONTH_PATTERN} \d\d?,? \d{{4}}",
        _encrypt_date,
    ),
    "ssn": (r"\d{3}-\d\d-\d{4}", _encrypt_ssn),
    "ipv4": (r"(?<!\d\.)\d{1,3}(?:\.\d{1,3}){3}(?!\.\d)", _encrypt_ipv4),
    "card": (
        r"(?<!\d\.)(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5})",
        _encrypt_card,
    ),
    "phone": (
        r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+\d(?:[ -]?\d){7,14}(?![.@]\d)",
        _encrypt_phone,
    ),
}
_PII_PATTERN = "|".join(
    f"(?P<{kind}>{pattern})" for kind, (pattern, _) in _PII_TYPES.items()
)
_PII_CANDIDATE_RE = re.compile(
    rf"(?<![0-9A-Za-z])(?:{_PII_PATTERN})(?:(?![0-9A-Za-z])|(?=T\d\d:))", re.ASCII
)
