"""Keyed, format-preserving pseudonymisation of PII such as ID numbers, dates and addresses.

Each valid value is split into fields with known ranges, which a Feistel network encrypts. The
pseudonym is also valid and has the same length, and distinct values never collide. For a given key,
a value gets the same pseudonym in every document, regardless of punctuation. Only Spark SQL
expressions are used, with no shuffle or mapping table. Anyone with the key can reverse the mapping.

Edge cases: null or empty texts and values that fail validation are left unchanged. Rows are
processed independently, regardless of ID. Other columns pass through unchanged, except that an
existing ``pseudonyms`` column is overwritten.
"""

import hashlib
from collections.abc import Callable
from datetime import date
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    date_add,
    datediff,
    floor,
    format_string,
    left,
    length,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sequence,
    sha2,
    split,
    struct,
    substring,
    substring_index,
    transform,
    when,
    zip_with,
)

from tillwise.llm.corpus import evaluate_once

ROUNDS = 10

# This range covers 73,049 days, which factors as 17 * 4,297.
FIRST_DAY = date(1900, 1, 1)
LAST_DAY = date(2099, 12, 31)
_DAY_FACTORS = (17, 4297)

_DIGIT, _LETTER_OR_DIGIT = "0-9", "A-Za-z0-9"


def _bounded_field(value: Column, low: Column | int, size: Column | int) -> Column:
    """Build a struct holding an integer and its range, ``[low, low + size)``."""
    parts = {"value": value, "low": low, "size": size}
    return struct(*(lit(part).cast("long").alias(name) for name, part in parts.items()))


class _FeistelCipher:
    """An alternating Feistel network over fields with arbitrary ranges.

    Each round shifts alternate fields, modulo their range, by a keyed hash of the remaining
    fields. This preserves the format and makes each round invertible.
    """

    def __init__(self, key: str, kind: str) -> None:
        self._key = hashlib.sha256(f"{kind}:{key}".encode()).hexdigest()

    def numbers(self, fields: Column) -> Column:
        """Encrypt an array of bounded fields and return their values."""
        rounds = sequence(lit(0), lit(ROUNDS - 1))
        fields = fields.cast("array<struct<value: long, low: long, size: long>>")
        return aggregate(rounds, fields, self._round)["value"]

    def digits(self, fields: Column, widths: Column) -> Column:
        """Encrypt the fields and concatenate their values, zero-padded to ``widths``."""
        padded = zip_with(
            self.numbers(fields),
            widths,
            lambda n, width: lpad(n.cast("string"), width, "0"),
        )
        return array_join(padded, "")

    def characters(self, chars: Column) -> Column:
        """Encrypt a string, mapping digits to digits and letters to letters of the same case."""

        def to_field(char: Column) -> Column:
            base_char = when(char >= "a", "a").when(char >= "A", "A").otherwise("0")
            return _bounded_field(
                F.ascii(char), F.ascii(base_char), when(char >= "A", 26).otherwise(10)
            )

        codes = self.numbers(transform(split(chars, ""), to_field))
        return array_join(transform(codes, lambda code: F.char(code)), "")

    def _round(self, fields: Column, round_idx: Column) -> Column:
        fixed_values = F.filter(
            fields["value"], lambda _, idx: idx % 2 != round_idx % 2
        )
        seed = concat_ws(
            ",", lit(self._key), round_idx, fixed_values.cast("array<string>")
        )

        def shift_field(field: Column, idx: Column, seed: Column) -> Column:
            digest = sha2(concat_ws(";", seed, idx), 256)
            shift = conv(substring(digest, 1, 15), 16, 10).cast("long")
            value = (
                field["low"] + (field["value"] - field["low"] + shift) % field["size"]
            )
            return when(
                idx % 2 == round_idx % 2, field.withField("value", value)
            ).otherwise(field)

        return evaluate_once(
            seed,
            lambda seed: transform(fields, lambda f, idx: shift_field(f, idx, seed)),
        )


def _keep_chars(value: Column, char_class: str) -> Column:
    return regexp_replace(value, f"[^{char_class}]", "")


def _interleave(segments: Column, replacements: Column) -> Column:
    return array_join(
        zip_with(segments, replacements, lambda a, b: concat_ws("", a, b)), ""
    )


def _replace_chars(value: Column, char_class: str, replacements: Column) -> Column:
    """Replace the characters matching ``char_class`` with those of ``replacements``, in order."""
    return _interleave(split(value, f"[{char_class}]"), split(replacements, ""))


def _luhn_sum(digits: Column) -> Column:
    def weight_digit(digit: Column, idx: Column) -> Column:
        product = digit.cast("int") * (1 + idx % 2)
        return when(product > 9, product - 9).otherwise(product)

    terms = transform(split(reverse(digits), ""), weight_digit)
    return aggregate(terms, lit(0), lambda total, term: total + term) % 10


def _pseudonymise_card(value: Column, cipher: _FeistelCipher) -> Column:
    """Encrypt a card number, keeping the leading network digit and recomputing the check digit."""
    digits = _keep_chars(value, _DIGIT)
    encrypted_middle = cipher.characters(substring(digits, 2, length(digits) - 2))
    new_digits = evaluate_once(
        concat(left(digits, lit(1)), encrypted_middle),
        lambda payload: concat(
            payload, (10 - _luhn_sum(concat(payload, lit("0")))) % 10
        ),
    )
    return when(_luhn_sum(digits) == 0, _replace_chars(value, _DIGIT, new_digits))


def _mod_97(chars: Column) -> Column:
    def update_remainder(remainder: Column, char: Column) -> Column:
        return concat(remainder, conv(char, 36, 10)).cast("int") % 97

    return aggregate(split(chars, ""), lit(0), update_remainder)


def _pseudonymise_iban(value: Column, cipher: _FeistelCipher) -> Column:
    """Encrypt an IBAN, keeping the country code and recomputing the check digits."""
    chars = _keep_chars(value, _LETTER_OR_DIGIT)
    country_code = substring(chars, 1, 2)
    account = substring(chars, 5, 34)

    def build_iban(account: Column) -> Column:
        check_digits = 98 - _mod_97(concat(account, country_code, lit("00")))
        return format_string("%s%02d%s", country_code, check_digits, account)

    is_valid = _mod_97(concat(account, substring(chars, 1, 4))) == 1
    new_chars = evaluate_once(cipher.characters(account), build_iban)
    return when(is_valid, _replace_chars(value, _LETTER_OR_DIGIT, new_chars))


def _pseudonymise_nanp_phone(value: Column, cipher: _FeistelCipher) -> Column:
    """Encrypt a NANP phone number, keeping the area code and exchange between 200 and 999."""
    digits = _keep_chars(value, _DIGIT)
    fields = array(
        _bounded_field(substring(digits, -10, 3), 200, 800),
        _bounded_field(substring(digits, -7, 3), 200, 800),
        _bounded_field(substring(digits, -4, 4), 0, 10_000),
    )
    country_code = left(digits, length(digits) - 10)
    return _replace_chars(
        value, _DIGIT, concat(country_code, cipher.digits(fields, lit([3, 3, 4])))
    )


def _pseudonymise_international_phone(value: Column, cipher: _FeistelCipher) -> Column:
    """Encrypt a phone number, keeping the first two digits (all or part of the country code)."""
    digits = _keep_chars(value, _DIGIT)
    encrypted_suffix = cipher.characters(substring(digits, 3, 13))
    return _replace_chars(
        value, _DIGIT, concat(substring(digits, 1, 2), encrypted_suffix)
    )


def _pseudonymise_ssn(value: Column, cipher: _FeistelCipher) -> Column:
    """Encrypt an SSN, keeping it valid: no part is zero, and the area is below 900 and not 666."""
    area, group, serial = (split(value, "-")[idx].cast("long") for idx in range(3))
    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    area_rank = area - (area > 666).cast("long")
    fields = array(
        _bounded_field(area_rank, 1, 898),
        _bounded_field(group, 1, 99),
        _bounded_field(serial, 1, 9999),
    )

    def format_ssn(encrypted: Column) -> Column:
        area = encrypted[0] + (encrypted[0] >= 666).cast("long")
        return format_string("%03d-%02d-%04d", area, encrypted[1], encrypted[2])

    return when(is_valid, evaluate_once(cipher.numbers(fields), format_ssn))


def _pseudonymise_ip_address(value: Column, cipher: _FeistelCipher) -> Column:
    """Encrypt an IPv4 address, preserving the number of digits in each octet."""
    octets = split(value, r"\.")

    def to_field(octet: Column) -> Column:
        range_idx = length(octet) - 1
        return _bounded_field(
            octet, lit([0, 10, 100])[range_idx], lit([10, 90, 156])[range_idx]
        )

    new_octets = cipher.numbers(transform(octets, to_field)).cast("array<string>")
    return when(
        array_max(octets.cast("array<int>")) <= 255, array_join(new_octets, ".")
    )


def _make_date_pseudonymiser(
    *formats: str,
) -> Callable[[Column, _FeistelCipher], Column]:
    """Build a pseudonymiser that parses and writes each date in the first format it is valid in."""

    def pseudonymise_date(fmt: str, value: Column, cipher: _FeistelCipher) -> Column:
        parts = (
            substring(value, fmt.index(p) + 1, len(p)) for p in ("yyyy", "MM", "dd")
        )
        parsed_date, (n_blocks, block_days) = (
            concat_ws("-", *parts).try_cast("date"),
            _DAY_FACTORS,
        )
        offset = datediff(parsed_date, lit(FIRST_DAY))
        fields = array(
            _bounded_field(floor(offset / block_days), 0, n_blocks),
            _bounded_field(offset % block_days, 0, block_days),
        )
        new_offset = evaluate_once(
            cipher.numbers(fields), lambda values: values[0] * block_days + values[1]
        ).cast("int")
        new_date = date_add(lit(FIRST_DAY), new_offset).cast("string")
        template = fmt.replace("yyyy", "$1").replace("MM", "$2").replace("dd", "$3")
        formatted = regexp_replace(new_date, "(.+)-(.+)-(.+)", template)
        return when(parsed_date.between(FIRST_DAY, LAST_DAY), formatted)

    return lambda value, cipher: coalesce(
        *(pseudonymise_date(fmt, value, cipher) for fmt in formats)
    )


def _pseudonymise_email(value: Column, cipher: _FeistelCipher) -> Column:
    """Encrypt an email except for its top-level domain. Case is ignored and output is lowercase."""
    chars = _keep_chars(lower(regexp_replace(value, r"\.[^.]+$", "")), _LETTER_OR_DIGIT)
    new_chars = concat(cipher.characters(chars), lower(substring_index(value, ".", -1)))
    return _replace_chars(value, _LETTER_OR_DIGIT, new_chars)


class _PiiFormat(NamedTuple):
    """A PII pattern. ``renew`` returns the pseudonym for a match, or null if it is invalid."""

    kind: str
    pattern: str
    renew: Callable[[Column, _FeistelCipher], Column]


_OCTET_PATTERN = r"(?:0|[1-9]\d{0,2})"

_PII_FORMATS = (
    _PiiFormat(
        "email",
        r"[A-Za-z0-9][\w.%+-]{0,63}+@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}",
        _pseudonymise_email,
    ),
    _PiiFormat(
        "iban",
        r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){3,7}(?: \d{1,3})?)",
        _pseudonymise_iban,
    ),
    _PiiFormat(
        "card",
        r"[1-9]\d{3}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5})",
        _pseudonymise_card,
    ),
    _PiiFormat(
        "phone",
        r"(?:\+?1[ .-]?)?(?:\([2-9]\d\d\) ?|[2-9]\d\d[ .-])[2-9]\d\d[ .-]\d{4}"
        r"|\+1[2-9]\d\d[2-9]\d{6}",
        _pseudonymise_nanp_phone,
    ),
    _PiiFormat(
        "phone", r"\+[1-9](?:[ ()-]{0,2}\d){7,14}", _pseudonymise_international_phone
    ),
    _PiiFormat("ssn", r"\d{3}-\d\d-\d{4}", _pseudonymise_ssn),
    _PiiFormat(
        "ip", rf"{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}", _pseudonymise_ip_address
    ),
    _PiiFormat("date", r"\d{4}-\d\d-\d\d", _make_date_pseudonymiser("yyyy-MM-dd")),
    _PiiFormat("date", r"\d\d\.\d\d\.\d{4}", _make_date_pseudonymiser("dd.MM.yyyy")),
    _PiiFormat(
        "date", r"\d\d/\d\d/\d{4}", _make_date_pseudonymiser("MM/dd/yyyy", "dd/MM/yyyy")
    ),
)

PII_KINDS = tuple(dict.fromkeys(pii_format.kind for pii_format in _PII_FORMATS))

# A match cannot start inside a word or number, or end inside a number.
_PII_PATTERN = r"(?<![A-Za-z0-9])(?<!\d\.)(?:{})(?!\.?\d)".format(
    "|".join(pii_format.pattern for pii_format in _PII_FORMATS)
)


def _pseudonymise_match(value: Column, key: str) -> Column:
    """Return a struct of the match's ``kind``, ``pseudonym`` (null if invalid) and ``value``."""

    def add_case(cases: Column, pii_format: _PiiFormat) -> Column:
        pseudonym = pii_format.renew(value, _FeistelCipher(key, pii_format.kind)).alias(
            "pseudonym"
        )
        result = struct(
            lit(pii_format.kind).alias("kind"), pseudonym, value.alias("value")
        )
        return cases.when(value.rlike(f"^(?:{pii_format.pattern})$"), result)

    return reduce(add_case, _PII_FORMATS, when(value.isNull(), None))


def pseudonymise(documents: DataFrame, key: str) -> DataFrame:
    """Replace PII in ``text`` and list the inserted ``pseudonyms`` with their kinds, in order.

    Covers card numbers that pass the Luhn check, IBANs with a valid checksum, phone numbers, social
    security numbers, IPv4 addresses, dates from 1900 to 2099, and email addresses. Slash-separated
    dates are parsed month first where possible. Keys derived from ``key`` appear in query plans, so
    event logs are as sensitive as the key itself.
    """
    if not key:
        raise ValueError("pseudonyms need a key")
    results = col("pseudonyms")
    matches = regexp_extract_all("text", lit(_PII_PATTERN), 0)
    candidates = when(col("text").rlike("[0-9@]"), matches).otherwise(array())
    replacements = transform(
        results, lambda match: coalesce(match["pseudonym"], match["value"])
    )
    new_text = when(
        F.size(results) > 0, _interleave(split("text", _PII_PATTERN), replacements)
    )
    valid_results = F.filter(results, lambda match: match["pseudonym"].isNotNull())
    return documents.withColumn(
        "pseudonyms",
        transform(candidates, lambda value: _pseudonymise_match(value, key)),
    ).withColumns(
        {
            "text": new_text.otherwise(col("text")),
            "pseudonyms": transform(
                valid_results, lambda match: match.dropFields("value")
            ),
        }
    )
