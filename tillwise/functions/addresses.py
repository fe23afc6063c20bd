"""Normalize address fields so that equivalent addresses compare equal.

Each standardizer returns null if no usable value remains.
"""

import string

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    lit,
    lpad,
    nullif,
    regexp_replace,
    regexp_substr,
    translate,
    trim,
)

ZIP_PREFIX_DIGITS = 5


def _normalize_whitespace(text: Column | str) -> Column:
    return trim(regexp_replace(text, r"[ \t\r\n]+", " "))


def standard_zip_prefix(text: Column | str) -> Column:
    """Pad a ZIP prefix of up to five digits, restoring leading zeros dropped by spreadsheets."""
    digits = regexp_substr(
        _normalize_whitespace(text), lit(rf"\A[0-9]{{1,{ZIP_PREFIX_DIGITS}}}\z")
    )
    return lpad(digits, ZIP_PREFIX_DIGITS, "0")


def standard_city(text: Column | str) -> Column:
    """Strip accents and lowercase A-Z. Uses Arrow because Spark lacks Unicode normalization."""

    @arrow_udf("string")
    def normalize_nfd(names: pa.Array) -> pa.Array:
        return pc.utf8_normalize(names, "NFD")

    unaccented = regexp_replace(
        normalize_nfd(_normalize_whitespace(text)), r"[\x{0300}-\x{036F}]", ""
    )
    return nullif(
        translate(unaccented, string.ascii_uppercase, string.ascii_lowercase), lit("")
    )


def standard_state(text: Column | str) -> Column:
    """Normalize whitespace and uppercase the ASCII letters of a state code."""
    code = translate(
        _normalize_whitespace(text), string.ascii_lowercase, string.ascii_uppercase
    )
    return nullif(code, lit(""))
