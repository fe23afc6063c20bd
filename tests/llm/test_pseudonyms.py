"""Tests that pseudonyms are format-preserving, valid, collision-free and consistent.

All PII in this module is synthetic.
"""

import re
from collections import Counter
from datetime import date, datetime, timedelta
from ipaddress import ip_address

import pytest

from tests.llm.corpora import collect_multiset, read_sample_column, table
from tests.support import get_query_plan
from tillwise.llm.pseudonyms import pseudonymise
from tillwise.llm.reports import pseudonym_report


def passes_luhn(value):
    digits = map(int, re.sub(r"\D", "", value)[::-1])
    return (
        sum(sum(divmod(digit * (1 + i % 2), 10)) for i, digit in enumerate(digits)) % 10
        == 0
    )


def passes_mod_97(value):
    rearranged = (value[4:] + value[:4]).replace(" ", "")
    return int("".join(str(int(char, 36)) for char in rearranged)) % 97 == 1


PII_CASES = {
    "4111111111111111": ("card", passes_luhn),
    "4111-1111-1111-1111": ("card", passes_luhn),
    "3782 822463 10005": ("card", passes_luhn),
    "DE89 3704 0044 0532 0130 00": ("iban", passes_mod_97),
    "GB82WEST12345698765432": ("iban", passes_mod_97),
    "+1 (875) 555-0161": ("phone", re.compile(r"\+1 \([2-9]..\) [2-9]").match),
    "875.555.0161": ("phone", re.compile(r"[2-9]..\.[2-9]").match),
    "+44 20 7946 0958": ("phone", re.compile(r"\+44").match),
    "665-12-3456": ("ssn", re.compile(r"(?!000|666|9)...-(?!00)..-(?!0000)").match),
    "203.0.113.25": ("ip", ip_address),
    "2024-02-29": ("date", date.fromisoformat),
    "29.02.2024": ("date", lambda value: datetime.strptime(value, "%d.%m.%Y")),
    "02/29/2024": ("date", lambda value: datetime.strptime(value, "%m/%d/%Y")),
    "29/02/2024": ("date", lambda value: datetime.strptime(value, "%d/%m/%Y")),
    "kim.42@mail.example.com": ("email", lambda value: value.endswith(".com")),
}


def pseudonymise_texts(spark, texts, key="key"):
    rows = pseudonymise(table(spark, list(enumerate(texts))), key).collect()
    return sorted(rows, key=lambda row: row.doc_id)


def shape(value):
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub(r"\d", "0", value)))


@pytest.fixture(scope="module")
def renewed(spark):
    rows = pseudonymise_texts(
        spark, [f"é {value}, and ({value})." for value in PII_CASES]
    )
    return dict(zip(PII_CASES, rows, strict=True))


@pytest.mark.parametrize("value", PII_CASES)
def test_pseudonym_is_different_valid_value_with_same_format(renewed, value):
    kind, is_valid = PII_CASES[value]
    pseudonym = renewed[value].pseudonyms[0].pseudonym
    assert renewed[value].pseudonyms == [(kind, pseudonym)] * 2
    assert renewed[value].text == f"é {pseudonym}, and ({pseudonym})."
    assert pseudonym != value
    assert shape(pseudonym) == shape(value)
    assert is_valid(pseudonym)


def test_pseudonyms_are_consistent_across_formats_and_differ_across_keys(
    spark, renewed
):
    def get_digits(value):
        return re.sub(r"\D", "", renewed[value].pseudonyms[0].pseudonym)

    assert get_digits("4111111111111111") == get_digits("4111-1111-1111-1111")
    assert get_digits("+1 (875) 555-0161") == "1" + get_digits("875.555.0161")
    assert (
        get_digits("2024-02-29")
        == get_digits("02/29/2024")[4:] + get_digits("02/29/2024")[:4]
    )
    for value, row in zip(
        PII_CASES, pseudonymise_texts(spark, PII_CASES, "other key"), strict=True
    ):
        assert row.text != renewed[value].pseudonyms[0].pseudonym


def test_pseudonyms_do_not_collide(spark):
    addresses = [".".join(f"{number:04d}") for number in range(10_000)]
    dates = [
        str(date(1900, 1, 1) + timedelta(offset)) for offset in range(0, 73_049, 23)
    ]
    address_row, date_row = pseudonymise_texts(
        spark, [" ".join(addresses), " ".join(dates)]
    )
    assert sorted(address_row.text.split()) == addresses != address_row.text.split()
    assert len({date.fromisoformat(value) for value in date_row.text.split()}) == len(
        dates
    )


def test_invalid_values_are_unchanged(spark):
    texts = [
        "4111111111111112, 41111111111111110000, x4111111111111111, 0.4111111111111111",
        "256.1.1.1, 1.2.3.4.5, 666-12-3456, 000-12-3456, DE00370400440532013000",
        "2023-02-29, 31/31/2020, 1899-12-31, version 3.0, a@b",
    ]
    actual = [(row.text, row.pseudonyms) for row in pseudonymise_texts(spark, texts)]
    assert actual == [(text, []) for text in texts]


def test_report_replaces_all_valid_pii_and_preserves_other_text(spark, medium_folder):
    texts = read_sample_column(medium_folder, "documents", "text")
    pii_pattern = re.compile(
        r"\b\d{16}\b|\(\d{3}\) \d{3}-\d{4}|\b\d+(?:\.\d+){3}|[\w.]+@[\w.]+\w"
    )
    report_df = pseudonym_report(spark, medium_folder)
    kind_counts = Counter()
    assert not re.search("Python|Arrow|Exchange", get_query_plan(report_df))
    for row in report_df.collect():
        for value in pii_pattern.findall(texts[row.doc_id]):
            assert (value in row.text) == (value.isdigit() and not passes_luhn(value))
        assert pii_pattern.split(row.text) == pii_pattern.split(texts[row.doc_id])
        kind_counts.update(entry.kind for entry in row.pseudonyms)
    assert set(kind_counts) == {"card", "phone", "ip", "email"}


def test_edge_case_rows_are_unchanged(odd_documents, no_documents):
    assert collect_multiset(
        pseudonymise(odd_documents, "key").drop("pseudonyms")
    ) == collect_multiset(odd_documents)
    assert pseudonymise(no_documents, "key").collect() == []
