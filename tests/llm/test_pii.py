"""Test that pseudonyms are format-preserving, consistent and reversible. All PII and keys here are synthetic."""

import re
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelrank.llm import jobs
from reelrank.llm.corpus import read_corpus_table
from reelrank.llm.feistel import FeistelCipher
from reelrank.llm.pii import pseudonymise, depseudonymise, replace_pii
from reelrank.session import configured
from tests.llm.support import (
    documents,
    colliding_columns_preserved,
    add_colliding_columns,
)
from tests.support import collect_sorted_rows

TEST_KEY = b"made up for the test"
CIPHER = FeistelCipher(TEST_KEY)
UNDO = FeistelCipher(TEST_KEY, backwards=True)
PII_SAMPLES = {
    "email": ["Ann.Lee+7@mail3.example.com", "zoé@example.org"],
    "iban": ["DE89370400440532013000", "GB82 WEST 1234 5698 7654 32"],
    "date": ["2020-02-29", "12/31/1999", "31/12/1999", "31.12.1999"],
    "ssn": ["123-45-6789"],
    "ipv4": ["192.0.2.55", "10.255.0.1"],
    "card": ["4111111111111111", "4111 1111 1111 1111", "3782-822463-10005"],
    "phone": ["+1 (202) 555-0143", "202-555-0143", "+44 20 7946 0958"],
}


def shape(text):
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub("[0-9]", "9", text)))


def digits(text):
    return re.sub(r"\D", "", replace_pii(text, CIPHER)[0])


@pytest.mark.parametrize("size", [2, 3, 10, 97, 1000])
def test_cipher_is_reversible_permutation_without_fixed_points(size):
    encrypted = [CIPHER.number(value, size, "test") for value in range(size)]
    assert sorted(encrypted) == list(range(size)) and all(
        new != old for old, new in enumerate(encrypted)
    )
    assert [UNDO.number(value, size, "test") for value in encrypted] == list(
        range(size)
    )


@pytest.mark.parametrize(
    ("kind", "value"),
    [(kind, value) for kind, values in PII_SAMPLES.items() for value in values],
)
def test_pseudonym_is_valid_and_preserves_format(kind, value):
    text = f"Sée ({value})."
    pseudonymised, spans = replace_pii(text, CIPHER)
    assert (
        value not in pseudonymised
        and shape(pseudonymised) == shape(text)
        and spans == [(kind, 5, 5 + len(value))]
    )
    assert replace_pii(pseudonymised, UNDO) == (text, spans)
    assert replace_pii(text, FeistelCipher(b"another"))[0] != pseudonymised


def test_invalid_values_and_plain_numbers_are_unchanged():
    text = """4111111111111112, 999.1.1.1, 1.2.3.4.5, 2021-02-29, 1066-10-14, 000-12-3456, DE00370400440532013000,
        version 2.0, 3.1415926535897932, a4111111111111111, 12 345, @home, +1 2"""
    assert replace_pii(text, CIPHER) == (text, [])


def test_pseudonyms_are_consistent_across_formats():
    assert digits("4111-1111-1111-1111") == digits("4111111111111111")
    assert (
        digits("+1 (202) 555-0143")
        == digits("+12025550143")
        == "1" + digits("202.555.0143")
    )
    assert (
        replace_pii("ANN@EXAMPLE.COM", CIPHER)[0].lower()
        == replace_pii("ann@example.com", CIPHER)[0]
    )
    day = date.fromisoformat(replace_pii("1987-03-05T10:00", CIPHER)[0][:10])
    assert (
        replace_pii("March 5, 1987 or 05.03.1987", CIPHER)[0]
        == f"{day:%B} {day.day}, {day.year} or {day:%d.%m.%Y}"
    )


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            [*"0159 .-/+()@é", "12", "2020", "555", "May ", "ab", "com", "DE89"]
        )
    ).map("".join)
)
def test_text_outside_pii_spans_is_unchanged(text):
    pseudonymised, spans = replace_pii(text, CIPHER)
    offsets = [
        0,
        *(offset for _, *bounds in spans for offset in bounds),
        len(pseudonymised),
    ]
    assert re.fullmatch(
        ".+".join(
            re.escape(pseudonymised[a:b]) for a, b in zip(offsets[::2], offsets[1::2])
        ),
        text,
    )


def test_handles_edge_case_rows(spark):
    long_text = "word " * 500_000 + "192.0.2.55"
    rows = [
        (1, None),
        (2, ""),
        (3, "nothing"),
        (None, "192.0.2.55"),
        (4, "192.0.2.55"),
        (4, "192.0.2.55"),
        (5, long_text),
    ]
    actual = pseudonymise(
        add_colliding_columns(documents(spark, rows), "spans"), TEST_KEY
    ).collect()
    pseudonym = replace_pii("192.0.2.55", CIPHER)[0]
    assert [row.text for row in actual] == [
        text and text.replace("192.0.2.55", pseudonym) for _, text in rows
    ]
    assert [len(row.spans) for row in actual] == [
        0,
        0,
        0,
        1,
        1,
        1,
        1,
    ] and colliding_columns_preserved(actual)
    assert pseudonymise(documents(spark, []), TEST_KEY).collect() == []


def test_job_pseudonymises_all_addresses_with_session_key(spark, small_data):
    original = collect_sorted_rows(
        read_corpus_table(spark, small_data, "documents"), "doc_id", "text"
    )
    with configured(spark, {jobs.PSEUDONYM_SECRET_CONF: TEST_KEY.decode()}):
        pseudonymised_df = jobs.pseudonymised_documents(spark, small_data)
    before, after = (
        " ".join(text for _, text in rows)
        for rows in (original, collect_sorted_rows(pseudonymised_df, "doc_id", "text"))
    )
    addresses = re.findall(r"\.\d+@\S+|\d+\.\d+\.\d+\.\d+|\(\d+\) \d+-\d+", before)
    assert len(addresses) > 10 and not any(address in after for address in addresses)
    assert (
        collect_sorted_rows(
            depseudonymise(pseudonymised_df, TEST_KEY), "doc_id", "text"
        )
        == original
    )
