import ipaddress
import random
import re
from datetime import datetime

import pytest

from eventmart.llm.feistel import KeyedCycle
from eventmart.llm.pseudonyms import pseudonymize, restore
from eventmart.llm.queries import PSEUDONYM_KEY_SETTING, pseudonymized_documents
from eventmart.runtime import configured
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, read_stored_rows

# The key and all PII in this file are synthetic test data.
KEY = b"a key made up for the test"
VALUES = {
    "4111 1111 1111 1111": "card",
    "4111111111111111": "card",
    "3782-822463-10005": "card",
    "DE89 3704 0044 0532 0130 00": "iban",
    "GB82WEST12345698765432": "iban",
    "123-45-6789": "social_security",
    "+1 (202) 555-0143": "phone",
    "202-555-0143": "phone",
    "+44 20 7946 0958": "phone",
    "192.0.2.44": "ip_address",
    "1990-02-11": "date",
    "11.02.1990": "date",
    "02/11/1990": "date",
    "25/12/1990": "date",
    "Some.One7@mail.example.com": "email",
    "some.one7@mail.example.com": "email",
    "éñß.çü@example.org": "email",
}
NON_PII_TEXT = (
    "4111111111111112, DE88370400440532013000, 000-45-6789, 256.1.1.1, 1.2.3.4.5, 2023-02-29,"
    " version 4.0, 3.4111111111111111, a4111111111111111f, @handle"
)


def shape(value: str) -> str:
    masked = re.sub(r"[^\W\d]", lambda match: "A" if match[0].isupper() else "a", value)
    return re.sub(r"\d", "0", masked)


@pytest.fixture(scope="module")
def pseudonyms(spark):
    rows = [(doc_id, f"😀 ({value}).") for doc_id, value in enumerate(VALUES)]
    return dict(zip(VALUES, pseudonymize(documents(spark, rows), KEY).collect()))


@pytest.mark.parametrize("size", [2, 3, 10, 100, 257])
def test_permutation_is_a_single_invertible_cycle(size):
    cycle = KeyedCycle(KEY, "test", size)
    visited = [0]
    for _ in range(size):
        visited.append(cycle.move(visited[-1], 1))
        assert cycle.move(visited[-1], -1) == visited[-2]
    assert sorted(visited[1:]) == list(range(size))


def test_replaces_each_value_and_preserves_format(pseudonyms):
    for value, row in pseudonyms.items():
        assert row.spans == [(VALUES[value], 3, 3 + len(value))]
        assert value.partition("@")[0] not in row.text
        assert shape(row.text) == shape(f"😀 ({value}).")


def test_pseudonyms_are_valid_and_consistent_across_formats(pseudonyms):
    mapping = {value: row.text[3:-2] for value, row in pseudonyms.items()}
    card = mapping["4111111111111111"]
    assert mapping["4111 1111 1111 1111"].replace(" ", "") == card
    assert (
        sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(card)) % 10 == 0
    )
    iban = mapping["GB82WEST12345698765432"]
    assert int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
    assert re.sub(r"\D", "", mapping["+1 (202) 555-0143"]) == "1" + mapping[
        "202-555-0143"
    ].replace("-", "")
    assert (
        mapping["Some.One7@mail.example.com"].lower()
        == mapping["some.one7@mail.example.com"]
    )
    formats = {
        "1990-02-11": "%Y-%m-%d",
        "11.02.1990": "%d.%m.%Y",
        "02/11/1990": "%m/%d/%Y",
    }
    assert (
        len({datetime.strptime(mapping[value], fmt) for value, fmt in formats.items()})
        == 1
    )
    ipaddress.ip_address(mapping["192.0.2.44"])


def test_restoring_long_text_requires_the_same_key(spark):
    text = "filler " * 200_000 + " and ".join(VALUES)
    pseudonymized_df = pseudonymize(documents(spark, [(1, text)]), KEY)
    assert restore(pseudonymized_df, KEY).first()[1:3] == (text, len(VALUES))
    wrong_key_text = restore(pseudonymized_df, KEY + b"!").first().text
    assert not any(value in wrong_key_text for value in VALUES)
    with pytest.raises(ValueError):
        pseudonymize(pseudonymized_df, b"short")


def test_preserves_length_of_unicode_emails_and_fuzzed_numbers(spark):
    rng = random.Random(1)
    alphabet = [char for char in map(chr, range(0x2000)) if char.isalnum()]
    emails = ["".join(rng.choices(alphabet, k=6)) + "@example.org" for _ in range(2000)]
    fuzzed = [
        "".join(rng.choices([*VALUES, *"0123456789+-./ (@_"], k=30)) for _ in range(500)
    ]
    pseudonymized_df = pseudonymize(
        documents(spark, list(enumerate(emails + fuzzed))), KEY
    )
    assert [len(row.text) for row in pseudonymized_df.collect()] == [
        *map(len, emails + fuzzed)
    ]
    assert [row.text for row in restore(pseudonymized_df, KEY).collect()][
        :2000
    ] == emails


def test_non_pii_and_edge_case_rows_are_unchanged(spark):
    rows = [*EDGE_CASE_TEXTS, (1, NON_PII_TEXT)]
    assert pseudonymize(documents(spark, rows), KEY).collect() == [
        (*row, 0, []) for row in rows
    ]
    assert pseudonymize(documents(spark, []), KEY).collect() == []


def test_replaces_all_emails_phone_numbers_and_ips_in_sample(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_stored_rows(sample_dir("sf0.01"))
    }
    with configured(spark, {PSEUDONYM_KEY_SETTING: KEY.decode()}):
        pseudonymized_df = pseudonymized_documents(spark, sample_dir("sf0.01"))
    for row in pseudonymized_df.collect():
        pii_values = re.findall(
            r"\S+@|\(\d+\) \d+-\d+|\d+\.\d+\.\d+\.\d+", texts[row.doc_id]
        )
        assert not any(value in row.text for value in pii_values)
    assert {
        row.doc_id: row.text for row in restore(pseudonymized_df, KEY).collect()
    } == texts
