"""Tests that pseudonyms are format-preserving, consistent and reversible. All values and keys are synthetic."""

import random
import re
from datetime import date, datetime, timedelta
from ipaddress import IPv4Address

import pytest
from pyspark.sql.functions import col

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_documents_df,
    make_document_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import collect_sorted_tuples
from tests.support.datasets import read_rows
from tillhouse.llm import pseudonyms, queries

KEY = "made-up key"
PII_SAMPLES = {
    "email": ["Jo.Bloggs+42@mail.example.com", "zoë@example.org"],
    "iban": ["DE89370400440532013000", "GB82 WEST 1234 5698 7654 32"],
    "card": [
        "4111111111111111",
        "5555-5555-5555-4444",
        "3782 822463 10005",
        "9999999999999995",
    ],
    "phone": ["+1 (212) 555-0147", "212.555.0147", "+12125550147"],
    "international_phone": ["+44 20 7946 0958"],
    "social_security_number": ["219-09-9999", "899-99-0001"],
    "ip_address": ["192.0.2.17", "255.255.0.0"],
    "date": [
        "2024-02-29",
        "02/29/2024",
        "29.02.2024",
        "29/02/2024",
        "29-02-2024",
        "1900/01/01",
        "2099-12-31",
    ],
}
NON_PII_SAMPLES = """
    4111111111111112 DE88370400440532013000 666-12-3456 000-12-3456 256.1.1.1 1.2.3.4.5 2023-02-29 1899-12-31
    0000-00-00 0.4111111111111111 ab4111111111111111 version 4.0. user@localhost 123-456 13/13/2020 30-02-2020
"""


@pytest.fixture(scope="module")
def change(spark):
    def pseudonymize_texts(texts, key=KEY):
        pseudonymized_df = pseudonyms.pseudonymize(
            create_documents_df(spark, make_document_rows(texts)), key
        )
        return [
            row[1:]
            for row in collect_sorted_tuples(
                pseudonymized_df, "doc_id", "text", "replaced"
            )
        ]

    return pseudonymize_texts


def shape(text: str) -> str:
    return re.sub("[0-9]", "0", re.sub("[A-Z]", "A", re.sub("[a-z]", "a", text)))


def extract_digits(text: str) -> str:
    return re.sub(r"\D", "", text)


def passes_luhn(card: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) * (1 + position % 2), 10))
            for position, digit in enumerate(card[::-1])
        )
        % 10
        == 0
    )


def test_pseudonyms_are_valid_format_preserving_and_consistent(change):
    samples = [
        (value, pii_type)
        for pii_type, values in PII_SAMPLES.items()
        for value in values
    ]
    replacements = {pii_type: [] for pii_type in PII_SAMPLES}
    for (value, pii_type), (text, replaced_types) in zip(
        samples, change([f"See {value}, or ({value})." for value, _ in samples])
    ):
        pseudonym = text[4 : 4 + len(value)]
        assert (
            text == f"See {pseudonym}, or ({pseudonym})."
            and replaced_types == [pii_type] * 2
        )
        assert pseudonym != value and shape(pseudonym) == shape(value)
        replacements[pii_type].append(pseudonym)

    assert all(passes_luhn(extract_digits(card)) for card in replacements["card"])
    for account in (iban.replace(" ", "") for iban in replacements["iban"]):
        assert (
            int(
                "".join(
                    str(int(character, 36)) for character in account[4:] + account[:4]
                )
            )
            % 97
            == 1
        )
    assert all(
        IPv4Address(address) for address in replacements["ip_address"]
    ) and replacements["email"][0].endswith(".com")
    assert len({extract_digits(phone)[-10:] for phone in replacements["phone"]}) == 1
    date_formats = ["%Y-%m-%d", "%m/%d/%Y", "%d.%m.%Y", "%d/%m/%Y", "%d-%m-%Y"]
    assert len(set(map(datetime.strptime, replacements["date"], date_formats))) == 1


def test_sixteen_digit_numbers_are_replaced_iff_luhn_valid(change):
    numbers = [
        f"{first}23456789012345{last}" for first in range(10) for last in range(10)
    ]
    assert [
        text != number for number, (text, _) in zip(numbers, change(numbers))
    ] == list(map(passes_luhn, numbers))


def test_unambiguous_day_first_dates_remain_unambiguous(change):
    [(text, replaced_types)] = change(
        [
            " ".join(
                f"{day:02}/{month:02}/1987"
                for day in range(1, 29)
                for month in range(1, 13)
            )
        ]
    )
    assert replaced_types == ["date"] * 28 * 12
    assert [int(pseudonym[:2]) > 12 for pseudonym in text.split()] == [
        day > 12 for day in range(1, 29) for _ in range(12)
    ]


def test_pseudonymization_round_trips_without_collisions(spark):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        " and ".join(value for values in PII_SAMPLES.values() for value in values),
        " ".join(
            str(date(1900, 1, 1) + timedelta(days)) for days in range(0, 73_049, 97)
        ),
        " ".join(
            f"{date(1900, 1, 1) + timedelta(days):%d/%m/%Y %m-%d-%Y}"
            for days in range(0, 73_049, 193)
        ),
        " ".join(str(IPv4Address(rng.getrandbits(32))) for _ in range(500)),
        " ".join(
            f"{area:03}-{rng.randrange(100):02}-{rng.randrange(10_000):04}"
            for area in range(1000)
        ),
        f"{generate_text(1, 100_000)} +1 (269) 555-3296 4111111111111111 at 2025-01-02T03:04 {'a' * 50_000}@{'9' * 50_000}",
    ]
    pseudonymized_df = create_documents_df(spark, make_document_rows(texts)).withColumn(
        "other", pseudonyms.pseudonymize_text(col("text"), KEY)
    )
    rows = collect_sorted_tuples(
        pseudonymized_df.withColumn(
            "back", pseudonyms.depseudonymize_text(col("other"), KEY)
        ),
        "doc_id",
        "other",
        "back",
    )
    assert [restored for *_, restored in rows] == texts
    assert not re.search("555-3296|4111111111111111|2025-01-02", rows[-1][1])


def test_clean_texts_and_pii_lookalikes_are_unchanged(change):
    texts = [*EDGE_CASE_TEXTS, NON_PII_SAMPLES]
    assert change(texts) == [(text, []) for text in texts]


def test_different_keys_produce_different_pseudonyms(change):
    assert change(PII_SAMPLES["card"]) != change(
        PII_SAMPLES["card"], "another made-up key"
    )


@pytest.mark.parametrize("rows", [[], [{"text": "192.0.2.17"}] * 2])
def test_preserves_all_rows_without_python_udfs_or_shuffle(spark, capsys, rows):
    pseudonymized_df = pseudonyms.pseudonymize(
        with_conflicting_columns(
            create_documents_df(spark, rows), "replaced value kind"
        ),
        KEY,
    )
    assert collect_sorted_tuples(pseudonymized_df, "kind", "replaced") == [
        ("mine", ["ip_address"])
    ] * len(rows)
    pseudonymized_df.explain()
    assert not re.search("Python|Exchange", capsys.readouterr().out)


def test_job_replaces_all_emails_phone_numbers_and_ip_addresses(spark, data_dir):
    pii_pattern = re.compile(r"[\w.]+@[\w.]+|\(\d{3}\) \d{3}-\d{4}|\d+\.\d+\.\d+\.\d+")
    results_by_id = collect_by_doc_id(
        queries.pseudonymized_documents(spark, str(data_dir / "sf0.01"))
    )
    for row in read_rows(str(data_dir / "sf0.01"), "documents"):
        result = results_by_id[row["doc_id"]]
        assert not any(
            value in result["text"] for value in pii_pattern.findall(row["text"])
        )
        assert len(result["text"]) == len(row["text"]) and (
            result["text"] != row["text"]
        ) == bool(result["n_replaced"])
