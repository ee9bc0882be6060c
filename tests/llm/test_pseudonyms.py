"""Tests for format-preserving pseudonymisation. All PII and secrets are synthetic."""

import re
from datetime import date, datetime, timedelta
from ipaddress import IPv4Address

import pytest
from pyspark.sql.functions import array, col, lit, size

from chartstate.llm import queries
from chartstate.llm.feistel import FeistelCipher
from chartstate.llm.pseudonyms import pseudonymise, restore
from tests.llm.support import (
    make_documents_df,
    get_executed_plan,
    generate_text,
    read_table_rows,
    table,
    with_extra_columns,
)
from tests.support import collect_rows

SECRET = "made-up secret"
PII_SAMPLES = {
    "card": [
        "4111111111111111",
        "4111 1111 1111 1111",
        "5500-0000-0000-0004",
        "3400 000000 00009",
    ],
    "iban": [
        "DE89370400440532013000",
        "DE89 3704 0044 0532 0130 00",
        "GB82WEST12345698765432",
    ],
    "ssn": ["078-05-1120", "667-01-0001", "899-99-9999"],
    "ipv4": ["192.0.2.44", "8.8.8.8", "255.100.10.0"],
    "phone": [
        "+1 (555) 555-0142",
        "555-555-0142",
        "+33 1 23 45 67 89",
        "+442079460958",
    ],
    "date": ["1985-03-07", "1985/03/07", "07.03.1985", "03/07/1985", "2000-02-29"],
    "email": [
        "Jane.Doe42@mail.example.com",
        "jane.doe42@other.example",
        "a.b.c@x.example",
    ],
}
NON_PII_SAMPLES = [
    "4111111111111112 DE89370400440532013001 666-12-3456 123-00-4567 256.1.1.1 01.2.3.4 1.2.3.4.5",
    "2023-02-29 1899-12-31 13/13/2020 version 4.0.1",
    "3.4111111111111111, x4111111111111111, me@home",
]


def shape(value):
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d", "9", value)))


def extract_digits(value):
    return re.sub(r"\D", "", value)


def collect_texts(df):
    return [text for _, text in collect_rows(df, "doc_id", "text")]


@pytest.fixture(scope="module")
def pseudonyms(spark):
    """Pseudonymise each sample inside a sentence and return the pseudonyms by PII kind."""
    samples = [
        (kind, value) for kind, values in PII_SAMPLES.items() for value in values
    ]
    pseudonymised = pseudonymise(
        make_documents_df(spark, [f"É, see {value}." for _, value in samples]), SECRET
    )
    pseudonyms_by_kind = {kind: [] for kind in PII_SAMPLES}
    for (kind, _), row in zip(
        samples, pseudonymised.orderBy("doc_id").collect(), strict=True
    ):
        [(detected_kind, pseudonym)] = row["pseudonyms"]
        assert (detected_kind, row["text"]) == (kind, f"É, see {pseudonym}.")
        pseudonyms_by_kind[kind].append(pseudonym)
    return pseudonyms_by_kind


@pytest.mark.parametrize("kind", PII_SAMPLES)
def test_pseudonym_differs_from_original_and_preserves_format(pseudonyms, kind):
    assert list(map(shape, pseudonyms[kind])) == list(map(shape, PII_SAMPLES[kind]))
    assert not set(pseudonyms[kind]) & set(PII_SAMPLES[kind])


def test_pseudonyms_are_valid_values(pseudonyms):
    for card in pseudonyms["card"]:
        weighted = (
            int(digit) * (1 + n % 2)
            for n, digit in enumerate(extract_digits(card)[::-1])
        )
        assert sum(sum(divmod(term, 10)) for term in weighted) % 10 == 0
    for iban in pseudonyms["iban"]:
        assert (
            int("".join(str(int(c, 36)) for c in (iban[4:] + iban[:4]) if c != " "))
            % 97
            == 1
        )
    assert all(
        re.match(r"(?!000|666|9)...-(?!00)..-(?!0000)", ssn)
        for ssn in pseudonyms["ssn"]
    )
    assert all(map(IPv4Address, pseudonyms["ipv4"]))


def test_pseudonyms_are_consistent_across_documents_and_formats(pseudonyms):
    for kind in ("card", "iban", "phone"):
        assert (
            extract_digits(pseudonyms[kind][0])[-10:]
            == extract_digits(pseudonyms[kind][1])[-10:]
        )
    date_formats = ["%Y-%m-%d", "%Y/%m/%d", "%d.%m.%Y", "%m/%d/%Y"]
    assert len(set(map(datetime.strptime, pseudonyms["date"], date_formats))) == 1
    assert pseudonyms["email"][0].lower()[:10] == pseudonyms["email"][1][:10]


def test_feistel_cipher_is_permutation_dependent_on_key_and_tweak(spark):
    symbols = array(col("id") % 3, col("id") % 7, col("id") % 10)
    encrypted_cols = [
        FeistelCipher.of(secret)
        .permute(symbols, lit([3, 7, 10]), tweak)
        .alias(secret + tweak)
        for secret, tweak in ("ax", "ay", "bx")
    ]
    plaintext, *permuted = zip(
        *collect_rows(spark.range(210).select(symbols, *encrypted_cols))
    )
    assert all(sorted(values) == list(plaintext) for values in permuted)
    assert len(set(map(str, [plaintext, *permuted]))) == 4


def test_restore_recovers_original_texts(spark):
    dates = (
        date(1900, 1, 1) + timedelta(days) for days in [*range(0, 73_049, 499), 73_048]
    )
    texts = [" and ".join(sum(PII_SAMPLES.values(), [])), " ".join(map(str, dates))]
    texts += ["Born 7 March 1985, or March 7, 1985, at 1985-03-07T08:00."]
    pseudonymised = collect_texts(pseudonymise(make_documents_df(spark, texts), SECRET))
    assert "1985" not in pseudonymised[2] and pseudonymised[2].endswith("T08:00.")
    assert (
        collect_texts(restore(make_documents_df(spark, pseudonymised), SECRET)) == texts
    )


def test_preserves_invalid_candidates_and_edge_case_rows(spark):
    long_text = generate_text(0, 200_000)
    rows = [
        (0, None),
        (1, ""),
        (2, NON_PII_SAMPLES[0]),
        (2, NON_PII_SAMPLES[0]),
        (3, f"{long_text} 8.8.8.8"),
    ]
    rows.append((None, ", ".join(NON_PII_SAMPLES)))
    docs = with_extra_columns(
        table(spark, "doc_id long, text string", rows), "_work pseudonyms value"
    )

    pseudonymised = pseudonymise(docs.repartition(2), SECRET)

    actual = collect_rows(pseudonymised, "doc_id", "text", size("pseudonyms"), "_work")
    _, changed_text, count, _ = actual.pop(4)
    assert (changed_text[:-7], count) == (f"{long_text} ", 1)
    assert actual == [(*row, 0, "extra") for row in rows if row[0] != 3]
    assert pseudonymised.columns == docs.columns
    assert pseudonymise(docs.limit(0), SECRET, ["ssn"]).count() == 0


def test_replaces_only_selected_pii_kinds(spark):
    [text] = collect_texts(
        pseudonymise(make_documents_df(spark, ["8.8.8.8 1985-03-07"]), SECRET, ["date"])
    )
    assert text.startswith("8.8.8.8 ") and "1985-03-07" not in text
    with pytest.raises(ValueError, match="kinds"):
        pseudonymise(make_documents_df(spark, []), SECRET, ["name"])


def test_query_replaces_contact_data_without_python_udfs_or_shuffle(
    spark, sample_dir, setting
):
    setting(queries.SECRET_SETTING, SECRET)
    pseudonymised = queries.pseudonymised_documents(spark, sample_dir)
    assert not re.search("Python|Arrow|Exchange", get_executed_plan(pseudonymised))
    contact_pattern = re.compile(
        r"[\w.]+@[\w.]+|\+1 \(\d{3}\) \d{3}-\d{4}|(?:\d+\.){3}\d+"
    )
    originals = [
        text
        for _, text in sorted(
            read_table_rows(sample_dir, "documents", "doc_id", "text")
        )
    ]
    for original, actual in zip(originals, collect_texts(pseudonymised), strict=True):
        assert shape(original) == shape(actual)
        assert not any(value in actual for value in contact_pattern.findall(original))
        assert original == actual or re.search(r"\d", original)
