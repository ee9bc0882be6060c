"""Replace PII with keyed, format-preserving pseudonyms.

Candidates are matched by regex, validated by check digit, range or date parsing, and mapped to
another valid value by a Feistel network. For a given secret the mapping is deterministic and
one-to-one, which preserves referential integrity across documents without a lookup table.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_min,
    coalesce,
    col,
    concat,
    conv,
    date_add,
    date_diff,
    floor,
    format_string,
    left,
    lit,
    pmod,
    regexp_extract,
    regexp_extract_all,
    reverse,
    size,
    split,
    struct,
    substr,
    substring,
    substring_index,
    to_csv,
    transform,
    try_to_date,
    when,
    zip_with,
)

from chartstate.functions.reshaping import let
from chartstate.llm.columns import interleave, unique_column_name
from chartstate.llm.feistel import FeistelCipher

_MONTHS = "January|February|March|April|May|June|July|August|September|October|November|December"
# Maps each date regex to its Spark datetime format.
DATE_FORMATS = {
    r"\d{4}-\d\d-\d\d": "yyyy-MM-dd",
    r"\d{4}/\d\d/\d\d": "yyyy/MM/dd",
    r"\d\d\.\d\d\.\d{4}": "dd.MM.yyyy",
    r"\d\d/\d\d/\d{4}": "MM/dd/yyyy",
    r"\d\d?\.\d\d?\.\d{4}": "d.M.yyyy",
    r"\d\d?/\d\d?/\d{4}": "M/d/yyyy",
    rf"\d\d? (?:{_MONTHS}) \d{{4}}": "d MMMM yyyy",
    rf"(?:{_MONTHS}) \d\d?, \d{{4}}": "MMMM d, yyyy",
}
# The years 1900 to 2099 have 17 x 4,297 days.
FIRST_DAY = date(1900, 1, 1)
DAY_RADICES = (17, 4_297)
# Minimum value and number of values for IPv4 octets with one, two and three digits.
OCTET_STARTS = (0, 10, 100)
OCTET_RADICES = (10, 90, 156)
# SSN areas are 001 to 899 excluding 666, groups 01 to 99 and serials 0001 to 9999.
SSN_RADICES, UNUSED_AREA = (898, 99, 9_999), 666


def _head(text: Column, length: Column | int) -> Column:
    return left(text, lit(length))


def _tail(text: Column, offset: Column | int) -> Column:
    return substr(text, lit(offset) + 1)


def _luhn_check_digit(payload: Column) -> Column:
    """Compute the Luhn check digit for the digits in ``payload``."""
    digits = regexp_extract_all(reverse(payload), lit(r"\d"), 0).cast("array<int>")
    doubled = lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    terms = transform(digits, lambda d, i: when(i % 2 == 0, doubled[d]).otherwise(d))
    return pmod(aggregate(terms, lit(0), lambda acc, term: acc - term), 10).cast(
        "string"
    )


def _pseudonymise_card(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymise a card number and recompute its check digit.

    The first digit is preserved because it identifies the card network.
    """
    payload = _head(value, F.length(value) - 1)
    permuted = concat(_head(value, 1), cipher.scramble(_tail(payload, 1), "card"))
    pseudonym = let(permuted, lambda digits: concat(digits, _luhn_check_digit(digits)))
    return when(value.endswith(_luhn_check_digit(payload)), pseudonym)


def _iban_check_digits(country: Column, account: Column) -> Column:
    """Compute the two IBAN check digits for a country code and account number."""
    chars = regexp_extract_all(concat(account, country, lit("00")), lit(r"\w"), 0)
    numbers = transform(chars, lambda char: conv(char, 36, 10).cast("int"))

    def update_remainder(remainder: Column, number: Column) -> Column:
        return (remainder * when(number < 10, 10).otherwise(100) + number) % 97

    return format_string("%02d", 98 - aggregate(numbers, lit(0), update_remainder))


def _pseudonymise_iban(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymise an IBAN, preserving its country and letters and recomputing its check digits."""
    country = _head(value, 2)
    account = _tail(value, 4)
    pseudonym = let(
        cipher.scramble(account, "iban"),
        lambda permuted: concat(
            country, _iban_check_digits(country, permuted), permuted
        ),
    )
    return when(
        substring(value, 3, 2) == _iban_check_digits(country, account), pseudonym
    )


def _pseudonymise_ssn(value: Column, cipher: FeistelCipher) -> Column:
    area, group, serial = (split(value, "-")[i].cast("int") for i in range(3))
    symbols = array(area - 1 - (area > UNUSED_AREA).cast("int"), group - 1, serial - 1)

    def format_ssn(permuted: Column) -> Column:
        new_area = permuted[0] + 1 + (permuted[0] + 1 >= UNUSED_AREA).cast("int")
        return format_string(
            "%03d-%02d-%04d", new_area, permuted[1] + 1, permuted[2] + 1
        )

    is_valid = area.between(1, 899) & (area != UNUSED_AREA) & (group > 0) & (serial > 0)
    return when(
        is_valid,
        let(cipher.permute(symbols, lit(list(SSN_RADICES)), "ssn"), format_ssn),
    )


def _pseudonymise_phone(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymise a phone number.

    The country code is preserved, so the national number maps to the same digits with or without it.
    """
    prefix_len = F.length(regexp_extract(value, r"^\+(?:[17]|\d\d?)", 0))
    return concat(
        _head(value, prefix_len), cipher.scramble(_tail(value, prefix_len), "phone")
    )


def _pseudonymise_ip_address(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymise an IPv4 address, preserving the number of digits in each octet."""
    octets = split(value, r"\.")

    def get_by_width(table: Sequence[int], octet: Column) -> Column:
        return lit(list(table))[F.length(octet) - 1]

    symbols = transform(
        octets, lambda octet: octet.cast("int") - get_by_width(OCTET_STARTS, octet)
    )
    radices = transform(octets, lambda octet: get_by_width(OCTET_RADICES, octet))
    permuted = zip_with(
        octets,
        cipher.permute(symbols, radices, "ipv4"),
        lambda octet, symbol: (symbol + get_by_width(OCTET_STARTS, octet)).cast(
            "string"
        ),
    )
    in_range = zip_with(
        symbols, radices, lambda symbol, radix: symbol.between(0, radix - 1)
    )
    return when(array_min(in_range), array_join(permuted, "."))


def _pseudonymise_date(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymise a date, preserving its format. The mapping is consistent across formats."""

    def apply_format(convert: Callable[[str], Column]) -> Column:
        formats = DATE_FORMATS.items()
        return coalesce(
            *(when(value.rlike(f"^{regex}$"), convert(f)) for regex, f in formats)
        )

    def format_date(permuted: Column) -> Column:
        day = date_add(lit(FIRST_DAY), permuted[0] + permuted[1] * DAY_RADICES[0])
        return apply_format(
            lambda fmt: to_csv(struct(day), {"dateFormat": fmt, "sep": "|"})
        )

    def permute_date(offset: Column) -> Column:
        symbols = array(offset % DAY_RADICES[0], floor(offset / DAY_RADICES[0]))
        permuted = cipher.permute(symbols, lit(list(DAY_RADICES)), "date")
        return when(
            offset.between(0, DAY_RADICES[0] * DAY_RADICES[1] - 1),
            let(permuted, format_date),
        )

    parsed = apply_format(lambda fmt: try_to_date(value, fmt))
    return let(date_diff(parsed, lit(FIRST_DAY)), permute_date)


def _pseudonymise_email(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymise the ASCII letters and digits in an email's local part, preserving the domain."""
    local_part = substring_index(value, "@", 1)
    return concat(
        cipher.scramble(local_part, "email", "[0-9A-Za-z]"),
        _tail(value, F.length(local_part)),
    )


@dataclass(frozen=True)
class PiiType:
    """A regex ``pattern`` and a ``pseudonym`` function that returns null for invalid matches."""

    pattern: str
    pseudonym: Callable[[Column, FeistelCipher], Column]


# If several patterns match, the first takes precedence.
PII_TYPES = {
    "email": PiiType(
        r"[\p{L}\d][\p{L}\d._%+-]{0,63}+@(?:[\p{L}\d-]++\.){1,8}\p{L}{2,}",
        _pseudonymise_email,
    ),
    "iban": PiiType(
        r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,6} [A-Z\d]{0,3}\d)",
        _pseudonymise_iban,
    ),
    "card": PiiType(
        r"[2-6]\d{3}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5})",
        _pseudonymise_card,
    ),
    "ssn": PiiType(r"\d{3}-\d\d-\d{4}", _pseudonymise_ssn),
    "ipv4": PiiType(r"(?:\d{1,3}\.){3}\d{1,3}", _pseudonymise_ip_address),
    "date": PiiType("|".join(DATE_FORMATS), _pseudonymise_date),
    "phone": PiiType(
        r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[.-]\d{4}|\+[1-9](?:[ .()-]{0,2}\d){7,14}",
        _pseudonymise_phone,
    ),
}
# A match must not be part of a longer word or decimal number, though a time may follow a date.
_BEFORE = r"(?<![\p{L}\d])(?<!\d\.)"
_AFTER = r"(?:(?![\p{L}\d]|\.\d)|(?=T\d\d:))"


def _replace_pii(
    documents: DataFrame, cipher: FeistelCipher, pii_types: Sequence[str]
) -> DataFrame:
    if not pii_types or set(pii_types) - set(PII_TYPES):
        raise ValueError(f"Expected some of the kinds {', '.join(PII_TYPES)}")
    selected = {
        name: pii_type for name, pii_type in PII_TYPES.items() if name in pii_types
    }
    pattern = f"{_BEFORE}(?:{'|'.join(pii_type.pattern for pii_type in selected.values())}){_AFTER}"

    def pseudonymise_match(value: Column) -> Column:
        def match_type(name: str, pii_type: PiiType) -> Column:
            pseudonym = pii_type.pseudonym(value, cipher).alias("pseudonym")
            result = struct(lit(name).alias("kind"), pseudonym, value.alias("value"))
            return when(value.rlike(f"^(?:{pii_type.pattern})$"), result)

        return coalesce(
            *(match_type(name, pii_type) for name, pii_type in selected.items())
        )

    temp_col = unique_column_name(documents)
    text = col("text")
    matches = col(temp_col)
    candidates = when(text.rlike(r"[\d@]"), regexp_extract_all(text, lit(pattern), 0))
    valid_matches = F.filter(matches, lambda item: item["pseudonym"].isNotNull())
    replacements = transform(
        matches, lambda item: coalesce(item["pseudonym"], item["value"])
    )
    rewritten = interleave(split(text, pattern), replacements)
    return (
        documents.withColumn(
            temp_col, transform(coalesce(candidates, array()), pseudonymise_match)
        )
        .withColumn("text", when(size(valid_matches) > 0, rewritten).otherwise(text))
        .withColumn(
            "pseudonyms",
            transform(valid_matches, lambda item: item.dropFields("value")),
        )
        .drop(temp_col)
    )


def pseudonymise(
    documents: DataFrame, secret: str, pii_types: Sequence[str] = tuple(PII_TYPES)
) -> DataFrame:
    """Pseudonymise all valid values of the given ``pii_types`` in ``text``, without a shuffle.

    Adds a ``pseudonyms`` array with the ``kind`` and ``pseudonym`` of each replacement, in order.
    Candidates that fail validation are left unchanged. Null and empty texts pass through with an
    empty array. Duplicate rows are preserved.

    Anyone with the secret can reverse this. A key derived from it appears in the query plan, so
    treat plans and event logs as being as sensitive as the secret itself.
    """
    return _replace_pii(documents, FeistelCipher.of(secret), pii_types)


def restore(
    documents: DataFrame, secret: str, pii_types: Sequence[str] = tuple(PII_TYPES)
) -> DataFrame:
    """Reverse ``pseudonymise``. Dates that had no leading zeros may be restored zero-padded."""
    return _replace_pii(
        documents, FeistelCipher.of(secret, inverse=True), pii_types
    ).drop("pseudonyms")
