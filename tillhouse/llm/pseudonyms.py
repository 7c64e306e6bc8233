"""Format-preserving pseudonymization of PII, using only built-in Spark functions and no shuffle.

A value that passes validation for its PII type is encoded as an array of mixed-radix symbols. A
keyed Feistel network permutes the space of such arrays, and the result is rendered in the original
format. Pseudonyms therefore preserve length and validity, are consistent across documents, and can
be reversed with the key. The network is not a certified cipher, and the key is visible in query plans.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_max,
    array_repeat,
    char,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    date_add,
    datediff,
    dayofmonth,
    element_at,
    floor,
    format_string,
    length,
    lit,
    lower,
    month,
    pmod,
    printf,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sequence,
    sha2,
    size,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
    xxhash64,
    year,
    zip_with,
)

from tillhouse.llm.columns import let

Permutation = Callable[[Column, Column], Column]
"""Maps an array of symbols and an array of their radices to new symbols with the same radices."""

_FEISTEL_ROUNDS = 10
_FIRST_DAY = date(1900, 1, 1)
_LAST_DAY = date(2099, 12, 31)
# Encodes the 73,049 days from 1900 through 2099 as two symbols.
_DAY_RADICES = (17, 4297)
# Fewer than one key in 10^20 needs more cycle-walking steps for any date.
_MAX_CYCLE_WALK_STEPS = 128
_DATE_FORMATS = (
    "yyyy-MM-dd",
    "yyyy/MM/dd",
    "MM/dd/yyyy",
    "dd/MM/yyyy",
    "MM-dd-yyyy",
    "dd-MM-yyyy",
    "dd.MM.yyyy",
)
# A number must not be part of a word, a decimal fraction or a longer dotted or dashed number.
_NUMBER_START = r"(?<![A-Za-z0-9_])(?<![0-9][.-])"
_NUMBER_END = r"(?![A-Za-z0-9_])(?![.-][0-9])"


def _build_feistel_permutation(key: str, tweak: str, backward: bool) -> Permutation:
    """Build a Feistel permutation. Each round adds a keyed hash of the odd-indexed symbols to the rest, or vice versa."""
    rounds = lit(sorted(range(_FEISTEL_ROUNDS), reverse=backward))

    def apply_round(symbols: Column, radices: Column, round_index: Column) -> Column:
        fixed_half = F.filter(symbols, lambda _, i: (i + round_index) % 2 == 1)
        message = concat_ws(
            "|",
            lit(f"{key}|{tweak}"),
            round_index,
            radices.cast("string"),
            fixed_half.cast("string"),
        )
        digest = sha2(message, 256)

        def shift_symbol(seed: Column, symbol: Column, i: Column) -> Column:
            shift = pmod(xxhash64(seed, i), radices[i])
            shifted = pmod(
                symbol - shift if backward else symbol + shift, radices[i]
            ).cast("int")
            return when((i + round_index) % 2 == 0, shifted).otherwise(symbol)

        return let(
            digest,
            lambda seed: transform(
                symbols, lambda symbol, i: shift_symbol(seed, symbol, i)
            ),
        )

    def permute(symbols: Column, radices: Column) -> Column:
        initial = symbols.cast("array<int>")
        return let(
            radices,
            lambda bounds: aggregate(
                rounds, initial, lambda state, n: apply_round(state, bounds, n)
            ),
        )

    return permute


def _permute_in_ranges(
    permute: Permutation, numbers: Column, lower_bounds: Column, radices: Column
) -> Column:
    """Permute numbers, keeping each within its range ``[low, low + radix)``."""
    return zip_with(
        permute(zip_with(numbers, lower_bounds, lambda n, low: n - low), radices),
        lower_bounds,
        lambda n, low: n + low,
    )


def _extract_numbers(value: Column, pattern: str = "[0-9]") -> Column:
    return regexp_extract_all(value, lit(pattern), 0).cast("array<int>")


def _replace_matches(value: Column, pattern: str, replacements: Column) -> Column:
    """Replace each match of ``pattern`` with the corresponding element of ``replacements``."""
    segments = zip_with(
        split(value, pattern),
        replacements,
        lambda prefix, replacement: concat_ws("", prefix, replacement),
    )
    return array_join(segments, "")


def _permute_trailing_digits(
    permute: Permutation, digits: Column, prefix_len: int
) -> Column:
    """Permute all digits except the first ``prefix_len``."""
    suffix_len = size(digits) - prefix_len
    return concat(
        F.slice(digits, 1, prefix_len),
        permute(
            F.slice(digits, prefix_len + 1, suffix_len),
            array_repeat(lit(10), suffix_len),
        ),
    )


def _with_luhn_digit(payload: Column) -> Column:
    doubled = lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    terms = transform(
        reverse(payload),
        lambda digit, i: when(i % 2 == 0, doubled[digit]).otherwise(digit),
    )
    return array_append(
        payload, pmod(aggregate(terms, lit(0), lambda acc, term: acc - term), lit(10))
    )


def _pseudonymize_card(value: Column, permute: Permutation) -> Column:
    """Pseudonymize a Luhn-valid card number, preserving the first (network) digit and recomputing the check digit."""
    digits = _extract_numbers(value)
    payload = F.slice(digits, 1, size(digits) - 1)
    new_digits = let(_permute_trailing_digits(permute, payload, 1), _with_luhn_digit)
    return when(
        _with_luhn_digit(payload) == digits,
        _replace_matches(value, "[0-9]", new_digits),
    )


def _with_iban_check_digits(account: Column) -> Column:
    country = substring(account, 1, 2)
    bban = substr(account, lit(5))
    characters = regexp_extract_all(
        concat(bban, country, lit("00")), lit("[0-9A-Z]"), 0
    )
    numbers = transform(
        characters, lambda character: conv(character, 36, 10).cast("int")
    )
    remainder = aggregate(
        numbers, lit(0), lambda acc, n: (acc * when(n < 10, 10).otherwise(100) + n) % 97
    )
    return format_string("%s%02d%s", country, 98 - remainder, bban)


def _pseudonymize_iban(value: Column, permute: Permutation) -> Column:
    """Pseudonymize an IBAN with valid check digits and recompute them. The country code and other letters are preserved."""
    pseudonym = let(
        _replace_matches(
            value,
            "[0-9]",
            _permute_trailing_digits(permute, _extract_numbers(value), 2),
        ),
        _with_iban_check_digits,
    )
    return when(_with_iban_check_digits(value) == value, pseudonym)


def _pseudonymize_north_american_phone(value: Column, permute: Permutation) -> Column:
    """Pseudonymize the last ten digits consistently across formats. Area codes never start with 0 or 1."""
    digits = _extract_numbers(value)
    national_number = _permute_in_ranges(
        permute, F.slice(digits, -10, 10), lit([2] + [0] * 9), lit([8] + [10] * 9)
    )
    return _replace_matches(
        value, "[0-9]", concat(F.slice(digits, 1, size(digits) - 10), national_number)
    )


def _pseudonymize_international_phone(value: Column, permute: Permutation) -> Column:
    """Pseudonymize a phone number, preserving the first two digits (usually the country code)."""
    return _replace_matches(
        value, "[0-9]", _permute_trailing_digits(permute, _extract_numbers(value), 2)
    )


def _pseudonymize_ssn(value: Column, permute: Permutation) -> Column:
    """Map a valid SSN to a valid pseudonym: no part is zero, and the area is below 900 and not 666."""
    area, group, serial = (_extract_numbers(value, "[0-9]+")[i] for i in range(3))
    contiguous_parts = array(area - (area > 666).cast("int"), group, serial)
    pseudonym = let(
        _permute_in_ranges(
            permute, contiguous_parts, lit([1, 1, 1]), lit([898, 99, 9999])
        ),
        lambda parts: format_string(
            "%03d-%02d-%04d",
            parts[0] + (parts[0] >= 666).cast("int"),
            parts[1],
            parts[2],
        ),
    )
    return when(
        area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0), pseudonym
    )


def _pseudonymize_ip_address(value: Column, permute: Permutation) -> Column:
    """Pseudonymize a valid IPv4 address. Each octet keeps its digit count and is at most 255."""
    octets = _extract_numbers(value, "[0-9]+")

    def select_by_width(*choices: int) -> Column:
        return transform(
            octets,
            lambda octet: element_at(lit(list(choices)), length(octet.cast("string"))),
        )

    new_octets = _permute_in_ranges(
        permute, octets, select_by_width(0, 10, 100), select_by_width(10, 90, 156)
    )
    return when(
        array_max(octets) <= 255, array_join(new_octets.cast("array<string>"), ".")
    )


def _to_printf_format(date_format: str) -> str:
    return (
        date_format.replace("dd", "%3$02d")
        .replace("MM", "%2$02d")
        .replace("yyyy", "%1$04d")
    )


def _permute_date(day: Column, permute: Permutation) -> Column:
    """Permute a date by cycle walking (Black and Rogaway, 2002), preserving whether its day of month exceeds 12."""
    num_blocks, block_days = _DAY_RADICES

    def cycle_walk(current: Column, step: Column) -> Column:
        day_offset = datediff(current, lit(_FIRST_DAY))
        symbols = permute(
            array(floor(day_offset / block_days), day_offset % block_days),
            lit([num_blocks, block_days]),
        )
        candidate = let(
            symbols,
            lambda permuted: date_add(
                lit(_FIRST_DAY), permuted[0] * block_days + permuted[1]
            ),
        )
        is_done = (step > 0) & ((dayofmonth(current) > 12) == (dayofmonth(day) > 12))
        return when(is_done, current).otherwise(candidate)

    return aggregate(sequence(lit(0), lit(_MAX_CYCLE_WALK_STEPS)), day, cycle_walk)


def _pseudonymize_date(value: Column, permute: Permutation) -> Column:
    """Pseudonymize a valid date from 1900 through 2099 consistently across formats.

    The first format that yields a valid date is used. Days 1-12, which could be read as months, are
    permuted separately from later days, so a pseudonym parses with the same format as the original.
    """
    shape = regexp_replace(value, "[0-9]", "0")
    zero_translation = str.maketrans("yMd", "000")

    def parse_date(date_format: str) -> Column:
        parts = (
            substring(value, date_format.index(letter) + 1, date_format.count(letter))
            for letter in "yMd"
        )
        day = concat_ws("-", *parts).try_cast("date")
        parsed = struct(
            day.alias("day"), lit(_to_printf_format(date_format)).alias("template")
        )
        return when(
            (shape == date_format.translate(zero_translation))
            & day.between(_FIRST_DAY, _LAST_DAY),
            parsed,
        )

    def build_pseudonym(parsed: Column) -> Column:
        def format_date(day: Column) -> Column:
            return printf(parsed["template"], year(day), month(day), dayofmonth(day))

        return when(
            parsed.isNotNull(), let(_permute_date(parsed["day"], permute), format_date)
        )

    return let(coalesce(*map(parse_date, _DATE_FORMATS)), build_pseudonym)


def _pseudonymize_email(value: Column, permute: Permutation) -> Column:
    """Permute ASCII letters and digits within their class, independently of case. The top-level domain is preserved."""
    char_pattern = r"[A-Za-z0-9](?=.*\.)"

    def permute_characters(characters: Column) -> Column:
        def select_by_class(digit: int, letter: int) -> Column:
            return transform(
                characters,
                lambda character: when(character <= "9", digit).otherwise(letter),
            )

        codes = transform(characters, lambda character: F.ascii(lower(character)))
        codes = _permute_in_ranges(
            permute, codes, select_by_class(ord("0"), ord("a")), select_by_class(10, 26)
        )
        return zip_with(
            characters,
            codes,
            lambda original, code: char(
                code + F.ascii(original) - F.ascii(lower(original))
            ),
        )

    return _replace_matches(
        value,
        char_pattern,
        let(regexp_extract_all(value, lit(char_pattern), 0), permute_characters),
    )


@dataclass(frozen=True)
class PiiType:
    """A PII type: a regex for candidate values and a function returning the pseudonym, or null if validation fails."""

    name: str
    pattern: str
    pseudonym: Callable[[Column, Permutation], Column]
    start: str = _NUMBER_START
    end: str = _NUMBER_END


PII_TYPES = (
    PiiType(
        "email",
        r"[\p{IsLatin}0-9._%+-]{1,64}+@(?:[\p{IsLatin}0-9-]{1,63}+\.){1,8}[A-Za-z]{2,24}",
        _pseudonymize_email,
        start=r"(?<![\p{IsLatin}0-9._%+-])",
        end="(?![A-Za-z0-9])",
    ),
    PiiType(
        "iban",
        r"[A-Z]{2}[0-9]{2}(?:[0-9A-Z]{11,30}|(?: [0-9A-Z]{4}){2,7}(?: [0-9]{1,3})?)",
        _pseudonymize_iban,
    ),
    PiiType(
        "card",
        r"[2-9][0-9]{3}(?:[0-9]{9,15}|(?:[ -][0-9]{4}){3}|[ -][0-9]{6}[ -][0-9]{4,5})|[0-9]{16}",
        _pseudonymize_card,
    ),
    PiiType(
        "phone",
        r"(?:\+?1[ .-]?)?(?:\([2-9][0-9]{2}\) ?|[2-9][0-9]{2}[.-])[0-9]{3}[ .-][0-9]{4}|\+1 ?[2-9](?:[ .-]?[0-9]){9}",
        _pseudonymize_north_american_phone,
    ),
    PiiType(
        "international_phone",
        r"\+[1-9](?:[ .()-]{0,2}[0-9]){7,14}",
        _pseudonymize_international_phone,
    ),
    PiiType("social_security_number", r"[0-9]{3}-[0-9]{2}-[0-9]{4}", _pseudonymize_ssn),
    PiiType(
        "ip_address",
        r"(?:0|[1-9][0-9]{0,2})(?:\.(?:0|[1-9][0-9]{0,2})){3}",
        _pseudonymize_ip_address,
    ),
    PiiType(
        "date",
        r"[0-9]{4}[-/][0-9]{2}[-/][0-9]{2}|[0-9]{2}[-./][0-9]{2}[-./][0-9]{4}",
        _pseudonymize_date,
        end=f"(?:(?=T[0-9]{{2}}:)|{_NUMBER_END})",
    ),
)


def pseudonymize(
    docs_df: DataFrame, key: str, pii_types: Sequence[PiiType] = PII_TYPES
) -> DataFrame:
    """Pseudonymize the PII in ``text`` and add or overwrite ``replaced``, the type of each replaced value in order.

    All rows and non-PII characters are preserved. Null text stays null, with no replacements.
    If two types match at the same position, the one listed first takes precedence.
    """
    result = _replace_pii(col("text"), key, pii_types, backward=False)
    output_columns = {"text": col("replaced.text"), "replaced": col("replaced.kinds")}
    return docs_df.withColumn("replaced", result).withColumns(output_columns)


def pseudonymize_text(
    text: Column, key: str, pii_types: Sequence[PiiType] = PII_TYPES
) -> Column:
    """Return the pseudonymized text, as produced by ``pseudonymize``."""
    return _replace_pii(text, key, pii_types, backward=False)["text"]


def depseudonymize_text(
    text: Column, key: str, pii_types: Sequence[PiiType] = PII_TYPES
) -> Column:
    """Restore text that was pseudonymized with the same key and PII types."""
    return _replace_pii(text, key, pii_types, backward=True)["text"]


def _replace_pii(
    text: Column, key: str, pii_types: Sequence[PiiType], backward: bool
) -> Column:
    combined_pattern = "|".join(
        f"{pii_type.start}(?:{pii_type.pattern}){pii_type.end}"
        for pii_type in pii_types
    )

    def resolve_match(value: Column) -> Column:
        cases = F
        for pii_type in pii_types:
            replacement = pii_type.pseudonym(
                value, _build_feistel_permutation(key, pii_type.name, backward)
            )
            case = struct(
                value.alias("value"),
                lit(pii_type.name).alias("kind"),
                replacement.alias("other"),
            )
            cases = cases.when(value.rlike(f"^(?:{pii_type.pattern})$"), case)
        return cases

    def build_result(matches: Column) -> Column:
        replacements = transform(
            matches, lambda match: coalesce(match["other"], match["value"])
        )
        valid_matches = F.filter(matches, lambda match: match["other"].isNotNull())
        return struct(
            _replace_matches(text, combined_pattern, replacements).alias("text"),
            valid_matches["kind"].alias("kinds"),
        )

    replaced = let(
        transform(regexp_extract_all(text, lit(combined_pattern), 0), resolve_match),
        build_result,
    )
    unchanged = struct(text.alias("text"), array().cast("array<string>").alias("kinds"))
    return when(text.rlike("[0-9@]"), replaced).otherwise(unchanged)
