"""Native column expressions that detect PII in text and generate format-preserving surrogates, without Python UDFs.

A *mention* is a span of text. Its *entity* is a struct of ``kind`` and ``value``, where the value is normalised to be
equal across mentions: addresses are lowercased, and numbers are stripped of separators and country codes.
"""

import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakestar.llm.person_names import (
    FAMILY_NAMES,
    GIVEN_NAMES,
    SYLLABLE_LETTERS,
    TITLES,
    NamePool,
)

# From this attempt on, surrogates are sampled from wider ranges than the original value's format allows.
RANGE_EXPANSION_ATTEMPT = 2

_START = r"(?<![\p{L}\p{N}])"
_END = r"(?![\p{L}\p{N}])"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_HEXTET = r"\p{XDigit}{1,4}"
_KEY_PREFIX = r"(?:AKIA|gh[opsu]_|sk-|xox[abp]-)"
_SECRET_LOOKBEHIND = (
    r"""(?<=(?i:token|secret|password|passwd|key)["']? {0,3}[=:] {0,3}["']?|Bearer )"""
)
_COUNTRY_CODE = r"^\+(?:\d{1,3}(?=\D)|\d)"

# Regex for each entity type, in priority order. Secrets are also detected by the name they are assigned to.
_ENTITY_PATTERNS = {
    "email": r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}",
    "ipv4": rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)",
    "ipv6": rf"(?:{_HEXTET}:){{7}}{_HEXTET}|(?:{_HEXTET}:){{2,6}}(?::{_HEXTET}){{1,5}}",
    "card": r"(?<!\d\.)(?:\d{16}|\d{4}(?:[ -]\d{4}){3}|3[47]\d\d[ -]?\d{6}[ -]?\d{5})",
    "national_id": r"\d{3}-\d\d-\d{4}",
    "phone": (
        r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}|\+\d{1,3}(?: ?\(\d{1,4}\))?(?:[ -]?\d){7,12}"
    ),
    "secret": rf"{_KEY_PREFIX}[\w-]{{16,}}+",
}
_NUMERIC_ENTITY_TYPES = ("card", "national_id", "phone")

# Every identifier has a digit or "@" near its start. Checking that first in a lookahead rejects most words early.
_IDENTIFIER_PATTERN = (
    r"(?=[\p{L}._%+/(-]{0,64}+[\d@])"
    rf"(?:{'|'.join(_ENTITY_PATTERNS.values())}|(?=[\w+/-]{{16}}){_SECRET_LOOKBEHIND}(?=[a-zA-Z_+/-]*+\d)[\w+/-]++)"
)

_NAME_WORD = r"\p{Lu}\p{Ll}{1,30}+(?:\p{Lu}\p{Ll}{1,30}+)?"
_TITLE = rf"(?:{'|'.join(TITLES)})\.? "
_GIVEN_NAME = (
    f"(?:{'|'.join(name for pool in GIVEN_NAMES for name in pool.names.split())})"
)
_PERSON_PATTERN = (
    rf"(?=\p{{Lu}}){_START}(?:(?:{_TITLE}){{1,3}}+|(?={_GIVEN_NAME} \p{{Lu}}\p{{Ll}}))"
    rf"((?:{_GIVEN_NAME} ){{0,2}}{_NAME_WORD}(?:[ -]{_NAME_WORD})?){_END}"
)


def _char_range(first: str, last: str) -> str:
    return "".join(map(chr, range(ord(first), ord(last) + 1)))


# Replacement alphabet for each character class. The first matching class is used.
_ALPHABETS = {
    "[0-9]": string.digits,
    "[a-z]": string.ascii_lowercase,
    "[A-Z]": string.ascii_uppercase,
    r"\p{IsLatin}": _char_range("à", "ï"),
    r"\p{IsCyrillic}": _char_range("а", "я"),
    r"\p{IsGreek}": _char_range("α", "ρ"),
    r"\p{IsArabic}": _char_range("ا", "غ"),
    r"\p{IsHan}": _char_range("一", "丿"),
    r"[\p{L}\p{N}]": string.ascii_lowercase,
}
_HEX_ALPHABETS = {"[0-9]": string.digits, "[a-f]": "abcdef", "[A-F]": "ABCDEF"}


def extract_name_words(text: Column) -> Column:
    """Extract the distinct words of person names. A name follows a title or starts with a common given name."""
    names = F.regexp_extract_all(text, F.lit(_PERSON_PATTERN), 1)
    return F.array_distinct(
        F.flatten(F.transform(names, lambda name: F.split(name, "[ -]")))
    )


def build_mention_pattern(name_words: Column) -> Column:
    """Build a regex that matches identifiers and every occurrence of the words from ``extract_name_words``."""
    alternatives = F.array_join(
        F.array_prepend(name_words, F.lit(_IDENTIFIER_PATTERN)), "|"
    )
    return F.concat(F.lit(f"{_START}(?:"), alternatives, F.lit(f"){_END}"))


def resolve_entity(mention: Column) -> Column:
    """Resolve a mention to a struct of its entity ``kind`` and normalised ``value``."""

    def matches_name_suffix(pool: NamePool) -> Column:
        return mention.rlike(
            rf"^\p{{Is{pool.script}}}.*(?:{'|'.join(pool.marks.split())})$"
        )

    name_kind = F.coalesce(
        *(F.when(mention.isin(pool.names.split()), pool.kind) for pool in GIVEN_NAMES),
        *(F.when(matches_name_suffix(pool), pool.kind) for pool in FAMILY_NAMES),
        F.lit("family_name"),
    )
    digits = F.regexp_replace(mention, rf"{_COUNTRY_CODE}|\D", "")
    normalised = {
        "email": F.lower(mention),
        "ipv6": F.lower(mention),
        **dict.fromkeys(_NUMERIC_ENTITY_TYPES, digits),
    }

    def build_entity(kind: Column, value: Column) -> Column:
        return F.struct(kind.alias("kind"), value.alias("value"))

    return F.coalesce(
        *(
            F.when(
                mention.rlike(f"^(?:{pattern})$"),
                build_entity(F.lit(kind), normalised.get(kind, mention)),
            )
            for kind, pattern in _ENTITY_PATTERNS.items()
        ),
        build_entity(
            F.when(mention.rlike(f"^{_NAME_WORD}$"), name_kind).otherwise("secret"),
            mention,
        ),
    )


def generate_surrogate_value(
    kind: Column, value: Column, seed: Column, attempt: Column
) -> Column:
    """Generate a surrogate of the same entity type, script and format. Sampling is deterministic given ``seed``."""
    top_level_domain = F.regexp_extract(value, r"\.[^.]*$", 0)
    padding = F.repeat(F.left(value, F.lit(1)), attempt - RANGE_EXPANSION_ATTEMPT + 1)
    address = F.concat(
        padding, F.left(value, F.length(value) - F.length(top_level_domain))
    )
    prefix = F.regexp_extract(value, f"^{_KEY_PREFIX}", 0)
    return (
        F.when(kind.endswith("_name"), _name(kind, value, seed, attempt))
        .when(
            kind == "email", F.concat(_randomize_chars(address, seed), top_level_domain)
        )
        .when(kind == "ipv4", _generate_ipv4(value, seed, attempt))
        .when(kind == "card", _generate_card_number(value, seed))
        .otherwise(
            F.concat(
                prefix, _randomize_chars(F.substr(value, F.length(prefix) + 1), seed)
            )
        )
    )


def format_like_mention(mention: Column, kind: Column, value: Column) -> Column:
    """Format ``value`` like ``mention``, restoring its separators and country code or its upper case."""
    digits = F.regexp_replace(mention, r"\D", "")
    new_digits = F.concat(F.left(digits, F.length(digits) - F.length(value)), value)
    is_uppercase = kind.isin("email", "ipv6") & (mention == F.upper(mention))
    return (
        F.when(
            kind.isin(*_NUMERIC_ENTITY_TYPES),
            interleave(F.split(mention, r"\d"), F.split(new_digits, "")),
        )
        .when(is_uppercase, F.upper(value))
        .otherwise(value)
    )


def interleave(left: Column, right: Column) -> Column:
    """Concatenate alternating elements of two arrays into one string, starting with ``left``."""
    return F.array_join(F.zip_with(left, right, lambda x, y: F.concat_ws("", x, y)), "")


def _seeded_int(upper_bound: int | Column, *seed: Column) -> Column:
    return F.pmod(F.xxhash64(*seed), F.lit(upper_bound)).cast("int")


def _sample_char(alphabet: str, *seed: Column) -> Column:
    return F.substr(F.lit(alphabet), _seeded_int(len(alphabet), *seed) + 1, F.lit(1))


def _sample_word(words: Sequence[str], seed: Column) -> Column:
    return F.get(F.split(F.lit(" ".join(words)), " "), _seeded_int(len(words), seed))


def _randomize_chars(value: Column, seed: Column) -> Column:
    """Replace each letter and digit with one from the same character class. Hexadecimal values stay hexadecimal."""

    def randomize_with(alphabets: dict[str, str]) -> Column:
        def replace_char(char: Column, index: Column) -> Column:
            cases = (
                F.when(char.rlike(pattern), _sample_char(alphabet, seed, index))
                for pattern, alphabet in alphabets.items()
            )
            return F.coalesce(*cases, char)

        return F.array_join(F.transform(F.split(value, ""), replace_char), "")

    return F.when(
        value.rlike(r"^[\p{XDigit}:-]+$"), randomize_with(_HEX_ALPHABETS)
    ).otherwise(randomize_with(_ALPHABETS))


def _generate_ipv4(value: Column, seed: Column, attempt: Column) -> Column:
    """Generate an IPv4 address with the same digit count per octet, using the full range after repeated collisions."""

    def replace_octet(octet: Column, index: Column) -> Column:
        preserve_width = attempt < RANGE_EXPANSION_ATTEMPT
        lower_bound = F.when(
            preserve_width, F.pow(10, F.length(octet) - 1).cast("int")
        ).otherwise(1)
        upper_bound = F.when(
            preserve_width, F.least(lower_bound * 10, F.lit(255))
        ).otherwise(255)
        return (lower_bound + _seeded_int(upper_bound - lower_bound, seed, index)).cast(
            "string"
        )

    return F.array_join(F.transform(F.split(value, r"\."), replace_octet), ".")


def _generate_card_number(value: Column, seed: Column) -> Column:
    """Generate a card number with the same first (network) digit and Luhn remainder, so valid numbers stay valid."""

    def luhn_sum(number: Column) -> Column:
        def weight_digit(digit: Column, index: Column) -> Column:
            return (
                F.when(index % 2 == 1, F.translate(digit, "0123456789", "0246813579"))
                .otherwise(digit)
                .cast("int")
            )

        return F.aggregate(
            F.transform(F.split(F.reverse(number), ""), weight_digit),
            F.lit(0),
            lambda acc, x: acc + x,
        )

    payload = F.concat(
        F.left(value, F.lit(1)), _randomize_chars(F.substr(value, F.lit(3)), seed)
    )
    return F.concat(
        payload,
        F.pmod(
            luhn_sum(value) - luhn_sum(F.concat(payload, F.lit("0"))), F.lit(10)
        ).cast("string"),
    )


def _name(kind: Column, value: Column, seed: Column, attempt: Column) -> Column:
    """Sample a common name. The pool is quickly exhausted, so later attempts synthesise increasingly long names."""

    def generate_name(pool: NamePool) -> Column:
        def generate_syllable(index: Column) -> Column:
            return F.concat(
                *(
                    _sample_char(alphabet, seed, index, F.lit(alphabet))
                    for alphabet in SYLLABLE_LETTERS[pool.script]
                )
            )

        stem = F.array_join(
            F.transform(
                F.sequence(F.lit(0), F.shiftright(attempt, 1)), generate_syllable
            ),
            "",
        )
        synthetic_name = F.initcap(
            F.concat(stem, _sample_word(pool.endings.split(), seed))
        )
        return F.when(
            attempt < RANGE_EXPANSION_ATTEMPT, _sample_word(pool.names.split(), seed)
        ).otherwise(synthetic_name)

    cases = (
        F.when(
            (kind == pool.kind) & value.rlike(rf"^\p{{Is{pool.script}}}"),
            generate_name(pool),
        )
        for pool in (*GIVEN_NAMES, *FAMILY_NAMES[1:])
    )
    return F.coalesce(*cases, generate_name(FAMILY_NAMES[0]))
