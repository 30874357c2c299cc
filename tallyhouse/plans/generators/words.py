"""Column expressions that generate synthetic words, names and contact details."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.draws import RandomDraws

SYLLABLES = [consonant + vowel for consonant in "bcdfglmnprstvz" for vowel in "aeiou"]

TRADES = ["Almacenes", "Comercial", "Distribuidora", "Importadora", "Suministros"]
LEGAL_FORMS = ["S.A.", "Ltda.", "y Cía.", "e Hijos"]

# Domains that RFC 2606 reserves for examples.
MAIL_DOMAINS = ["example.com", "example.net", "example.org"]

# Maps consecutive numbers to dissimilar words. It is coprime with the number of syllables,
# so the mapping has no collisions.
_PERMUTATION_MULTIPLIER = 1_000_003


def random_word(draws: RandomDraws, draw_name: str, syllable_count: int) -> Column:
    """Generate a pronounceable lowercase word."""
    return _encode_as_syllables(
        draws.integer(draw_name, 0, len(SYLLABLES) ** syllable_count - 1),
        syllable_count,
    )


def unique_word(number: Column, seed: int) -> Column:
    """Map each positive ``number`` to a unique word without needing a collision check.

    Words have three syllables until those combinations are exhausted, then grow with ``number``.
    """
    stem_count = len(SYLLABLES) ** 3
    stem_index = (
        number % stem_count * _PERMUTATION_MULTIPLIER + seed % stem_count
    ) % stem_count
    suffixes = [
        F.when(number >= len(SYLLABLES) ** position, _syllable_at(number, position))
        for position in range(3, 8)
    ]
    return F.concat_ws("", _encode_as_syllables(stem_index, 3), *suffixes)


def _encode_as_syllables(number: Column, syllable_count: int) -> Column:
    return F.concat(
        *[_syllable_at(number, position) for position in range(syllable_count)]
    )


def _syllable_at(number: Column, position: int) -> Column:
    """Return the syllable for the base-``len(SYLLABLES)`` digit of ``number`` at ``position``."""
    digit = F.floor(number / len(SYLLABLES) ** position) % len(SYLLABLES)
    return F.get(F.split(F.lit(" ".join(SYLLABLES)), " "), digit.cast("int"))


def random_person_name(draws: RandomDraws) -> Column:
    """Generate a full name consisting of a given name and a family name."""
    return F.initcap(
        F.concat_ws(
            " ",
            random_word(draws, "given name", 2),
            random_word(draws, "family name", 3),
        )
    )


def random_company_name(draws: RandomDraws) -> Column:
    """Generate a company name from a business type, a random word and a legal form."""
    name = F.initcap(random_word(draws, "company", 3))
    return F.concat_ws(
        " ", draws.choice("trade", TRADES), name, draws.choice("form", LEGAL_FORMS)
    )


def email(draws: RandomDraws, person_name: Column, number: Column) -> Column:
    """Generate an email address at a reserved example domain, made unique by ``number``."""
    local_part = F.concat(
        F.translate(F.lower(person_name), " ", "."), number.cast("string")
    )
    return F.concat_ws("@", local_part, draws.choice("domain", MAIL_DOMAINS))


def random_phone_number(draws: RandomDraws) -> Column:
    """Generate a North American phone number in the 555-01xx range reserved for fictional use."""
    area_code = draws.integer("area code", 201, 989)
    line_number = draws.integer("line", 100, 199)
    return F.concat(
        F.lit("+1-"),
        area_code.cast("string"),
        F.lit("-555-0"),
        line_number.cast("string"),
    )


def random_sentence(draws: RandomDraws) -> Column:
    """Generate a short sentence of synthetic words."""
    syllable_counts = (3, 2, 1, 3, 2)
    first, *rest = [
        random_word(draws, f"word {i}", count)
        for i, count in enumerate(syllable_counts)
    ]
    return F.concat(F.concat_ws(" ", F.initcap(first), *rest), F.lit("."))
