"""Detect PII in text using regular expressions, checksums and a list of given names."""

import re
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Common given names, by script and gender.
GIVEN_NAMES: Mapping[tuple[str, str], Sequence[str]] = {
    ("Latin", "female"): (
        "Alice Anna Barbara Camille Carmen Claire Elena Elizabeth Emily Emma Hannah Isabel Jane "
        "Jennifer Jessica Julia Karen Laura Linda Lucía Maria Marie Mary Monika Olivia Patricia "
        "Sabine Sarah Sophie Susan"
    ).split(),
    ("Latin", "male"): (
        "Andreas Andrew Antonio Carlos Charles Daniel David François George Hans Jacques James "
        "Javier John José Joseph Juan Klaus Manuel Matthew Michael Nicolas Paul Peter Pierre "
        "Richard Robert Stefan Thomas William"
    ).split(),
    (
        "Cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Татьяна".split(),
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Дмитрий Иван Михаил Николай Сергей".split(),
    ("Greek", "female"): "Βασιλική Δήμητρα Ελένη Κατερίνα Μαρία Σοφία".split(),
    ("Greek", "male"): "Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Χρήστος".split(),
}
_TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Mme Mlle Monsieur Madame Sr Sra Señor Señora".split()

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_HEXTET = r"(?::\p{XDigit}{1,4})"
_LOCAL_PART_CHARACTER = r"[\p{L}\p{N}_]"
_DOMAIN_LABEL = r"[\p{L}\p{N}-]{1,63}"
# If several patterns match at the same position, the first takes precedence.
ENTITY_PATTERNS = {
    "email": rf"{_LOCAL_PART_CHARACTER}[\p{{L}}\p{{N}}_.%+-]{{0,63}}+@(?:{_DOMAIN_LABEL}\.){{1,8}}\p{{L}}{{2,24}}",
    "iban": r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: \d{1,3})?)",
    "ip": rf"(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)",
    "ipv6": rf"[23]\p{{XDigit}}{{3}}(?:{_HEXTET}{{7}}|{_HEXTET}{{0,5}}:{_HEXTET}{{1,6}})",
    "card": r"(?=2[2-7]|[3-6])(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})",
    "ssn": r"\d{3}-\d\d-\d{4}",
    "phone": (
        r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
        r"|\+(?=(?:[ .()-]{0,2}\d){8})\d{1,3}(?:[ .-]?\(\d{1,4}\))?(?:[ .-]?\d){5,12}"
    ),
}
ENTITY_TYPES = (*ENTITY_PATTERNS, "given_name", "surname")

# Letters may be adjacent to an entity only in scripts that are written without spaces.
_WORD_CHARACTER = r"[\p{Ll}\p{Lu}\p{N}]"
_NAME_PATTERN = r"\p{Lu}(?:'\p{Lu})?\p{Ll}{1,30}(?:-?\p{Lu}\p{Ll}{1,30})?"
_MAX_ACRONYM_LENGTH = 3
_STRUCTURED_ENTITY_PATTERN = "{}|(?=[\\dA-Z+(])(?:{})".format(
    ENTITY_PATTERNS["email"],
    "|".join(pattern for name, pattern in ENTITY_PATTERNS.items() if name != "email"),
)


def may_contain_entity(text: Column, given_names: Sequence[str]) -> Column:
    """Return a prefilter that is false for texts with no candidate entities."""
    has_structured_entity = text.rlike("[0-9@]") & text.rlike(
        _with_word_boundaries(_STRUCTURED_ENTITY_PATTERN)
    )
    return has_structured_entity | text.rlike(_person_name_pattern(given_names))


def build_mention_pattern(text: Column, given_names: Sequence[str]) -> Column:
    """Build a per-row regex that matches every entity mention in the text.

    A person is detected by a title, or by a known given name followed by a surname. Each word of
    that name then counts as a mention anywhere in the text, including earlier occurrences. Its
    uppercase form also matches, unless it is short enough to be an acronym.
    """
    full_names = F.regexp_extract_all(text, F.lit(_person_name_pattern(given_names)), 0)
    words = F.regexp_extract_all(F.array_join(full_names, " "), F.lit(_NAME_PATTERN), 0)
    names = F.array_except(words, F.lit(_TITLES))

    def build_case_variants(name: Column) -> Column:
        return F.concat_ws(
            "|", name, F.when(F.length(name) > _MAX_ACRONYM_LENGTH, F.upper(name))
        )

    alternatives = F.array_prepend(
        F.transform(names, build_case_variants), _STRUCTURED_ENTITY_PATTERN
    )
    return F.format_string(_with_word_boundaries("%s"), F.array_join(alternatives, "|"))


def classify_mention(mention: Column, given_names: Sequence[str]) -> Column:
    """Return one of `ENTITY_TYPES`, or null for a card number or IBAN with an invalid checksum."""
    checksum_checks = {
        "card": luhn_sum(F.regexp_replace(mention, r"\D", "")) % 10 == 0,
        "iban": iban_remainder(F.replace(mention, F.lit(" "))) == 1,
    }
    entity_type = F.when(
        F.lower(mention).isin(*map(str.lower, given_names)), "given_name"
    )
    for name, pattern in ENTITY_PATTERNS.items():
        validated_type = F.when(checksum_checks.get(name, F.lit(True)), name)
        entity_type = entity_type.when(
            mention.rlike(f"^(?:{pattern})$"), validated_type
        )
    return entity_type.otherwise("surname")


def transform_characters(
    text: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Return an array of ``func(character, index)`` for each character, with zero-based indices."""
    return F.transform(F.split(text, ""), func)


def luhn_sum(digits: Column) -> Column:
    """Compute the Luhn checksum, which is a multiple of ten for a valid card number."""
    doubled = F.lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    terms = transform_characters(
        F.reverse(digits),
        lambda d, i: F.when(i % 2 == 0, d.try_cast("int")).otherwise(
            doubled[d.try_cast("int")]
        ),
    )
    return F.aggregate(terms, F.lit(0), lambda acc, term: acc + term)


def iban_remainder(iban: Column) -> Column:
    """Compute the mod-97 checksum of an IBAN without spaces, which is 1 if it is valid."""
    rotated = F.concat(F.substr(iban, F.lit(5)), F.left(iban, F.lit(4)))
    values = transform_characters(
        rotated, lambda character, _: F.conv(character, 36, 10).cast("int")
    )
    return F.aggregate(
        values,
        F.lit(0),
        lambda acc, v: (acc * F.when(v < 10, 10).otherwise(100) + v) % 97,
    )


def _person_name_pattern(given_names: Sequence[str]) -> str:
    name_alternatives = "|".join(map(re.escape, given_names))
    title_prefix = rf"(?:{'|'.join(_TITLES)})\.? (?:{_NAME_PATTERN} )?"
    given_name_prefix = rf"(?:(?:{name_alternatives}) ){{1,2}}(?:\p{{Lu}}\. )?"
    return r"(?=\p{Lu})" + _with_word_boundaries(
        f"(?:{title_prefix}|{given_name_prefix}){_NAME_PATTERN}"
    )


def _with_word_boundaries(pattern: str) -> str:
    return f"(?<!{_WORD_CHARACTER})(?:{pattern})(?!{_WORD_CHARACTER})"
