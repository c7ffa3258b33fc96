"""Pseudonymisation of personal data (PII) with keyed, format-preserving surrogates.

An *entity* is a kind and a normalised value, so ``555-010-7788`` and ``(555) 010 7788`` are the
same entity. Entities map one-to-one to surrogates across the corpus, which preserves coreference
and keeps distinct entities distinct. Each mention retains its own separators and case.

A given name is replaced with another of the same gender and script. In other values, digits map
to digits, and vowels and consonants map to vowels and consonants of the same script. Country
codes, top-level domains, card network prefixes, IPv6 zeros and gendered surname suffixes are
preserved, and check digits are recomputed.
"""

import hmac
from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import chain, count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitplan.cluster.scratch import materialize
from visitplan.llm.columns import document_key, pack_row, unpack_row, text_or_empty
from visitplan.llm.entities import (
    GIVEN_NAMES,
    iban_remainder,
    classify_mention,
    luhn_sum,
    transform_characters,
    may_contain_entity,
    build_mention_pattern,
)
from visitplan.llm.joins import SideTable, skew_aware_join

# Maps each character pattern to its replacement alphabet. The first matching pattern is used.
_ALPHABETS = {
    r"\p{N}": "0123456789",
    "[aeiouà-æè-ïò-öø-ü]": "aeiou",
    r"\p{IsLatin}": "bcdfghjklmnprstvwz",
    "[аеёиоуыэюя]": "аеиоуя",
    r"\p{IsCyrillic}": "бвгдзклмнпрстфхчш",
    "[αάεέηήιίοόυύωώ]": "αεηιου",
    r"\p{IsGreek}": "βγδζθκλμνπρτφχ",
    r"\p{IsHan}": "安白川东方高和江林明南平山田文西永月云中",
    r"\p{IsArabic}": "بتجحدرزسعفقكلمنه",
    r"\p{IsHebrew}": "בגדהזחטלסעקרשת",
    r"\p{L}": "bcdfghjklmnprstvwz",
}
_NONZERO_HEX = {".": "123456789abcdef"}
_GENDERED_ENDING = (
    r"(?<=..)(?:[оеё]ва?|ина?|ск(?:ий|ая)|[oe]va?|ová|sk[ia]|[ηήαάοό]ς|ο[υύ])$"
)
_COUNTRY_CODE = r"^\+(?:[17]|\d{2,3}(?=\D)|\d\d)"
# Add a character after this many attempts, in case a format (e.g. two-letter names) is exhausted.
_ATTEMPTS_PER_LENGTH = 12


def pseudonymise_personal_data(
    docs: DataFrame,
    secret: str,
    given_names: Mapping[tuple[str, str], Sequence[str]] = GIVEN_NAMES,
) -> DataFrame:
    """Replace PII in ``text`` with surrogates and add ``entity_kinds``, one per replaced mention.

    The result is deterministic for a given corpus and ``secret``; anyone who knows the secret can
    test guesses of the original values. Texts without PII, including null and empty ones, pass
    through unchanged without a shuffle. Duplicate rows are rewritten identically.
    """
    known_names = list(chain.from_iterable(given_names.values()))
    rows = docs.select(pack_row(), document_key().alias("key"), "text")
    may_have_pii = may_contain_entity(text_or_empty(), known_names)
    candidate_docs = materialize(
        rows.filter(may_have_pii).select("row", "key", *_split_on_mentions(known_names))
    )

    mentions = materialize(_extract_entities(candidate_docs, known_names))
    surrogates = SideTable(
        assign_surrogates(mentions.select("entity"), secret, given_names)
    )
    replacement = F.struct(
        "entity.kind", _match_mention_format(F.col("mention")).alias("text")
    )
    doc_replacements = (
        surrogates.attach(mentions, "entity")
        .groupBy("key")
        .agg(
            F.array_sort(
                F.collect_list(F.struct("number", replacement.alias("new")))
            ).alias("found")
        )
    )
    joined = skew_aware_join(candidate_docs, doc_replacements, "key", "left")

    segments = F.zip_with(
        "gaps", "found.new.text", lambda gap, surrogate: F.concat_ws("", gap, surrogate)
    )
    empty_kinds = F.array().cast("array<string>")
    rewritten_columns = {
        "text": F.array_join(F.coalesce(segments, "gaps"), ""),
        "entity_kinds": F.coalesce(F.array_compact("found.new.kind"), empty_kinds),
    }
    passthrough_columns = {"text": F.col("text"), "entity_kinds": empty_kinds}
    return unpack_row(joined, rewritten_columns).unionByName(
        unpack_row(rows.filter(~may_have_pii), passthrough_columns)
    )


def assign_surrogates(
    entities: DataFrame,
    secret: str,
    given_names: Mapping[tuple[str, str], Sequence[str]] = GIVEN_NAMES,
) -> DataFrame:
    """Assign a ``surrogate`` to each distinct ``entity`` (a struct of ``kind`` and ``value``).

    Each iteration generates a keyed candidate for every unassigned entity. A candidate is rejected
    if it is a real value in the corpus or is already assigned; if several entities generate the
    same one, the entity that sorts first gets it. Given names use a keyed cyclic permutation of
    their list, which cannot collide. Entities with a null kind keep their value.
    """
    distinct_entities = SideTable(entities.select("entity").distinct()).rows
    kind = F.col("entity.kind")
    value = F.col("entity.value")
    needs_generation = kind.isNotNull() & (kind != "given_name")
    mapped_value = F.when(kind.isNull(), value).otherwise(
        _build_given_name_map(secret, given_names)[value]
    )
    assignments = [
        distinct_entities.filter(~needs_generation).select(
            "entity", mapped_value.alias("surrogate")
        )
    ]
    reserved = distinct_entities.select(F.col("entity").alias("proposal"))
    pending = distinct_entities.filter(needs_generation)
    for attempt in count():
        candidate = F.struct(
            kind,
            _generate_candidate_surrogate(kind, value, secret, attempt).alias("value"),
        )
        candidates = materialize(pending.select("entity", candidate.alias("proposal")))
        available = candidates.join(reserved, "proposal", "left_anti")
        accepted = SideTable(
            available.groupBy("proposal").agg(F.min("entity").alias("entity"))
        ).rows
        assignments.append(
            accepted.select("entity", F.col("proposal.value").alias("surrogate"))
        )
        unassigned = SideTable(pending.join(accepted, "entity", "left_anti"))
        if not unassigned.size:
            return reduce(DataFrame.union, assignments)
        pending = unassigned.rows
        reserved = reserved.union(accepted.select("proposal"))


def _split_on_mentions(known_names: Sequence[str]) -> list[Column]:
    pattern = build_mention_pattern(F.col("text"), known_names)
    return [
        F.split("text", pattern).alias("gaps"),
        F.regexp_extract_all("text", pattern, 0).alias("mentions"),
    ]


def _extract_entities(
    candidate_docs: DataFrame, known_names: Sequence[str]
) -> DataFrame:
    """Return one row per distinct document and mention, with its ``number`` and ``entity``."""
    mention, kind = F.col("mention"), F.col("kind")
    mentions = candidate_docs.select(
        "key", F.posexplode("mentions").alias("number", "mention")
    )
    normalised_value = (
        F.when(kind.isin("email", "given_name", "surname"), F.lower(mention))
        .when(kind == "ipv6", F.translate(F.lower(mention), "0:", ""))
        .when(
            _has_digit_groups(kind),
            F.regexp_replace(mention, rf"{_COUNTRY_CODE}|\W", ""),
        )
        .otherwise(mention)
    )
    classified = mentions.distinct().withColumn(
        "kind", classify_mention(mention, known_names)
    )
    entity = F.struct("kind", normalised_value.alias("value"))
    return classified.select("key", "number", "mention", entity.alias("entity"))


def _has_digit_groups(kind: Column) -> Column:
    return kind.isin("iban", "card", "ssn", "phone")


def _match_mention_format(mention: Column) -> Column:
    """Format the surrogate to match the separators or case of the original mention."""
    kind = F.col("entity.kind")
    surrogate = F.col("surrogate")
    is_all_caps = mention.rlike(r"\p{Lu}") & ~mention.rlike(r"\p{Ll}")
    cased_surrogate = F.when(is_all_caps, F.upper(surrogate)).otherwise(surrogate)

    def insert_separators(separators: Column) -> Column:
        segments = F.zip_with(
            separators,
            F.split(cased_surrogate, ""),
            lambda sep, c: F.concat_ws("", sep, c),
        )
        return F.array_join(segments, "")

    def match_case(character: Column, position: Column) -> Column:
        is_upper = F.substring(mention, position + 1, 1).rlike(r"\p{Lu}")
        return F.when(is_upper, F.upper(character)).otherwise(character)

    groups = insert_separators(
        F.split(F.regexp_replace(mention, _COUNTRY_CODE, ""), r"\w")
    )
    return (
        F.when(
            _has_digit_groups(kind),
            F.concat(F.regexp_extract(mention, _COUNTRY_CODE, 0), groups),
        )
        .when(kind == "ipv6", insert_separators(F.split(mention, "[^0:]")))
        .when(
            kind.isin("email", "surname"),
            F.array_join(transform_characters(surrogate, match_case), ""),
        )
        .otherwise(cased_surrogate)
    )


def _build_given_name_map(
    secret: str, given_names: Mapping[tuple[str, str], Sequence[str]]
) -> Column:
    """Map each lowercased given name to the next name in its HMAC-sorted list, wrapping around."""
    successors: dict[str, str] = {}
    for names in given_names.values():
        ring = sorted(
            set(names), key=lambda n: hmac.digest(secret.encode(), n.encode(), "sha256")
        )
        keys = [name.lower() for name in ring]
        if len(ring) < 2 or len(set(keys) - successors.keys()) < len(ring):
            raise ValueError(
                "Each list needs at least two given names that no other list has."
            )
        successors.update(zip(keys, ring[1:] + ring[:1]))
    return F.map_from_arrays(F.lit(list(successors)), F.lit(list(successors.values())))


def _generate_candidate_surrogate(
    kind: Column, value: Column, secret: str, attempt: int
) -> Column:
    def hash_to_index(position: Column, n_choices: Column) -> Column:
        message = F.concat_ws(
            "\n", F.lit(secret), kind, value, F.lit(attempt), position
        )
        return (
            F.conv(F.left(F.sha2(message, 256), F.lit(12)), 16, 10).cast("bigint")
            % n_choices
        )

    def randomise(part: Column, alphabets: Mapping[str, str] = _ALPHABETS) -> Column:
        def substitute(character: Column, position: Column) -> Column:
            choices = [
                F.when(character.rlike(pattern), chars)
                for pattern, chars in alphabets.items()
            ]
            alphabet = F.coalesce(*choices, character)
            return F.substring(
                alphabet,
                (hash_to_index(position, F.length(alphabet)) + 1).cast("int"),
                1,
            )

        padded = F.rpad(part, F.length(part) + attempt // _ATTEMPTS_PER_LENGTH, part)
        return F.array_join(transform_characters(F.lower(padded), substitute), "")

    def randomise_stem(suffix_pattern: str) -> Column:
        stem = F.regexp_replace(value, suffix_pattern, "")
        return F.concat(randomise(stem), F.regexp_extract(value, suffix_pattern, 0))

    card = F.concat(F.left(value, F.lit(2)), randomise(F.substr(value, F.lit(4))))
    card_check_digit = F.pmod(-luhn_sum(F.concat(card, F.lit("0"))), 10)
    country = F.left(value, F.lit(2))
    account = F.upper(randomise(F.substr(value, F.lit(5))))
    iban_check_digits = 98 - iban_remainder(F.concat(country, F.lit("00"), account))
    ipv6_digits = F.concat(
        F.left(value, F.lit(1)), randomise(F.substr(value, F.lit(2)), _NONZERO_HEX)
    )
    octets = (
        hash_to_index(F.lit(i), F.lit(max_octet)) + 1
        for i, max_octet in enumerate((223, 254, 254, 254))
    )
    return (
        F.when(kind == "email", randomise_stem(r"\.[^.]+$"))
        .when(kind == "surname", randomise_stem(_GENDERED_ENDING))
        .when(kind == "ip", F.concat_ws(".", *octets))
        .when(kind == "ipv6", ipv6_digits)
        .when(kind == "card", F.concat(card, card_check_digit))
        .when(
            kind == "iban",
            F.format_string("%s%02d%s", country, iban_check_digits, account),
        )
        .otherwise(randomise(value))
    )
