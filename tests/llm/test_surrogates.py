"""Surrogates preserve type, format, coreference and uniqueness. All personal data is synthetic."""

import itertools
import re
from ipaddress import ip_address

import pytest

from tests.llm.support import EDGE_CASE_TEXTS, documents, collect_ordered, generate_text
from tests.support import table
from visitplan.llm.entities import GIVEN_NAMES
from visitplan.llm.surrogates import assign_surrogates, pseudonymise_personal_data

FORMATS = {
    "Ann.Lee42@mail.example.com": r"[AEIOU][a-z]{2}\.[A-Z][aeiou]{2}\d\d@[a-z]{4}\.[a-z]{7}\.com",
    "+1 (017) 555-7713": r"\+1 \(\d{3}\) \d{3}-\d{4}",
    "017.555.7713": r"\d{3}\.\d{3}\.\d{4}",
    "+49 30 1234567": r"\+49 \d\d \d{7}",
    "192.0.2.17": r"\d{1,3}(\.\d{1,3}){3}",
    "4111111111111111": r"4\d{15}",
    "4111 1111 1111 1111": r"4\d{3}( \d{4}){3}",
    "000-12-3456": r"\d{3}-\d\d-\d{4}",
    "GB82 WEST 1234 5698 7654 32": r"GB\d\d [A-Z]{4}( \d{4}){3} \d\d",
    "2001:db8::8a2e:7": r"200[1-9a-f]:[1-9a-f]{3}::[1-9a-f]{4}:[1-9a-f]",
    "2001:0DB8:0:0:0:0:8A2E:0007": r"200[1-9A-F]:0[1-9A-F]{3}(:0){4}:[1-9A-F]{4}:000[1-9A-F]",
    "2001:db8:8a2e::7": r"200[1-9a-f]:[1-9a-f]{3}:[1-9a-f]{4}::[1-9a-f]",
    "ann.lee42@mail.example.com": r"[a-z]{3}\.[a-z]{3}\d\d@[a-z.]+\.com",
}
PERSON_NAME_TEXTS = [
    "Mary Holt met Dr. Quill. Later Holt told Quill that Mary left.",
    "James Holt",
    "Анна Петрова и Νίκος Παππάς",
    "MARY HOLT: Dr. Who of the WHO met Mary Holt. Νίκος Παππάς, ΝΊΚΟΣ ΠΑΠΠΆΣ",
]
TEXTS_WITHOUT_PII = [
    *EDGE_CASE_TEXTS,
    "Licensed under the Apache License, Version 2.0. Build 1.2.3.4.5 of 2024-03-04, 999.1.1.1",
    "Order 4111111111111112 and code GB00WEST12345698765432 were sent to Holt.",
    "No card network issues 9999999999999995, although its check digit is right.",
    "Call std::add or feed::face at 2024:10:30, or slice [2000::].",
]


@pytest.fixture(scope="module")
def rewritten(spark):
    texts = [
        *(f"«{value}»." for value in FORMATS),
        *PERSON_NAME_TEXTS,
        *TEXTS_WITHOUT_PII,
    ]
    return dict(
        zip(
            texts,
            collect_ordered(
                pseudonymise_personal_data(documents(spark, texts), "k"), "text"
            ),
        )
    )


def get_surrogate(rewritten, value):
    return re.fullmatch(r"«(.*)»\.", rewritten[f"«{value}»."])[1]


def get_surrogate_digits(rewritten, value):
    return re.sub(r"\D", "", get_surrogate(rewritten, value))


@pytest.mark.parametrize("value", FORMATS)
def test_surrogate_differs_from_original_and_preserves_format(rewritten, value):
    assert get_surrogate(rewritten, value) != value
    assert re.fullmatch(FORMATS[value], get_surrogate(rewritten, value))


def test_card_and_iban_surrogates_have_valid_checksums(rewritten):
    digits = map(int, reversed(get_surrogate_digits(rewritten, "4111111111111111")))
    assert sum(sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(digits)) % 10 == 0
    iban = get_surrogate(rewritten, "GB82 WEST 1234 5698 7654 32").replace(" ", "")
    assert int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1


def test_entity_gets_same_surrogate_across_formats(rewritten):
    values = list(FORMATS)
    assert get_surrogate(rewritten, values[0]).lower() == get_surrogate(
        rewritten, values[-1]
    )
    assert get_surrogate_digits(rewritten, values[1]) == "1" + get_surrogate_digits(
        rewritten, values[2]
    )
    assert get_surrogate_digits(rewritten, values[5]) == get_surrogate_digits(
        rewritten, values[6]
    )


def test_name_surrogates_preserve_gender_script_and_coreference(rewritten):
    pattern = r"(\w+) (\w{4}) met Dr\. (\w{5})\. Later \2 told \3 that \1 left\."
    mary, holt, quill = re.fullmatch(pattern, rewritten[PERSON_NAME_TEXTS[0]]).groups()
    james, same_holt = rewritten[PERSON_NAME_TEXTS[1]].split()
    anna, petrova, _, nikos, pappas = rewritten[PERSON_NAME_TEXTS[2]].split()
    groups = [
        ("Latin", "female"),
        ("Latin", "male"),
        ("Cyrillic", "female"),
        ("Greek", "male"),
    ]
    assert all(
        surrogate in GIVEN_NAMES[group]
        for surrogate, group in zip([mary, james, anna, nikos], groups)
    )
    assert re.fullmatch("[А-Я][а-я]{3}ова", petrova) and re.fullmatch(
        "[Α-Ω][α-ω]{3}άς", pappas
    )
    assert same_holt == holt
    originals = set(re.findall(r"\w+", " ".join(PERSON_NAME_TEXTS)))
    assert originals.isdisjoint(
        [mary, holt, quill, james, anna, petrova, nikos, pappas]
    )


def test_ipv6_surrogates_match_only_for_equivalent_addresses(rewritten):
    addresses = [value for value in FORMATS if value.startswith("2001:")]
    compressed, expanded, other = (
        ip_address(get_surrogate(rewritten, value)) for value in addresses
    )
    assert compressed == expanded != other


def test_uppercase_names_share_surrogates_and_acronyms_are_unchanged(rewritten):
    pattern = r"(.+): Dr\. \w{3} of the WHO met (.+)\. (.+), (.+)"
    latin_upper, latin, greek, greek_upper = re.fullmatch(
        pattern, rewritten[PERSON_NAME_TEXTS[3]]
    ).groups()
    assert latin_upper == latin.upper() and rewritten[PERSON_NAME_TEXTS[0]].startswith(
        latin
    )
    assert greek_upper == greek.upper() and rewritten[PERSON_NAME_TEXTS[2]].endswith(
        greek
    )


def test_texts_without_pii_are_unchanged(rewritten):
    assert [rewritten[text] for text in TEXTS_WITHOUT_PII] == TEXTS_WITHOUT_PII


def test_new_secret_changes_surrogate_consistently_in_long_and_duplicate_texts(
    spark, rewritten, either_plan
):
    prefix = generate_text(100_000, 1)
    docs_df = documents(
        spark, [f"{prefix} 192.0.2.17", *["192.0.2.17, 192.0.2.17"] * 4]
    )
    result_df = pseudonymise_personal_data(docs_df.union(docs_df), "other")
    texts = collect_ordered(result_df, "text")
    surrogate = texts[0].removeprefix(f"{prefix} ")
    assert surrogate not in ("192.0.2.17", get_surrogate(rewritten, "192.0.2.17"))
    assert texts == [f"{prefix} {surrogate}"] * 2 + [f"{surrogate}, {surrogate}"] * 8
    assert (
        collect_ordered(result_df, "entity_kinds") == [["ip"]] * 2 + [["ip", "ip"]] * 8
    )


def test_resolves_collisions_in_small_surrogate_space(spark):
    names = ["".join(name) for name in itertools.product("bcdf", "aeiou", "bcdfghjklm")]
    entities_df = table(
        spark, "kind string, value string", [("surname", name) for name in names]
    )
    rows = assign_surrogates(
        entities_df.selectExpr("struct(*) AS entity"), "k"
    ).collect()
    surrogates = {row.surrogate for row in rows}
    assert len(rows) == len(surrogates) == len(names) and surrogates.isdisjoint(names)
    assert all(
        re.fullmatch("[^aeiou][aeiou][^aeiou]", surrogate) for surrogate in surrogates
    )
