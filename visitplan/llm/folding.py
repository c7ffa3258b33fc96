"""Normalise obfuscated words to a canonical spelling."""

import re
import unicodedata

# Cyrillic and Greek homoglyphs, keyed by the Latin letter they resemble.
_HOMOGLYPHS = {
    "a": "аα",
    "b": "вβь",
    "c": "сϲ",
    "d": "ԁ",
    "e": "еε",
    "h": "нһ",
    "i": "іιıӏ",
    "j": "ј",
    "k": "кκ",
    "m": "мΜ",
    "n": "ηΝ",
    "o": "оοø",
    "p": "рρ",
    "s": "ѕ",
    "t": "тτ",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "хχ",
    "y": "у",
}
_HOMOGLYPH_TO_LATIN = {
    glyph: letter for letter, glyphs in _HOMOGLYPHS.items() for glyph in glyphs
}
# Leetspeak substitutions. Since 1 can mean either i or l, both letters are normalised to i.
_LEETSPEAK_TABLE = str.maketrans("01345789@$!", "oieastbgasi")
_LEETSPEAK_CHARACTER = re.compile("[0-9@$!]")
_NON_LEETSPEAK_SYMBOLS = re.compile(
    r"[@$!]++(?!\w)|(?<!\S)[@!]+|(?<!\S)\$+(?=\d+(?!\S))|[@$!]{3,}"
)


class TextNormaliser(dict):
    """Text normaliser that computes and caches each character's canonical form on first use."""

    def words(self, text: str) -> list[str]:
        """Return lowercase words without accents, invisible marks, homoglyphs or leetspeak.

        Numbers are preserved, and a symbol at the end of a word is treated as punctuation.
        """
        normalised = text.translate(self)
        if not _LEETSPEAK_CHARACTER.search(normalised):
            return normalised.split()
        words = _NON_LEETSPEAK_SYMBOLS.sub(" ", normalised).split()
        return [
            w if w.isalpha() or w.isdigit() else w.translate(_LEETSPEAK_TABLE)
            for w in words
        ]

    def __missing__(self, codepoint: int) -> str:
        decomposed = unicodedata.normalize(
            "NFKD", _HOMOGLYPH_TO_LATIN.get(chr(codepoint), chr(codepoint))
        ).casefold()
        self[codepoint] = "".join(map(_normalise_character, decomposed)).replace(
            "l", "i"
        )
        return self[codepoint]


def _normalise_character(character: str) -> str:
    if unicodedata.category(character) in ("Mn", "Me", "Cf"):
        return ""
    if unicodedata.category(character)[0] in "LMN" or character in "@$!":
        return _HOMOGLYPH_TO_LATIN.get(character, character)
    return " "
