"""Single-pass matching of weighted terms and phrases in text normalized to undo homoglyph and leetspeak obfuscation."""

import re
import unicodedata
from collections.abc import Iterable, Mapping

import ahocorasick

from wickline.llm.texts import letter_code_points

# Lowercase Cyrillic, Greek and phonetic letters, keyed by the Latin letter that they or their uppercase forms resemble.
HOMOGLYPHS = {
    "a": "аαɑ",
    "b": "вβ",
    "c": "сϲ",
    "d": "ԁ",
    "e": "еε",
    "g": "ɡ",
    "h": "нһ",
    "i": "іιıӏ",
    "j": "ј",
    "k": "кκ",
    "m": "мμ",
    "n": "η",
    "o": "оο",
    "p": "рρ",
    "q": "ԛ",
    "s": "ѕ",
    "t": "тτ",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "хχ",
    "y": "у",
    "z": "ζ",
}
# Leetspeak digits and symbols, keyed by the letter they replace.
LEET_SUBSTITUTIONS = {
    "a": "4@",
    "b": "8",
    "e": "3",
    "i": "1!",
    "o": "0",
    "s": "5$",
    "t": "7",
}
# Invisible characters: the soft hyphen, zero-width spaces and joiners, and the byte order mark.
INVISIBLE_CHARS = "\u00ad\u200b\u200c\u200d\u2060\ufeff"

_HOMOGLYPH_TRANSLATION = {
    ord(glyph): letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs
}
_HOMOGLYPH_TRANSLATION |= dict.fromkeys(map(ord, INVISIBLE_CHARS))
_LEET_TRANSLATION = {
    ord(symbol): letter.upper()
    for letter, symbols in LEET_SUBSTITUTIONS.items()
    for symbol in symbols
}
_HOMOGLYPH_PATTERN = re.compile(f"[{''.join(map(chr, _HOMOGLYPH_TRANSLATION))}]+")
_LEET_PATTERN = re.compile(f"[{''.join(LEET_SUBSTITUTIONS.values())}]+")
_DECODED_LEET_PATTERN = re.compile("[A-Z]+")
_SENTENCE_END_PATTERN = re.compile(r"[.!?][\"')]*\s")


def normalize_text(text: str) -> str:
    """Normalize text to lowercase words, with one space before, between and after them.

    Homoglyphs map to Latin letters, and leetspeak characters adjacent to a letter map to uppercase letters. Every
    "l" becomes "i", since "1" can mean either. Accents are preserved because they distinguish words. An extra space
    marks the end of a sentence.
    """
    text = unicodedata.normalize("NFKC", text).lower()
    text = _HOMOGLYPH_PATTERN.sub(
        lambda run: run[0].translate(_HOMOGLYPH_TRANSLATION), text
    )
    text = _LEET_PATTERN.sub(
        _decode_leet, _SENTENCE_END_PATTERN.sub(" X ", text)
    ).replace("l", "i")
    return letter_code_points(text).tobytes().decode("utf-32-le").replace("X", "")


class Lexicon:
    """An Aho-Corasick matcher for whole words and phrases. Matches never cross a sentence boundary.

    Terms that occur inside an exception phrase are ignored.
    """

    def __init__(self, weights: Mapping[str, float], exceptions: Iterable[str] = ()):
        self._automaton = ahocorasick.Automaton()
        for phrase, weight in (*weights.items(), *dict.fromkeys(exceptions).items()):
            if (normalized := normalize_text(phrase).lower()).strip():
                self._automaton.add_word(normalized, (len(normalized), weight))
        self._automaton.make_automaton()

    def weigh(self, normalized_text: str) -> float:
        """Return the total weight of all term occurrences in the output of ``normalize_text``.

        A leetspeak character is treated as its letter or, if that matches no term, as a word boundary.
        """
        if not len(self._automaton):
            return 0.0
        matches = self._matches(normalized_text.lower())
        if (
            without_leet := _DECODED_LEET_PATTERN.sub(
                lambda run: " " * len(run[0]), normalized_text
            )
        ) != normalized_text:
            matched_positions = {
                position
                for start, _, end, _ in matches
                for position in range(start + 2, end)
            }
            matches += [
                match
                for match in self._matches(without_leet)
                if not (match[1] and match[0] + 2 in matched_positions)
            ]
        total, exception_end = 0.0, -1
        for _, is_term, end, weight in sorted(matches):
            if not is_term:
                exception_end = max(exception_end, end)
            elif end > exception_end:
                total += weight
        return total

    def _matches(self, text: str) -> list[tuple[int, bool, int, float | None]]:
        """Return (index before the match, whether it is a term, index of its trailing space, weight) for each match."""
        return [
            (end - length, weight is not None, end, weight)
            for end, (length, weight) in self._automaton.iter(text)
        ]


def _decode_leet(run: re.Match) -> str:
    """Decode a run of leetspeak characters, treating symbols after a word, and @ or ! before one, as punctuation."""
    follows_letter = run.string[run.start() - 1 : run.start()].isalpha()
    precedes_letter = run.string[run.end() : run.end() + 1].isalpha()
    if not (follows_letter or precedes_letter):
        return " "
    leet_chars = run[0] if follows_letter else run[0].lstrip("@!")
    return (leet_chars if precedes_letter else leet_chars.rstrip("@!$")).translate(
        _LEET_TRANSLATION
    )
