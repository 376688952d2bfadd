"""Finding and blanking known phrases in free text, whatever their case.

An occurrence has no letter or digit directly before or after it, so the words of a phrase are whole words of the text
around it. That gives phrases and texts keys to join on, and only texts that share a key are searched.
"""

from __future__ import annotations

from functools import lru_cache

import regex

WORD = regex.compile(r"[\p{L}\p{Nd}]+")


@lru_cache(10_000)
def fold_character(c: str) -> str:
    return next((folded for folded in (c.casefold(), c.lower()) if len(folded) == 1), c)


def fold(text: str) -> str:
    """The text without case, character by character, so that places in it stay the same."""
    return text.lower() if text.isascii() else "".join(map(fold_character, text))


def phrase_key(phrase: str) -> tuple[str, int, int]:
    """The key of a folded phrase, its number of words and, if it has none, its length."""
    words = WORD.findall(phrase)
    return (" ".join(words), len(words), 0) if words else (phrase, 0, len(phrase))


def text_keys(text: str, sizes: list[int], lengths: list[int]) -> set[str]:
    """Keys of all phrases that a folded text can hold: of `sizes` words, or of `lengths` characters without any word."""
    words = WORD.findall(text)
    keys = {" ".join(words[at : at + n]) for n in sizes for at in range(len(words) - n + 1)}
    if lengths:
        keys.update(gap[at : at + n] for gap in WORD.split(text) for n in lengths for at in range(len(gap) - n + 1))
    return keys


def blank(text: str, phrases: list[str]) -> str:
    """The text with a star for every character of an occurrence of a folded phrase; occurrences may overlap."""
    folded, shown = fold(text), list(text)
    for phrase in phrases:
        at = folded.find(phrase)
        while at >= 0:
            end = at + len(phrase)
            if not any(WORD.match(c) for c in (folded[max(at - 1, 0) : at], folded[end : end + 1])):
                shown[at:end] = "*" * len(phrase)
            at = folded.find(phrase, at + 1)
    return "".join(shown)
