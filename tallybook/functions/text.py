"""String normalization and matching expressions."""

from __future__ import annotations

from collections.abc import Iterable

from tallybook.functions.expressions import Sql, any_of, literal

AFTER_SPACE = "(?<= )"
AFTER_PUNCTUATION = r"(?<=[^\p{L}\p{N}])"


def title_case(text: Sql, after_punctuation: bool = False) -> Sql:
    """Lowercase the text and capitalize each word. Words start after a space, or optionally after any punctuation."""
    words = f"split(lower({text}), {literal(AFTER_PUNCTUATION if after_punctuation else AFTER_SPACE)})"
    title_cased = f"array_join(transform({words}, word -> upper(left(word, 1)) || substr(word, 2)), '')"
    if after_punctuation:
        return title_cased
    # initcap is faster, but use it only for ASCII: it gives a few other letters a titlecase form instead of uppercase.
    return f"if(length({text}) = octet_length({text}), initcap({text}), {title_cased})"


def lowercase_connectors(text: Sql, connectors: Iterable[str]) -> Sql:
    """Put joining words back into lower case where they stand between spaces, as in 'Hawks at Gulls'."""
    for word in connectors:
        text = f"replace({text}, {literal(f' {word.capitalize()} ')}, {literal(f' {word} ')})"
    return text


def trim_trailing(text: Sql, characters: str) -> Sql:
    return f"trim(TRAILING {literal(characters)} FROM {text})"


def contains_any(text: Sql, substrings: Iterable[str], ignore_case: bool = True) -> Sql:
    """Test whether the text contains any of the lowercase ``substrings``."""
    search_text = f"lower({text})" if ignore_case else text
    return any_of(
        f"contains({search_text}, {literal(substring)})" for substring in substrings
    )
