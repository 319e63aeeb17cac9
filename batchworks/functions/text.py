"""Word splitting and normalisation as built-in Column expressions.

Separator sets become one regular-expression character class. Every character is written
as ``\\x{HEX}`` so that the class means the same in Java regexes and in RE2.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, functions as F

# Characters that separate the words of titles and book lines:
# space, tab, newline and , ; . ? ! - : @ [ ] ( ) { } _ * / ' (apostrophe).
WORD_SEPARATORS = " \t\n,;.?!-:@[](){}_*/'"

# Punctuation that separates words for the anagram grouping: space, tab and
# , ; . ? ! - : @ [ ] ( ) { } _ * / ' (apostrophe). Unicode white space is added below.
ANAGRAM_PUNCTUATION = " \t,;.?!-:@[](){}_*/'"

# Every Unicode white-space character, U+001C to U+001F included (what str.split() splits on).
UNICODE_WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

ANAGRAM_SEPARATORS = ANAGRAM_PUNCTUATION + UNICODE_WHITE_SPACE

# Words left out of anagram groups, compared in lower case.
ANAGRAM_STOP_WORDS = ("the", "a", "an", "and", "of", "to", "in", "am", "is", "are", "at", "not")

# Code points U+0000 to U+0020: what Java's String.trim() removes from both ends.
TRIMMED_CHARACTERS = "".join(chr(c) for c in range(0x21))


def char_class(chars: Iterable[str], negate: bool = False) -> str:
    """A regex character class matching exactly the given characters."""
    body = "".join(f"\\x{{{ord(c):X}}}" for c in dict.fromkeys(chars))
    return f"[{'^' if negate else ''}{body}]"


def tokenize(text: Column, separators: str = WORD_SEPARATORS) -> Column:
    """Split at every separator character and drop the empty pieces (array<string>)."""
    return F.array_remove(F.split(text, char_class(separators), -1), "")


def normalize_token(piece: Column) -> Column:
    """Trim code points up to U+0020 from both ends, then lower-case."""
    return F.lower(F.btrim(piece, F.lit(TRIMMED_CHARACTERS)))


def anagram_signature(word: Column) -> Column:
    """The word's characters sorted by code point."""
    return F.array_join(F.sort_array(F.split(word, "")), "")


def field_at(fields: Column, index: int) -> Column:
    """Field ``index`` of a split line; a field past the end is ''."""
    return F.coalesce(F.get(fields, index), F.lit(""))
