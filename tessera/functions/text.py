"""Text expressions for question posts.

All of them are built-in Spark regular-expression functions, evaluated in the
JVM inside whole-stage code generation; none is a Python UDF.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters of a language token: ASCII letters, digits, underscore and plus.
TERM_CHARS = "A-Za-z0-9_+"
# Characters of a word: ASCII letters, digits, underscore and apostrophe.
WORD_CHARS = "A-Za-z0-9_'"
WORD_PATTERN = f"[{WORD_CHARS}]+"
# A code span: '<code>' up to the next '</code>', across lines; group 1 is the content.
CODE_SPAN = "(?s)<code>(.*?)</code>"
# A markup tag: '<', characters other than '<' and '>', then '>'.
TAG = "<[^<>]*>"
# Legacy removal pattern: a space-preceded code span, else '<' to the next '>'.
COMPAT_REMOVAL = "(?s) <code>.*?</code>|<.*?>"
# Early removal pattern: only space-preceded code spans.
DRAFT_REMOVAL = "(?s) <code>.*?</code>"

DEFAULT_LANGUAGES = ("python", "java", "scala", "c", "c++")


def question_text(title: str | Column = "title", body: str | Column = "body") -> Column:
    """lower(title || ' ' || body)."""
    return F.lower(F.concat(_col(title), F.lit(" "), _col(body)))


def mention_text() -> Column:
    """lower(title || ' ' || body || ' ' || tags): the text searched for language mentions."""
    return F.lower(F.concat_ws(" ", F.col("title"), F.col("body"), F.col("tags")))


def clean_languages(languages: Iterable[str]) -> list[str]:
    """Distinct languages in their given order; ones that can never equal a token are dropped."""
    seen: list[str] = []
    for lang in languages:
        if lang not in seen and _is_term(lang):
            seen.append(lang)
    return seen


def _is_term(lang: str) -> bool:
    import re

    return re.fullmatch(f"[{TERM_CHARS}]+", lang, flags=re.ASCII) is not None


def mentioned_languages(text: Column, languages: Iterable[str]) -> Column:
    """Array of the distinct languages that occur in ``text`` as a whole token.

    A token is a maximal run of term characters, so a language matches where
    it is neither preceded nor followed by one. One pass of a single pattern
    with every language as an alternative finds them all, without building the
    token array of a 30,000-character body.
    """
    langs = sorted(clean_languages(languages), key=len, reverse=True)
    if not langs:
        return F.array().cast("array<string>")
    alternatives = "|".join(f"\\Q{lang}\\E" for lang in langs)
    pattern = f"(?<![{TERM_CHARS}])({alternatives})(?![{TERM_CHARS}])"
    return F.array_distinct(F.regexp_extract_all(text, F.lit(pattern), 1))


def tag_set(tags: Column) -> Column:
    """The distinct tags of a pipe-separated list, trimmed, without empty ones; null for a null list."""
    parts = F.transform(F.split(tags, r"\|"), lambda t: F.regexp_replace(t, r"^\s+|\s+$", ""))
    return F.array_distinct(F.filter(parts, lambda t: t != ""))


def code_spans(text: Column) -> Column:
    """Array of the contents of every code span, in order."""
    return F.regexp_extract_all(text, F.lit(CODE_SPAN), 1)


def code_text(text: Column) -> Column:
    """Contents of all code spans joined with single spaces; '' when there is none."""
    return F.array_join(code_spans(text), " ")


def prose_text(text: Column, mode: str = "clean") -> Column:
    """Text outside code spans.

    ``clean`` replaces each code span and then each tag by one space, so
    neighbours never join. ``compat`` deletes space-preceded code spans and
    anything from '<' to the next '>' in one left-to-right pass. ``draft``
    deletes only space-preceded code spans.
    """
    if mode == "clean":
        return F.regexp_replace(F.regexp_replace(text, CODE_SPAN, " "), TAG, " ")
    if mode == "compat":
        return F.regexp_replace(text, COMPAT_REMOVAL, "")
    if mode == "draft":
        return F.regexp_replace(text, DRAFT_REMOVAL, "")
    raise ValueError(f"unknown prose mode {mode!r}; use clean, compat or draft")


def words(text: Column) -> Column:
    """Array of the maximal runs of word characters; never an empty word."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def normalized_word(raw: str | Column = "word") -> Column:
    """A stop-word entry trimmed of white space (carriage returns included) and lower-cased."""
    return F.lower(F.regexp_replace(_col(raw), r"^\s+|\s+$", ""))


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c
