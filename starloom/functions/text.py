"""Review text as column expressions: tokens, stop words and keyword flags.

Everything here is a built-in Spark expression, so it runs inside
whole-stage code generation on the executors; no Python worker is involved.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six ASCII white-space characters a token boundary consists of:
# space, tab, line feed, vertical tab, form feed and carriage return.
# (No-break space and other Unicode spaces do not cut.)  Java regex syntax.
WHITESPACE_CLASS = "[ \\t\\n\\x0B\\f\\r]"
BLANKS = " \t\n\x0b\f\r"

# The keyword that marks a review as positive.
POSITIVE_WORD = "good"


@functools.lru_cache(maxsize=None)
def english_stop_words() -> tuple[str, ...]:
    """Spark ML's default English stop-word list (181 words)."""
    from pyspark.ml.feature import StopWordsRemover

    return tuple(StopWordsRemover.loadDefaultStopWords("english"))


def tokenize(text: Column) -> Column:
    """Lower-case ``text`` and cut it at every single white-space character.

    Leading and inner empty tokens are kept, trailing empty tokens are
    dropped, text made only of white space gives an empty list, ``''``
    gives ``['']`` and NULL gives NULL.  Punctuation stays attached to its
    word.  Lower-casing follows locale-independent Unicode rules.
    """
    only_blank = text.rlike(f"^{WHITESPACE_CLASS}+\\z")
    # Trimming by a set of characters takes one pass; a pattern would try every run of blanks.
    trimmed = F.rtrim(F.lower(text), F.lit(BLANKS))
    return (
        F.when(text.isNull(), F.lit(None).cast("array<string>"))
        .when(only_blank, F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, WHITESPACE_CLASS, -1))
    )


def remove_stop_words(tokens: Column, words: tuple[str, ...] | None = None) -> Column:
    """Drop every token that, ignoring case, is a stop word.

    Order and repeats of the remaining tokens are kept (unlike
    ``array_except``, which would also de-duplicate).  The membership test
    is an ``IN`` list, which the optimizer turns into a hash-set lookup.
    """
    stop = list(words if words is not None else english_stop_words())
    return F.filter(tokens, lambda w: ~F.lower(w).isin(stop))


def holds_word(text: Column, word: str = POSITIVE_WORD) -> Column:
    """True when a token of ``tokenize(text)`` equals ``word`` exactly.

    Evaluated as one regular-expression scan of the text rather than by
    materialising the token array: a token equal to ``word`` is the
    word bounded by white space or by the ends of the text.  NULL text
    gives NULL; callers decide how to treat it.  ``word`` must be lower case.
    """
    if word.isascii() and word.isalpha() and "k" not in word:
        # Lower-casing never adds or removes ASCII white space, and apart
        # from the Kelvin sign (which becomes "k") no character outside
        # ASCII lower-cases to a lone ASCII letter, so for such words an
        # ASCII case-insensitive match on the original text is the same
        # test without copying the text.
        pattern = f"(?i)(?:^|{WHITESPACE_CLASS}){word}(?:{WHITESPACE_CLASS}|\\z)"
        return text.rlike(pattern)
    pattern = f"(?:^|{WHITESPACE_CLASS}){_regex_quote(word)}(?:{WHITESPACE_CLASS}|\\z)"
    return F.lower(text).rlike(pattern)


def positive_flag(text: Column, word: str = POSITIVE_WORD) -> Column:
    """1 when the text holds ``word`` as a token, else 0 (NULL text gives 0)."""
    return F.coalesce(holds_word(text, word), F.lit(False)).cast("int")


def _regex_quote(word: str) -> str:
    return "\\Q" + word.replace("\\E", "\\E\\\\E\\Q") + "\\E"
