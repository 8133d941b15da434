"""Message types: what remains of a log line once its variable parts are masked."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logmotifs.functions.text import OUTER_WHITESPACE, strip_whitespace

MASK = "<*>"
# A word that holds a digit, looked for only from where a word begins.
VARIABLE_WORD = "(?<![^ ])[^0-9 ]*+[0-9][^ ]*+"
# A run of printable ASCII that holds a digit: part of one word, whatever stands beside it.
VARIABLE_RUN = "(?<![!-~])[!-/:-~]*+[0-9][!-~]*+"


def _spaced(text: Column) -> Column:
    """The text with a plain space for every white space character, so that words are found by short character classes."""
    return F.when(text.rlike("[^ -~]"), F.translate(text, OUTER_WHITESPACE, " " * len(OUTER_WHITESPACE))).otherwise(text)


def outline(text: Column | str) -> Column:
    """The text with each run that holds a digit written as 0.

    Texts with the same outline have the same template, and there are far fewer outlines than texts. This is much cheaper
    than the template, which then has to be found only once for each outline.
    """
    return F.regexp_replace(text, VARIABLE_RUN, "0")


def with_template(lines: DataFrame, text: str) -> DataFrame:
    """Add ``template`` to the lines whose ``text`` is not blank, and strip that text of outer white space.

    Words with a digit are masked. A word is then left out if it and the word before it stood side by side earlier in the
    line, so stack traces of any depth look alike. Each word is kept together with the one before it, so that dropping
    repeated pairs drops these words, in one pass over lines of any length.
    """
    others = [name for name in lines.columns if name != text]
    stripped = lines.select(*others, strip_whitespace(F.col(text)).alias(text)).where(F.col(text) != "")
    words = F.split(F.regexp_replace(_spaced(F.col(text)), VARIABLE_WORD, MASK), " +")
    split = stripped.select("*", words.alias("_words"))
    before = F.concat(F.array(F.lit("")), F.slice("_words", F.lit(1), F.size("_words") - 1))
    pairs = F.array_distinct(F.zip_with(before, "_words", lambda first, second: F.concat(first, F.lit(" "), second)))
    template = F.array_join(F.transform(pairs, lambda pair: F.substring_index(pair, " ", -1)), " ")
    return split.select(*others, text, template.alias("template"))
