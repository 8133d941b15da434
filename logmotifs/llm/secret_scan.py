"""Secret scan: spans of credentials in texts, by fixed patterns and by sliding-window entropy.

The patterns know three shapes: assignments to a telling name, cloud access keys and long hexadecimal strings. For
secrets of no known shape, every long unbroken string is read with a sliding window. The window's Shannon entropy
is kept up to date from the counts of the character that enters and the one that leaves, and a string is a secret
if some window exceeds the threshold of its character class. Parts joined by dashes, underscores or equals signs are
also read on their own, as keys often have a prefix. Well-known harmless strings are allowed.

Everything is a built-in column function over one row, so a scan needs no shuffle.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logmotifs.llm.columns import let, listed_spans, match_spans, without_spans

ASSIGNMENT = (
    r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
MIN_ASSIGNED = 6
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEX_STRING = r"[0-9a-f]{24,}"
KINDS = ("assign", "access", "hex", "entropy")

WINDOW = 24
CANDIDATE = rf"[A-Za-z0-9+/_=-]{{{WINDOW},}}"


class CharacterClass(NamedTuple):
    pattern: str
    min_entropy: float


#: Tried in order; a string of no class, such as a long word, is no candidate. Bits per character over WINDOW characters.
CLASSES = (
    CharacterClass(r"^(?=.*[0-9])(?=.*[A-Fa-f])[0-9A-Fa-f]+$", 3.0),
    CharacterClass(r"^(?=.*[0-9])(?=.*[A-Z])[0-9A-Z]+$", 3.8),
    CharacterClass(r"^(?=.*[0-9])(?=.*[a-z])[0-9a-z]+$", 3.8),
    CharacterClass(r"^(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])[0-9A-Za-z+/_=-]+$", 4.0),
    CharacterClass(r"^(?=.*[a-z])(?=.*[A-Z])[A-Za-z]+$", 4.0),
)
#: Names in mixed case hardly ever have two capitals in a row twice; random letters have.
CAPITALS, MIN_CAPITALS = "[A-Z]{2}", 2
#: A date says nothing about what is joined to it.
DATE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
JOINTS = "[-_=]+"
#: UUIDs, file paths and names of words joined by dashes or underscores.
ALLOWED = (
    r"^[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$"
    r"|^/?([A-Za-z]+[0-9]{0,4}[/_-]+)+[A-Za-z]*[0-9]{0,4}$"
)
PLACEHOLDER = "(?i:example|placeholder|xxxx)"
MASK = "[SECRET]"


def _spans(text: Column, pattern: str, kind: str, accept: Column | None = None) -> Column:
    """Where a pattern matches: structs of start, kind's rank and end in code points, leftmost first.

    accept: for each match, whether it counts; all do by default.
    """
    found = F.transform(
        match_spans(text, pattern), lambda x: F.struct(x["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), x["end"].alias("end"))
    )
    return found if accept is None else let(accept, lambda counts: F.filter(found, lambda _, k: F.get(counts, k)))


def _peak_entropy(string: Column) -> Column:
    """The largest Shannon entropy, in bits per character, of any WINDOW characters in a row."""

    def peak(chars: Column) -> Column:
        def weight(count: Column) -> Column:  # a character's share in the sum that entropy is computed from
            return F.when(count > 0, count * F.log2(count)).otherwise(0.0)

        def slide(state: Column, i: Column) -> Column:
            inner = F.slice(chars, F.greatest(i - WINDOW + 2, F.lit(1)), F.least(i, F.lit(WINDOW - 1)))
            others = lambda char: F.size(F.filter(inner, lambda x: x == char)).cast("double")
            gone, new = others(F.get(chars, i - WINDOW)), others(F.get(chars, i))
            leaves = F.when(i >= WINDOW, weight(gone + 1) - weight(gone)).otherwise(0.0)
            total = state["total"] - leaves + weight(new + 1) - weight(new)
            return let(total, lambda t: F.struct(
                t.alias("total"), F.when(i >= WINDOW - 1, F.least(state["least"], t)).otherwise(state["least"]).alias("least")
            ))

        start = F.struct(F.lit(0.0).alias("total"), F.lit(float("inf")).alias("least"))
        steps = F.sequence(F.lit(0), F.size(chars) - 1)
        return F.aggregate(steps, start, slide, lambda state: F.log2(F.lit(float(WINDOW))) - state["least"] / WINDOW)

    return let(F.split(string, ""), peak)


def _random_part(string: Column) -> Column:
    threshold = F.lit(None).cast("double")
    for known in reversed(CLASSES):
        threshold = F.when(string.rlike(known.pattern), known.min_entropy).otherwise(threshold)
    named = ~string.rlike("[0-9]") & (F.regexp_count(string, F.lit(CAPITALS)) < MIN_CAPITALS)
    hot = let(threshold, lambda least: F.when(least.isNull() | named, False).otherwise(_peak_entropy(string) >= least))
    return F.when((F.length(string) < WINDOW) | string.rlike(ALLOWED), False).otherwise(hot)


def _random_looking(string: Column) -> Column:
    """Whether a string without its dates, or any part between its joints, looks random."""
    undated = F.regexp_replace(string, DATE, "")
    parts = let(undated, lambda whole: F.array_distinct(F.array_append(F.split(whole, JOINTS), whole)))
    return F.when(string.rlike(PLACEHOLDER), False).otherwise(F.exists(parts, _random_part))


def base_spans(text: Column) -> Column:
    """The spans of the three patterns, by start and kind."""
    values = F.regexp_extract_all(text, F.lit(ASSIGNMENT), F.lit(2))
    long_enough = F.transform(values, lambda value: F.length(value) >= MIN_ASSIGNED)
    return F.sort_array(F.concat(
        _spans(text, ASSIGNMENT, "assign", long_enough), _spans(text, ACCESS_KEY, "access"), _spans(text, HEX_STRING, "hex")
    ))


def entropy_spans(text: Column, known: Column) -> Column:
    """The spans of random-looking strings that touch none of the `known` spans."""
    strings = F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0))
    found = _spans(text, CANDIDATE, "entropy", F.transform(strings, _random_looking))
    return F.filter(found, lambda x: ~F.exists(known, lambda y: (y["start"] < x["end"]) & (x["start"] < y["end"])))


def _with_spans(text: Column, use) -> Column:
    """`use(base spans, all spans)` of a text; a null text has none."""
    whole = F.coalesce(text, F.lit(""))
    return let(base_spans(whole), lambda base: let(
        F.sort_array(F.concat(base, entropy_spans(whole, base))), lambda every: use(base, every)
    ))


def scan(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, matches of each pattern, a digest of their spans, and all spans as text.

    A null or empty text has no span; repeated rows are scanned alike.
    """

    def summary(base: Column, every: Column) -> Column:
        count = lambda kind: F.size(F.filter(base, lambda x: x["kind"] == KINDS.index(kind))).cast("long")
        return F.struct(
            *(count(kind).alias(f"n_{kind}") for kind in KINDS[:3]),
            F.sha2(listed_spans(base, KINDS).cast("binary"), 256).alias("base_sha256"),
            listed_spans(every, KINDS).alias("spans"),
        )

    return documents.select("doc_id", _with_spans(F.col("text"), summary).alias("found")).select("doc_id", "found.*")


def mask(documents: DataFrame) -> DataFrame:
    """The documents with every span of a secret replaced by MASK; texts without one stay as they are."""

    text = documents["text"]
    hidden = _with_spans(text, lambda _, every: F.when(F.size(every) == 0, text).otherwise(without_spans(text, every, MASK)))
    return documents.withColumn("text", hidden)
