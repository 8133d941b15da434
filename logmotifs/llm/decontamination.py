"""Benchmark decontamination: documents that hold benchmark items, also with other numbers, names and units.

Texts are read as templates, in which every number, capitalised word and unit of measure is a typed slot. Windows of
eight template tokens are hashed and joined with those of the benchmark. For documents that meet an item, the values in
the slots are compared next: a question with new values replaces each old value by the same new one throughout,
while a passage that only looks alike does not.

Windows of almost nothing but slots, as in arithmetic or lists of names, would match any other as templates. These, and
items shorter than a window, are looked for word by word, without regard to capitals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logmotifs.llm.columns import let, sent_if_small
from logmotifs.storage import cut_lineage

WINDOW = 8
#: Windows of an item that a document must hold in a row, or all if the item has fewer.
MIN_WINDOWS = 5
#: Templates with more slots than this say too little about an item, so its own words count there.
MAX_SLOTS = 4

TOKEN = r"[\p{L}\p{M}]+|[0-9]+(?:[.,:/][0-9]+)*"
UNITS = (
    "mm", "cm", "m", "km", "mg", "g", "kg", "ml", "l", "s", "min", "h", "inch", "inches", "foot", "feet", "yard", "yards", "mile", "miles",
    "meter", "meters", "metre", "metres", "kilometer", "kilometers", "gram", "grams", "kilogram", "kilograms", "ounce", "ounces", "pound",
    "pounds", "liter", "liters", "litre", "litres", "gallon", "gallons", "second", "seconds", "minute", "minutes", "hour", "hours", "day",
    "days", "week", "weeks", "month", "months", "year", "years", "cent", "cents", "dollar", "dollars", "euro", "euros", "percent",
)
SLOT = "<"  # tokens consist of letters or digits, so only slots start with it


def _template(token: Column) -> Column:
    """A token in small letters, or the slot that it fills."""

    def typed(small: Column) -> Column:
        name = (token != small) & (token != F.upper(token))
        return F.when(token < "A", "<number>").when(name, "<name>").when(small.isin(*UNITS), "<unit>").otherwise(small)

    return let(F.lower(token), typed)


def _windows(tokens: Column, use, length: int = WINDOW) -> Column:
    """use(i) for the start i of every window of `length` tokens."""
    return F.transform(F.slice(tokens, length, F.greatest(F.size(tokens), F.lit(1))), lambda _, i: use(i))


def _hash(tokens: Column, i: Column, length: int = WINDOW) -> Column:
    return F.xxhash64(F.slice(tokens, i + 1, length))


def _hashes(tokens: Column, lengths: list[int]) -> Column:
    """The hashes of a text's windows as templates, and as words for each of the given lengths."""
    hashes = let(F.transform(tokens, _template), lambda t: _windows(t, lambda i: _hash(t, i)))
    if not lengths:
        return hashes
    worded = lambda small: F.concat(*(_windows(small, lambda i, n=n: _hash(small, i, n), n) for n in lengths))
    return F.concat(hashes, let(F.transform(tokens, F.lower), worded))


def _templates(tokens: Column) -> Column:
    """For each window as a template its place, hash and the values in its slots."""

    def one(template: Column, i: Column) -> Column:
        values = F.zip_with(
            F.slice(template, i + 1, WINDOW), F.slice(tokens, i + 1, WINDOW), lambda t, value: F.when(t.startswith(SLOT), F.lower(value))
        )
        return _located(i, _hash(template, i), F.filter(values, lambda x: x.isNotNull()), WINDOW, True)

    return let(F.transform(tokens, _template), lambda t: _windows(t, lambda i: one(t, i)))


def _worded(tokens: Column, length: int) -> Column:
    """The same for each window of `length` words; equal words leave no values to compare."""
    none = F.array().cast("array<string>")
    return let(F.transform(tokens, F.lower), lambda t: _windows(t, lambda i: _located(i, _hash(t, i, length), none, length, False), length))


def _located(place: Column, window: Column, values: Column, length: int, typed: bool) -> Column:
    return F.struct(
        place.alias("place"), window.alias("window"), values.alias("values"), F.lit(length).alias("length"), F.lit(typed).alias("typed")
    )


def _item_windows(tokens: Column) -> Column:
    """Every window of an item once: as a template, or as words if that has too many slots or the item is short."""

    def chosen(templates: Column) -> Column:
        words = let(_worded(tokens, WINDOW), lambda w: F.transform(
            templates, lambda x, i: F.when(F.size(x["values"]) <= MAX_SLOTS, x).otherwise(F.get(w, i))
        ))
        whole = F.lit(None)
        for length in range(1, WINDOW):
            whole = F.when(F.size(tokens) == length, _worded(tokens, length)).otherwise(whole)
        return F.when(F.size(tokens) < WINDOW, whole).otherwise(words)

    return let(_templates(tokens), chosen)


def _explode_windows(table: DataFrame, names: list[str], windows) -> DataFrame:
    """The given columns with each of windows(tokens)."""
    tokens = F.regexp_extract_all(F.col("text"), F.lit(TOKEN), F.lit(0))
    return table.select(*names, F.explode(let(tokens, windows)).alias("found")).select(*names, "found.*")


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each document and benchmark item in it: doc_id, text_key, item_id, n_windows and n_changed.

    text_key is the XXH64 of the text, n_windows how many windows of the item follow each other in the document, and
    n_changed how many of its slots hold other values there. Null and empty texts hold nothing. An item of fewer than
    eight tokens is one window, and found where its words are. Rows repeated in either table count once.
    """
    items = cut_lineage(_explode_windows(benchmark, ["item_id"], _item_windows))
    lengths = sorted(row["length"] for row in items.where("not typed").select("length").distinct().collect())
    known = sent_if_small(items.select("window").distinct())
    texts = documents.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    tokens = F.regexp_extract_all(F.col("text"), F.lit(TOKEN), F.lit(0))
    windows = texts.select("doc_id", "text_key", F.explode(let(tokens, lambda t: _hashes(t, lengths))).alias("window"))
    met = cut_lineage(windows.join(known, "window", "left_semi").select("doc_id", "text_key").distinct())
    suspects = texts.alias("t").join(sent_if_small(met).alias("m"), _same_text("t", "m"), "left_semi")
    every = lambda tokens: F.concat(_templates(tokens), *(_worded(tokens, length) for length in lengths))
    located = _explode_windows(suspects.distinct(), ["doc_id", "text_key"], every)
    pairs = located.alias("d").join(sent_if_small(items.distinct()).alias("b"), "window").select(
        "doc_id", "text_key", "item_id", (F.col("d.place") - F.col("b.place")).alias("shift"), F.col("b.place").alias("place"), "b.typed",
        F.zip_with("b.values", "d.values", lambda old, new: F.struct(old.alias("old"), new.alias("new"))).alias("values"),
    )
    typed_place = F.when(F.col("typed"), F.col("place"))
    counts = lambda of: (F.count_distinct("place").alias(f"n_{of}windows"), F.count_distinct(typed_place).alias(f"n_{of}templates"))
    n_items = items.groupBy("item_id").agg(*counts("item_"))
    runs = pairs.groupBy("doc_id", "text_key", "item_id", "shift").agg(
        *counts(""), F.array_distinct(F.flatten(F.collect_set("values"))).alias("values")
    )
    consistent = F.size("values") == F.size(F.array_distinct(F.transform("values", lambda x: x["old"])))
    changed = F.size(F.filter("values", lambda x: x["old"] != x["new"]))
    enough = lambda kind: F.col(f"n_{kind}") >= F.greatest(F.least(F.lit(MIN_WINDOWS), f"n_item_{kind}"), F.lit(1))
    # with other values only the templates of an item can be met, so enough of these do as well
    found = runs.join(n_items, "item_id").where(consistent & (enough("windows") | enough("templates")))
    return found.groupBy("doc_id", "text_key", "item_id").agg(F.max("n_windows").alias("n_windows"), F.min(changed).alias("n_changed"))


def _same_text(left: str, right: str) -> Column:
    return F.col(f"{left}.doc_id").eqNullSafe(F.col(f"{right}.doc_id")) & (F.col(f"{left}.text_key") == F.col(f"{right}.text_key"))


def drop_leaked(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without any benchmark item, with all their columns."""
    leaked = cut_lineage(find_leaks(documents, benchmark).select("doc_id", "text_key").distinct())
    same = documents["doc_id"].eqNullSafe(F.col("leaked.doc_id")) & (F.xxhash64(documents["text"]) == F.col("leaked.text_key"))
    return documents.join(sent_if_small(leaked).alias("leaked"), same, "left_anti")
