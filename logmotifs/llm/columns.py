"""Column helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A run of the characters that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
SEPARATOR_RUN = r"\s+"

#: Rows up to which a table of a few numbers a row is sent to every executor.
BROADCAST_ROWS = 500_000


def sent_if_small(table: DataFrame) -> DataFrame:
    """A stored table, marked for a broadcast join if it is small; else the join shuffles."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)` with the value computed once per row, however often `use` refers to it."""
    return F.transform(F.array(value), use)[0]


def words(text: Column) -> Column:
    """The words of a text in order; none for a null, empty or blank text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SEPARATOR_RUN), "")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept apart from training: every fifth by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def labelled_sample(labels: DataFrame, max_rows: int) -> DataFrame:
    """doc_id and quality of at most `max_rows` labelled training documents, spread evenly over all ids."""
    usable = F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))
    return labels.where(usable).select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(max_rows)


def match_spans(text: Column, pattern: str) -> Column:
    """Where a pattern matches, leftmost first: structs of start and end, in code points, and the matched value."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    lengths = lambda strings: F.transform(strings, lambda s: F.length(s).cast("long"))

    def spans(values: Column) -> Column:
        steps = F.zip_with(lengths(F.split(text, pattern)), lengths(values), lambda gap, size: F.array(gap, size))
        ends = running_totals(F.filter(F.flatten(steps), lambda x: x.isNotNull()))
        return let(ends, lambda at: F.transform(values, lambda value, k: F.struct(
            F.get(at, 2 * k + 1).alias("start"), F.get(at, 2 * k + 2).alias("end"), value.alias("value")
        )))

    none = F.array().cast("array<struct<start:bigint,end:bigint,value:string>>")
    return F.when(text.rlike(pattern), let(matches, spans)).otherwise(none)


def without_spans(text: Column, spans: Column, mask: str) -> Column:
    """A text with each of the spans, which are ordered by start and may overlap, replaced by `mask`."""

    def cut(state: Column, x: Column) -> Column:
        gap = F.substring(text, (state["at"] + 1).cast("int"), F.greatest(x["start"] - state["at"], F.lit(0)).cast("int"))
        kept = F.when(x["start"] >= state["at"], F.array_append(state["kept"], gap)).otherwise(state["kept"])
        return F.struct(kept.alias("kept"), F.greatest(state["at"], x["end"]).alias("at"))

    start = F.struct(F.array().cast("array<string>").alias("kept"), F.lit(0).cast("long").alias("at"))
    rest = lambda state: F.array_append(state["kept"], F.substring(text, (state["at"] + 1).cast("int"), F.length(text)))
    return F.array_join(F.aggregate(spans, start, cut, rest), mask)


def listed_spans(spans: Column, kinds: tuple[str, ...]) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, kinds))
    return F.array_join(
        F.transform(spans, lambda x: F.concat_ws(":", F.get(names, x["kind"]), x["start"].cast("string"), x["end"].cast("string"))), ","
    )


def running_totals(steps: Column, block: int = 256) -> Column:
    """Sums of the first 0, 1, 2, ... elements of an array of numbers, in blocks so that long arrays stay cheap."""
    zero = F.array(F.lit(0).cast("long"))

    def chain(values: Column) -> Column:
        return F.aggregate(values, zero, lambda sums, x: F.array_append(sums, F.element_at(sums, -1) + x))

    def joined(blocks: Column) -> Column:
        before = chain(F.transform(blocks, lambda sums: F.element_at(sums, -1)))
        shifted = lambda known: F.transform(
            blocks, lambda sums, k: F.transform(F.slice(sums, 2, block), lambda total: total + F.get(known, k))
        )
        return F.concat(zero, F.flatten(let(before, shifted)))

    starts = F.sequence(F.lit(1), F.greatest(F.size(steps), F.lit(1)), F.lit(block))
    return let(F.transform(starts, lambda start: chain(F.slice(steps, start, block))), joined)
