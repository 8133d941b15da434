"""Quality rules: a decision list over text statistics, learned from labelled documents.

Sequential covering looks for one rule at a time, a conjunction of thresholds that holds for low-quality
documents and hardly for others. Each rule is grown on two thirds of the examples, pruned on the rest, and kept
only if it is precise there; the documents it covers are then set aside. The ordered rules become one Spark
conditional expression, so judging a corpus is a single pass of built-in functions without a shuffle.
"""

from __future__ import annotations

from math import log2
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logmotifs.llm.columns import labelled_sample, let, words

SYMBOLS = "[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: Labelled documents that the rules are learned from, at most.
MAX_EXAMPLES = 12_000
MIN_PRECISION = 0.95
MIN_COVERED = 5
MAX_RULES = 12
MAX_CONDITIONS = 3


class Condition(NamedTuple):
    feature: str
    above: bool
    threshold: float


Rule = tuple[Condition, ...]

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_marks", "n_distinct_words")


def _repeat_words(tokens: Column) -> Column:
    """How many words lie in a window of three words that occurs more than once in the text."""
    grams = F.transform(F.slice(tokens, 3, F.greatest(F.size(tokens), F.lit(1))), lambda word, i: F.xxhash64(F.get(tokens, i), F.get(tokens, i + 1), word))

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda start, k: F.least(F.lit(3), F.get(starts, k + 1) - start))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def repeated(ordered: Column) -> Column:
        beside = lambda k: F.get(ordered, k)["gram"]
        found = F.filter(ordered, lambda x, k: (x["gram"] == beside(k - 1)) | (x["gram"] == beside(k + 1)))
        return F.sort_array(F.transform(found, lambda x: x["start"]))

    def count(grams: Column) -> Column:
        ordered = F.sort_array(F.transform(grams, lambda gram, i: F.struct(gram.alias("gram"), i.alias("start"))))
        return F.when(F.size(F.array_distinct(grams)) == F.size(grams), 0).otherwise(let(let(ordered, repeated), covered))

    return let(grams, count)


def text_counts(text: Column) -> Column:
    """A struct of the counts in COUNTS; all 0 for a null, empty or blank text.

    word_chars are the code points inside words, n_symbols the characters of SYMBOLS, n_dup_lines the lines with a
    word that equal an earlier line, n_repeat_words the words in three-word windows found more than once, n_upper
    the upper-case letters and n_marks the exclamation and question marks.
    """
    whole = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"\S"))

    def counts(tokens: Column) -> Column:
        values = {
            "n_words": F.size(tokens),
            "word_chars": F.length(F.array_join(tokens, "")),
            "n_symbols": F.regexp_count(whole, F.lit(SYMBOLS)),
            "n_dup_lines": let(lines, lambda rows: F.size(rows) - F.size(F.array_distinct(rows))),
            "n_repeat_words": _repeat_words(tokens),
            "n_upper": F.regexp_count(whole, F.lit(r"\p{Lu}")),
            "n_marks": F.regexp_count(whole, F.lit("[!?]")),
            "n_distinct_words": F.size(F.array_distinct(tokens)),
        }
        return F.struct(*(values[name].cast("long").alias(name) for name in COUNTS))

    return let(words(whole), counts)


def features(counts: Column) -> dict[str, Column]:
    """The statistics that rules test: shares that do not depend on a text's length. Null where there is no word."""
    per = lambda name, base: F.try_divide(counts[name].cast("double"), counts[base].cast("double"))
    return {
        "chars_per_word": per("word_chars", "n_words"),
        "symbols_per_word": per("n_symbols", "n_words"),
        "dup_lines_per_word": per("n_dup_lines", "n_words"),
        "repeat_share": per("n_repeat_words", "n_words"),
        "upper_share": per("n_upper", "word_chars"),
        "marks_per_word": per("n_marks", "n_words"),
        "distinct_share": per("n_distinct_words", "n_words"),
    }


def base_failed(counts: Column) -> Column:
    """The fixed rule: fewer than 50 words, or more than half of them in repeated three-word windows."""
    return (counts["n_words"] < MIN_WORDS) | (100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"])


Example = tuple[dict[str, float], bool]


def _holds(rule: Rule, values: dict[str, float]) -> bool:
    return all((values[c.feature] > c.threshold) == c.above for c in rule)


def _tally(rule: Rule, examples: list[Example]) -> tuple[int, int]:
    """Low-quality and other examples that the rule covers."""
    bad = [low for values, low in examples if _holds(rule, values)]
    return sum(bad), len(bad) - sum(bad)


def _best_condition(examples: list[Example]) -> Condition | None:
    """The threshold with the largest information gain over low-quality examples, or None if none gains."""
    positives = sum(low for _, low in examples)
    if not positives or positives == len(examples):
        return None
    before, best, found = log2(positives / len(examples)), 0.0, None
    for feature in examples[0][0]:
        ranked = sorted((values[feature], low) for values, low in examples)
        below = 0
        for k in range(1, len(ranked)):
            below += ranked[k - 1][1]
            if ranked[k - 1][0] == ranked[k][0]:
                continue
            for above, hits, size in ((False, below, k), (True, positives - below, len(ranked) - k)):
                if hits and (gain := hits * (log2(hits / size) - before)) > best:
                    best, found = gain, Condition(feature, above, (ranked[k - 1][0] + ranked[k][0]) / 2)
    return found


def _grow(examples: list[Example]) -> Rule:
    rule: Rule = ()
    while len(rule) < MAX_CONDITIONS and (condition := _best_condition(examples)):
        rule += (condition,)
        examples = [x for x in examples if _holds((condition,), x[0])]
    return rule


def _prune(rule: Rule, examples: list[Example]) -> Rule:
    """The leading conditions that tell low-quality documents apart best on examples the rule has not seen."""

    def worth(part: Rule) -> float:
        bad, good = _tally(part, examples)
        return (bad - good / (1 - MIN_PRECISION)) / max(1, bad + good)

    return max((rule[:k] for k in range(1, len(rule) + 1)), key=worth)


def learn_rules(examples: list[Example]) -> list[Rule]:
    """Ordered rules for low quality; none if no threshold is precise enough."""
    rules: list[Rule] = []
    growing, pruning = [x for i, x in enumerate(examples) if i % 3], examples[::3]
    while len(rules) < MAX_RULES and (rule := _grow(growing)):
        rule = _prune(rule, pruning)
        bad, good = _tally(rule, pruning)
        if bad < MIN_COVERED or bad < MIN_PRECISION * (bad + good):
            break
        rules.append(rule)
        growing, pruning = ([x for x in part if not _holds(rule, x[0])] for part in (growing, pruning))
    return rules


def labelled_examples(documents: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES) -> list[Example]:
    """Statistics and labels of at most `max_examples` labelled training documents, spread evenly over all ids.

    Documents that the fixed rule rejects, held-out ones and rows with a null id or label are left out.
    """
    counted = (
        documents.select("doc_id", "text")
        .join(F.broadcast(labelled_sample(labels, max_examples)), "doc_id")
        .select("doc_id", "quality", text_counts(F.col("text")).alias("counts"))
    )
    measured = features(F.col("counts"))
    failed = base_failed(F.col("counts")).alias("failed")  # tested below: as a filter it would run before the join
    rows = counted.select("doc_id", "quality", failed, *(value.alias(name) for name, value in measured.items())).collect()
    return [({name: row[name] for name in measured}, row["quality"] == 0) for row in sorted(rows, key=str) if not row["failed"]]


def rejected(counts: Column, rules: list[Rule]) -> Column:
    """The decision list as one conditional expression: true from the first rule that holds."""
    measured = features(counts)
    verdict = F.when(base_failed(counts), True)
    for rule in rules:
        holds = F.lit(True)
        for c in rule:
            holds &= measured[c.feature] > c.threshold if c.above else measured[c.feature] <= c.threshold
        verdict = verdict.when(holds, True)
    return verdict.otherwise(False)


def judge(documents: DataFrame, rules: list[Rule]) -> DataFrame:
    """One row per document: doc_id, its counts, base_failed, and kept, the verdict of the whole list.

    A null, empty or blank text has no word and is rejected; repeated rows are judged alike.
    """
    counted = documents.select("doc_id", text_counts(F.col("text")).alias("counts"))
    counts = F.col("counts")
    return counted.select("doc_id", "counts.*", base_failed(counts).alias("base_failed"), (~rejected(counts, rules)).alias("kept"))


def keep_good(documents: DataFrame, rules: list[Rule]) -> DataFrame:
    """The documents that no rule rejects, with all their columns."""
    return documents.where(let(text_counts(documents["text"]), lambda counts: ~rejected(counts, rules)))
