"""Personal data in texts: strict patterns, and looser candidates that boosted trees decide on.

Strict patterns know mail addresses, IP addresses, card numbers with a right check digit and phone numbers with a country
code. People write them in other ways too: "jane at mail dot org", or a phone number without its country code. Generators
that miss little propose overlapping spans for these, and boosted trees weigh the format of each and the words around it.

No labels are needed. In a bounded sample of documents, spans that the strict patterns are sure of are rewritten in the
looser ways; these are the examples of personal data, and all other candidates there are examples of something else. The
score from which a span counts is chosen for each kind of candidate on documents that the trees have not seen. Where a
corpus has too few examples, only the strict patterns count.

Scanning and masking are built-in column functions over one row and need no shuffle.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logmotifs.llm import boosted_trees
from logmotifs.llm.columns import let, listed_spans, match_spans, without_spans

#: Possessive repeats and the conditions in front keep each search linear in the length of a text, and match the same
#: as the plain forms: [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+ and so on.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
#: Candidates: an address whose signs are written out, and digits in groups.
WRITTEN = (
    r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+"
    r"(?:\x20at\x20[A-Za-z0-9-]++(?:\x20dot\x20[A-Za-z0-9-]++){1,4}"
    r"|\x20?[(\[]at[)\]]\x20?[A-Za-z0-9-]++(?:(?:\.|\x20dot\x20|\x20?[(\[]dot[)\]]\x20?)[A-Za-z0-9-]++){1,4})"
)
DIGITS = r"(?<![0-9])[(]?[0-9]++(?:[\x20()./-]{1,3}+[0-9]++){0,7}"
GROUPED = r"(?<![0-9])[0-9]{2,5}+(?:[./-][0-9]{2,5}+){1,4}(?![0-9])"
#: What a text with any candidate holds; far quicker to look for.
WRITTEN_SIGN, SEVEN_DIGITS = r"\x20dot\x20|[(\[]at[)\]]", r"[0-9](?:[\x20()./-]{0,3}[0-9]){6}"
KINDS = ("email", "ip", "card", "phone", "written", "number")
BASE = KINDS[:4]
MASK = "[PRIVATE]"

#: Documents that the trees are fitted on, and candidates from these, at most.
MAX_DOCUMENTS = 20_000
MAX_EXAMPLES = 20_000
MIN_EXAMPLES = 20
MIN_PRECISION = 0.98
#: Characters before and after a candidate that count as its context.
CONTEXT = 24
#: Words near phone numbers, cards and addresses, and near numbers of another kind.
TELLING = r"(?i)\b(?:tel|phone|call|fax|mobile|cell|contact|text|whatsapp|mail|e-?mail|write|reach|card|visa|account|telefon|anruf|teléfono|llame|téléphone|appel)"
OTHER = r"(?i)(?:[$€£#]|\b(?:no|nr|version|v|page|p|order|invoice|ref|id|isbn|issn|chapter|section|figure|table|total|year))[.:]?\x20*$"
#: Private-use characters that mark rewritten spans in training texts.
OPEN, CLOSE = "\ue000", "\ue001"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    """Whether the check digit of a number is right."""
    doubled = lambda x: F.when(x > 4, 2 * x - 9).otherwise(2 * x)
    places = F.transform(F.split(F.reverse(digits), ""), lambda x, i: let(x.cast("int"), lambda d: F.when(i % 2 == 1, doubled(d)).otherwise(d)))
    return F.aggregate(places, F.lit(0), lambda total, x: total + x) % 10 == 0


def _is_card(value: Column) -> Column:
    return let(_digits(value), lambda d: F.when(F.length(d).between(14, 19), _passes_luhn(d)).otherwise(False))


def _is_ip(value: Column) -> Column:
    small = lambda part: F.when(F.length(part) <= 3, F.coalesce(part.try_cast("int"), F.lit(0)) <= 255).otherwise(False)
    return F.forall(F.split(value, r"\."), lambda part: let(F.ltrim(part, F.lit("0")), small))


def _of_kind(spans: Column, kind: str) -> Column:
    return F.transform(spans, lambda x: F.struct(x["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), x["end"].alias("end")))


def base_spans(text: Column) -> Column:
    """The spans of the strict patterns as structs of start, kind's rank and end, by start and kind."""
    passing = lambda pattern, passes: F.filter(match_spans(text, pattern), lambda x: passes(x["value"]))
    found = {
        "email": match_spans(F.when(text.contains("@"), text), EMAIL),
        "ip": passing(IP, _is_ip),
        "card": passing(CARD, _is_card),
        "phone": passing(PHONE, lambda value: F.length(_digits(value)).between(10, 15)),
    }
    return F.sort_array(F.concat(*(_of_kind(spans, kind) for kind, spans in found.items())))


def features(value: Column, before: Column, after: Column) -> dict[str, Column]:
    """Numbers that describe a candidate's format and what stands around it."""
    count = lambda pattern: F.regexp_count(value, F.lit(pattern))
    groups = lambda use: let(F.array_remove(F.split(value, "[^0-9]+"), ""), lambda x: use(F.transform(x, F.length)))
    numbers = {
        "digits": count("[0-9]"),
        "groups": groups(F.size),
        "first_group": groups(lambda x: F.get(x, F.lit(0))),
        "last_group": groups(lambda x: F.get(x, F.size(x) - 1)),
        "longest_group": groups(F.array_max),
        "letters": count("[A-Za-z]"),
        "dots": count(r"\."),
        "dashes": count("-"),
        "slashes": count("/"),
        "spaces": count(" "),
        "brackets": count(r"[()\[\]]"),
        "signs_in_brackets": count(r"[(\[](?:at|dot)[)\]]"),
        "check_digit": _is_card(value).cast("int"),
        "year_first": value.rlike("^(?:19|20)[0-9]{2}(?:[^0-9]|$)").cast("int"),
        "glued": (before.rlike(r"[\p{L}0-9_.,-]$") | after.rlike(r"^[\p{L}0-9_%]")).cast("int"),
        "telling": before.rlike(TELLING).cast("int"),
        "other": before.rlike(OTHER).cast("int"),
    }
    return {name: F.coalesce(number.cast("double"), F.lit(0.0)) for name, number in numbers.items()}


def candidates(text: Column) -> Column:
    """Overlapping spans that may be personal data: structs of start, end, value, kind's rank and the text around."""

    def described(spans: Column, kind: str) -> Column:
        first = lambda x: F.greatest(x["start"] - CONTEXT, F.lit(0))
        return F.transform(spans, lambda x: F.struct(
            x["start"].alias("start"), x["end"].alias("end"), x["value"].alias("value"), F.lit(KINDS.index(kind)).alias("kind"),
            F.substring(text, (first(x) + 1).cast("int"), (x["start"] - first(x)).cast("int")).alias("before"),
            F.substring(text, (x["end"] + 1).cast("int"), F.lit(CONTEXT)).alias("after"),
        ))

    likely = lambda sign: F.when(text.rlike(sign), text)
    number = lambda pattern: F.filter(match_spans(likely(SEVEN_DIGITS), pattern), lambda x: F.length(_digits(x["value"])).between(7, 19))
    numbers = F.concat(number(DIGITS), number(GROUPED))
    return F.array_distinct(F.concat(described(match_spans(likely(WRITTEN_SIGN), WRITTEN), "written"), described(numbers, "number")))


class Model(NamedTuple):
    """Trees for each kind of candidate and the log odds from which one counts."""

    trees: dict[str, list]
    thresholds: dict[str, float]


NO_MODEL = Model({}, {})


def _rewritten(text: Column, style: Column) -> Column:
    """A training text with sure spans written in one of several looser ways, between marks."""
    choose = lambda *ways: F.element_at(F.array(*map(F.lit, ways)), F.pmod(style, F.lit(len(ways))).cast("int") + 1)
    between = lambda *parts: F.concat(F.lit(OPEN), *parts, F.lit(CLOSE))
    mail = r"(?<![A-Za-z0-9._%+-])([A-Za-z0-9._%+-]{1,64}+)@([A-Za-z0-9-]{1,63}+)\.([A-Za-z0-9-]{2,63}+)(?:\.([A-Za-z0-9-]{2,63}+))?+"
    mails = F.regexp_replace(text, F.lit(mail), between(F.lit("$1"), choose(" at ", "(at)", " [at] "), F.lit("$2 dot $3")))
    phone = r"\+[0-9]{1,3}[\x20.-]?[(]?([0-9]{2,5})[)]?[\x20.-]{1,2}([0-9]{2,5})[\x20.-]([0-9]{2,5})(?![0-9])"
    return F.regexp_replace(mails, F.lit(phone), between(choose("($1) $2-$3", "$1-$2-$3", "$1 $2 $3", "$1.$2.$3", "$1/$2-$3")))


def _examples(documents: DataFrame) -> list[tuple]:
    """kind, document, label and features of candidates in a bounded sample of documents, spread evenly over all ids."""
    order = F.xxhash64("doc_id")
    ids = documents.select("doc_id").where(F.col("doc_id").isNotNull()).orderBy(order, "doc_id").limit(MAX_DOCUMENTS)
    chosen = documents.select("doc_id", "text").join(F.broadcast(ids.distinct()), "doc_id", "left_semi")
    clean = F.translate("text", OPEN + CLOSE, "")
    marked = chosen.select("doc_id", _rewritten(clean, order).alias("text"))
    found = marked.select("doc_id", F.explode(candidates(F.col("text"))).alias("x"))
    bare = lambda name: F.translate(F.col("x")[name], OPEN + CLOSE, "")
    numbers = features(bare("value"), bare("before"), bare("after"))
    whole = F.col("x.before").endswith(OPEN) & F.col("x.after").startswith(CLOSE)
    partly = F.col("x.before").rlike(f"{OPEN}[^{CLOSE}]*$") & ~whole
    personal = whole | (numbers["check_digit"] == 1)
    rows = found.where(~partly).select(F.col("x.kind"), "doc_id", personal.cast("int").alias("personal"), *(v.alias(k) for k, v in numbers.items()))
    return sorted(map(tuple, rows.orderBy(order, "doc_id", F.xxhash64(*rows.columns)).limit(MAX_EXAMPLES).collect()), key=str)


def _threshold(scores: np.ndarray, labels: np.ndarray) -> float | None:
    """The least score from which enough of the examples are personal data."""
    order = np.argsort(-scores, kind="stable")
    precise = np.cumsum(labels[order]) >= MIN_PRECISION * np.arange(1, len(order) + 1)
    last = np.append(scores[order][1:] < scores[order][:-1], True)  # equal scores count together
    usable = np.flatnonzero(precise & last & (np.cumsum(labels[order]) >= MIN_EXAMPLES / 4))
    return float(scores[order][usable[-1]]) if len(usable) else None


def learn(documents: DataFrame) -> Model:
    """Fit trees and thresholds on the documents themselves; kinds with too few examples get none."""
    trees, thresholds = {}, {}
    examples = _examples(documents)
    for kind in KINDS[len(BASE) :]:
        rows = [x for x in examples if x[0] == KINDS.index(kind)]
        labels = np.array([x[2] for x in rows], float)
        if not MIN_EXAMPLES <= labels.sum():
            continue
        values = np.array([x[3:] for x in rows])
        ids = {x[1]: None for x in rows}
        kept = {doc_id for place, doc_id in enumerate(ids) if place % 3 == 0}
        unseen = np.array([x[1] in kept for x in rows])
        model = boosted_trees.fit(values[~unseen], labels[~unseen])
        if (least := _threshold(boosted_trees.score(model, values[unseen]), labels[unseen])) is not None:
            trees[kind], thresholds[kind] = model, least
    return Model(trees, thresholds)


def _merged(spans: Column) -> Column:
    """Ordered spans with those that overlap joined."""

    def add(done: Column, x: Column) -> Column:
        last = F.get(done, F.size(done) - 1)
        joined = F.struct(last["start"].alias("start"), last["kind"].alias("kind"), F.greatest(last["end"], x["end"]).alias("end"))
        inside = F.coalesce(x["start"] < last["end"], F.lit(False))
        return F.when(inside, F.array_append(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), joined)).otherwise(F.array_append(done, x))

    return F.aggregate(spans, F.array().cast("array<struct<start:bigint,kind:int,end:bigint>>"), add)


def candidate_spans(text: Column, base: Column, model: Model) -> Column:
    """The candidates that touch no strict span and that the trees select, by start."""

    def selected(x: Column) -> Column:
        described = features(x["value"], x["before"], x["after"])

        def decide(row: Column) -> Column:
            verdict = F.lit(False)
            for kind, trees in model.trees.items():
                enough = boosted_trees.expression(trees, [row[name] for name in described]) >= model.thresholds[kind]
                verdict = F.when(x["kind"] == KINDS.index(kind), enough).otherwise(verdict)
            return verdict

        return let(F.struct(*(number.alias(name) for name, number in described.items())), decide)

    if not model.trees:
        return F.array().cast("array<struct<start:bigint,kind:int,end:bigint>>")
    free = F.filter(candidates(text), lambda x: ~F.exists(base, lambda y: (y["start"] < x["end"]) & (x["start"] < y["end"])))
    picked = F.transform(F.filter(free, selected), lambda x: F.struct(x["start"].alias("start"), x["kind"].alias("kind"), x["end"].alias("end")))
    return _merged(F.sort_array(picked))


def _with_spans(text: Column, model: Model, use) -> Column:
    """`use(base spans, all spans)` of a text; a null text has none."""
    whole = F.coalesce(text, F.lit(""))
    return let(base_spans(whole), lambda base: let(
        F.sort_array(F.concat(base, candidate_spans(whole, base, model))), lambda every: use(base, every)
    ))


def scan(documents: DataFrame, model: Model = NO_MODEL) -> DataFrame:
    """One row per document: doc_id, matches of each strict pattern, a digest of their spans, and all spans as text.

    A null or empty text has no span; repeated rows are scanned alike.
    """

    def summary(base: Column, every: Column) -> Column:
        count = lambda kind: F.size(F.filter(base, lambda x: x["kind"] == KINDS.index(kind))).cast("long")
        return F.struct(
            *(count(kind).alias(f"n_{kind}") for kind in BASE),
            F.sha2(listed_spans(base, KINDS).cast("binary"), 256).alias("base_sha256"),
            listed_spans(every, KINDS).alias("spans"),
        )

    return documents.select("doc_id", _with_spans(F.col("text"), model, summary).alias("found")).select("doc_id", "found.*")


def redact(documents: DataFrame, model: Model = NO_MODEL) -> DataFrame:
    """The documents with every span of personal data replaced by MASK; texts without one stay as they are."""
    text = documents["text"]
    hide = lambda _, every: F.when(F.size(every) == 0, text).otherwise(without_spans(text, every, MASK))
    return documents.withColumn("text", _with_spans(text, model, hide))
