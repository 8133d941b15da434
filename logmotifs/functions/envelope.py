"""Envelope messages: ``{"timestamp": <epoch seconds>, "log": <line>}`` as UTF-8 JSON bytes.

Decoding parses each message once into a VARIANT.  Nearly all messages have the form that
producers write, a plain number followed by a string, and one regular expression tells them
from the others.  For these the JSON type of each field is inspected, so a string ``"1.5"``
is never taken for a number and a JSON ``true`` is never taken for a log line.  Everything
runs as built-in JVM expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from logmotifs.functions.time import epoch_seconds_to_millis_timestamp

NOT_JSON = "not_json"
NO_LOG = "no_log"
NO_TIMESTAMP = "no_timestamp"

# Leading characters JSON allows as whitespace before the opening brace.
_JSON_SPACE = " \t\n\r"


_W = r"[ \t\n\r]*+"
_EPOCH = rf'\A{_W}\{{{_W}"timestamp"{_W}:{_W}(-?[0-9]{{1,15}}+(?:\.[0-9]{{1,12}}+)?+)'
_ORDINARY = rf'{_EPOCH}{_W},{_W}"log"{_W}:{_W}"[^"\\]*+(?:\\.[^"\\]*+)*+"{_W}\}}{_W}\z'


def encode(timestamp: Column, log: Column) -> Column:
    """UTF-8 bytes of the JSON object with the number field ``timestamp`` and the string field ``log``."""
    return F.encode(F.to_json(F.struct(timestamp.cast("double").alias("timestamp"), log.alias("log"))), "UTF-8")


def _is_number(type_name: Column) -> Column:
    return type_name.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | type_name.startswith("DECIMAL")


def _listed(value: Column) -> Column:
    """The message as the only element of a JSON array: text after the object then makes it invalid."""
    return F.concat(F.lit("["), value.cast("string"), F.lit("]"))


def parse(value: Column) -> Column:
    """The message bytes parsed once into a VARIANT array (null if they are not valid JSON or repeat a field)."""
    return F.try_parse_json(_listed(value))


def is_object(value: Column, parsed: Column) -> Column:
    """True when the bytes are one valid JSON object and nothing else.

    VARIANT refuses objects that repeat a field, and a message may close the array itself, so messages of either
    kind are read once more as the value of a field.
    """
    text = value.cast("string")
    single = F.coalesce(F.json_array_length(_listed(value)) == 1, F.lit(False))
    as_field = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), "v string")["v"].isNotNull()
    suspicious = parsed.isNull() | text.rlike(r"\}\s*[\],]")
    starts = F.ltrim(text, F.lit(_JSON_SPACE)).startswith("{")
    return F.coalesce(F.when(starts & suspicious, single & as_field).otherwise(starts), F.lit(False))


# An object or array without another one inside; brackets in strings don't count.
_INNERMOST = r'[\[{](?:[^\[\]{}"]++|"(?:[^"\\]++|\\.)*+")*+[\]}]'


def _number_text(value: Column, field: str, number: Column) -> Column:
    """A number field as it is written in the message, such as 1.50 or 1e3; fields inside other values don't count."""
    inside = F.regexp_replace(value.cast("string"), r"^\s*\{", "")
    opened = F.filter(F.sequence(F.lit(0), F.regexp_count(inside, F.lit(r"[\[{]"))), lambda depth: depth > 0)
    outer = F.aggregate(opened, inside, lambda text, _: F.regexp_replace(text, _INNERMOST, "null"))
    written = F.regexp_extract_all(outer, F.lit(rf'(?<!\\)"{field}"\s*:\s*(-?[0-9][0-9.eE+-]*)'), F.lit(1))
    return F.coalesce(F.get(F.filter(written, lambda x: x.try_cast("double") == number.try_cast("double")), F.lit(0)), number)


def _repeated_field(value: Column, field: str) -> Column:
    """Struct ``(text, number)`` of a field in an object that VARIANT refuses; both null if it is neither."""
    written = F.get_json_object(_listed(value), f"$[*].{field}")
    text = F.when(written.startswith('"'), F.get_json_object(value.cast("string"), f"$.{field}"))
    return F.struct(text.alias("text"), F.when(written.rlike("^-?[0-9]"), written).alias("number"))


def _field(value: Column, parsed: Column, field: str) -> Column:
    """Struct ``(text, number)``: the field if it is a string, or its number as text."""
    found = F.try_variant_get(parsed, f"$[0].{field}", "variant")
    kind = F.schema_of_variant(found)
    as_text = F.try_variant_get(found, "$", "string")
    known = F.struct(F.when(kind == "STRING", as_text).alias("text"), F.when(_is_number(kind), as_text).alias("number"))
    return F.when(parsed.isNotNull(), known).otherwise(_repeated_field(value, field))


def is_ordinary(value: Column, parsed: Column) -> Column:
    """True for valid messages that hold a plain number and a string, in the order in which producers write them."""
    return F.coalesce(parsed.isNotNull() & value.cast("string").rlike(_ORDINARY), F.lit(False))


def ordinary_fields(value: Column, parsed: Column) -> Column:
    """``fields_of`` for an ordinary message."""
    log = F.try_variant_get(parsed, "$[0].log", "string")
    epoch = F.regexp_extract(value.cast("string"), _EPOCH, 1).try_cast("decimal(38,18)")
    time = epoch_seconds_to_millis_timestamp(epoch)
    return F.struct(log.alias("log"), time.alias("time"), F.when(time.isNull(), F.lit(NO_TIMESTAMP)).alias("reason"))


def fields_of(value: Column, parsed: Column, object_flag: Column) -> Column:
    """Struct ``(log, time, reason)`` read from a parsed message.

    * log: the "log" field if it is a string (exact, untrimmed), the number's JSON text if it is a number, else null.
    * time: the "timestamp" field if it is a JSON number, as a timestamp truncated to whole milliseconds.
    * reason: why the message cannot be used ('not_json', 'no_log', 'no_timestamp') or null if usable.
    """
    log_field = _field(value, parsed, "log")
    written = F.when(log_field["number"].isNotNull(), _number_text(value, "log", log_field["number"]))
    log = F.when(object_flag, F.coalesce(log_field["text"], written))
    epoch = _field(value, parsed, "timestamp")["number"].try_cast("decimal(38,18)")
    time = F.when(object_flag, epoch_seconds_to_millis_timestamp(epoch))
    reason = (
        F.when(~object_flag, F.lit(NOT_JSON))
        .when(log.isNull(), F.lit(NO_LOG))
        .when(time.isNull(), F.lit(NO_TIMESTAMP))
    )
    return F.struct(log.alias("log"), time.alias("time"), reason.alias("reason"))


def decoded_fields(value: Column) -> Column:
    """Struct ``(log, time, reason)`` decoded straight from the raw message bytes (for single expressions)."""
    parsed = parse(value)
    others = fields_of(value, parsed, is_object(value, parsed))
    return F.when(is_ordinary(value, parsed), ordinary_fields(value, parsed)).otherwise(others)
