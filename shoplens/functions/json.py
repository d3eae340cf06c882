"""JSON expressions for app log bodies."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_record(body: Column, schema: str, corrupt: str = "_corrupt") -> Column:
    """Fields of a JSON object body as a struct of ``schema``, all text.

    A body that is not a JSON object (cut off, junk, an array, a bare
    value) leaves every field NULL and its text in the ``corrupt`` field,
    which ``schema`` must hold; a number in a text field keeps its JSON
    text. An object with anything but space after it gives NULL."""
    strict = {"mode": "PERMISSIVE", "allowSingleQuotes": "false"}
    # The parser stops at the end of the first object. Where more may follow a
    # brace, the body must be the first of exactly two items of a list.
    listed = F.from_json(F.concat(F.lit("["), body, F.lit(",0]")), "array<string>", strict)
    more = body.rlike(r"\}\s*\S") & (F.coalesce(F.size(listed), F.lit(0)) != 2)
    return F.when(~more, F.from_json(body, schema, {**strict, "columnNameOfCorruptRecord": corrupt}))


def stamp_ts(body: Column, ts_ms: Column) -> Column:
    """Set the top-level ``ts`` of a JSON object to ``ts_ms``.

    Without a ``ts`` key, ``"ts":<ms>`` is appended before the closing brace; in a
    flat object its value is replaced where it stands. Either way every other
    byte stays as sent. An object that has a ``ts`` key somewhere and also holds
    lists or objects is parsed and written anew, with the same fields."""
    ts_text = ts_ms.cast("string")
    key = r'("ts"\s*:\s*)'  # a JSON string cannot hold an unescaped quote
    scalar = r'(?:-?[0-9][0-9.eE+\-]*|null|true|false|"(?:[^"\\]|\\.)*")'
    replaced = F.regexp_replace(body, F.lit(key + scalar), F.concat(F.lit("$1"), ts_text))
    appended = F.regexp_replace(body, F.lit(r"\}\s*$"), F.concat(F.lit(',"ts":'), ts_text, F.lit("}")))
    fields = F.map_filter(F.try_parse_json(body).cast("map<string,variant>"), lambda name, _: name != "ts")
    rewritten = F.to_json(F.map_concat(fields, F.create_map(F.lit("ts"), F.parse_json(ts_text))))
    return (F.when(body.rlike(r"^\s*\{\s*\}\s*$"), F.concat(F.lit('{"ts":'), ts_text, F.lit("}")))
            .when(~body.rlike(key), appended)
            .when(body.rlike(r"^\s*\{[^{\[]*$"), replaced)
            .otherwise(F.coalesce(rewritten, replaced)))
