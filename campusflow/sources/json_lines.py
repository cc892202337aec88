"""Typed parsing of raw JSON lines (the lookup and dimension logs).

A line is kept only when, trimmed, it is one JSON object: blank lines,
``null``, scalars, arrays, cut-off objects and plain text are dropped.
Every key is first read as text (numbers as written) in one ``from_json``
pass, then typed by the spec's kinds with built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from campusflow.functions import columns as C
from campusflow.sources.specs import ALTERNATE_KEYS, LOOKUP_SPECS

_JSON_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false"}

_KIND_EXPR = {
    "text": lambda c: c,
    "int0": C.parse_int_default0,
    "id": C.parse_id,
    "dec": C.round_score,
    "dec0": C.round_score_default0,
}

KIND_TYPES = {"text": "string", "int0": "int", "id": "bigint", "dec": "decimal(10,1)",
              "dec0": "decimal(10,1)"}


# A number outside of strings, with all that stands between it and the number before.
_BARE_NUMBER = (r'\G((?:[^"0-9-]|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)'
                r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)(?![0-9A-Za-z.+-]|\s*+:)")

# A value that the parser would not give back as written: a fraction, an exponent, -0, a very long number, or what may hold such.
_REWRITTEN = r"[:,\[]\s*+(?:[\[{]|-0|-?[0-9]++[.eE]|-?[0-9]{19})"


def _numbers_as_text(line: Column) -> Column:
    """The line with its bare numbers in quotes, so that they are read as written; most lines need no change."""
    return F.when(line.rlike(_REWRITTEN), F.regexp_replace(line, _BARE_NUMBER, '$1"$2"')).otherwise(line)


def parse_object(line: Column, keys: list[str]) -> Column:
    """The line's ``keys`` as text in the field ``row``, numbers as written.

    The line is parsed as the first field of an outer object.  The second
    field, ``end``, is only reached if the line holds one whole object.
    """
    schema = T.StructType([T.StructField("row", T.StructType([T.StructField(k, T.StringType()) for k in keys])),
                           T.StructField("end", T.StringType())])
    return F.from_json(F.concat(F.lit('{"row":'), _numbers_as_text(line), F.lit(',"end":"end"}')), schema, _JSON_OPTIONS)


def _opens_object(line: Column) -> Column:
    return line.startswith("{") | F.btrim(line, F.lit(" \t\r\n")).startswith("{")


def typed_log(lines: DataFrame, log: str, seen: Observation | None = None) -> DataFrame:
    """Rows of one log in ``lookup_lines`` (columns ``log``, ``line``) as its clean table; ``seen`` as in ``raw_log``."""
    alternates = ALTERNATE_KEYS.get(log, {})
    keys = [name for name, _ in LOOKUP_SPECS[log]] + list(alternates.values())
    parsed = raw_log(lines, log, keys, seen)
    out = []
    for name, kind in LOOKUP_SPECS[log]:
        raw = F.coalesce(name, alternates[name]) if name in alternates else F.col(name)
        out.append(_KIND_EXPR[kind](raw).cast(KIND_TYPES[kind]).alias(name))
    return parsed.select(*out)


def raw_log(lines: DataFrame, log: str, keys: list[str], seen: Observation | None = None) -> DataFrame:
    """The good lines of one log as its raw table: every key as text, numbers as written.

    ``seen`` notes how many lines there were (``total``) and how many were bad (``bad``), while they are parsed.
    """
    line, end = F.col("line"), F.col("j.end")
    parsed = lines.where(F.col("log") == log)
    if seen is None:
        parsed = parsed.where(_opens_object(line)).select(parse_object(line, keys).alias("j"))
    else:
        parsed = (parsed.select(F.when(_opens_object(line), parse_object(line, keys)).alias("j"))
                  .observe(seen, F.count("*").alias("total"), F.count(F.when(end.isNull(), 1)).alias("bad")))
    return parsed.where(end.isNotNull()).select("j.row.*")


def whole_objects(lines: DataFrame) -> DataFrame:
    """Lines that are one JSON object, as a map ``o`` from each key to its value's text, beside their log."""
    line = F.col("line")
    return (lines.where(_opens_object(line) & parse_object(line, ["_any"])["end"].isNotNull())
            .select("log", F.from_json(_numbers_as_text(line), "map<string,string>", _JSON_OPTIONS).alias("o")))


def line_quality(lines: DataFrame) -> DataFrame:
    """Per line: its log, the line and whether it is a JSON object."""
    line = F.col("line")
    good = _opens_object(line) & parse_object(line, ["_any"])["end"].isNotNull()
    return lines.select("log", "line", F.coalesce(good, F.lit(False)).alias("is_good"))
