"""JSON helpers: object checks and typed parsing of payment bodies."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A bare NaN where a value belongs. Producers write it for missing amounts.
_NAN = r"([:\[,]\s*+)NaN(?=\s*+[,}\]])"
# Texts that a JSON reader would take for a number, as the value of one of these members.
_TEXT_NUMBER = r'("(?:%s)"\s*+:\s*+)"\s*+[+-]?(?:NaN|INF|Infinity)\s*+"'


def computed_once(value: Column) -> Column:
    """``value``, for use as a column of its own in a ``select``.

    The optimizer would copy an expression into every later filter and column that uses it. It does
    not do so across a generator, so a costly value, like a parsed text, is computed once a row.
    """
    return F.explode(F.array(value))


def _nan_as_number(text: Column) -> Column:
    """``text`` with each bare NaN written as 0. Only texts that have one are searched by the pattern."""
    return F.when(text.contains("NaN"), F.regexp_replace(text, _NAN, "$1 0")).otherwise(text)


def is_json_object(text: Column) -> Column:
    """True when ``text`` holds exactly one JSON object; a bare NaN counts as a number.

    NULL, empty, truncated and non-object text, text after the object and
    single quotes give false.
    """
    listed = F.concat(F.lit("["), _nan_as_number(text), F.lit("]"))
    objects = F.from_json(listed, "array<map<string,string>>", {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    one = (F.transform(objects, lambda found: found.isNotNull()) == F.array(F.lit(True))) & F.ltrim(text).startswith("{")
    return F.coalesce(one, F.lit(False))


def _only_text(member: Column) -> Column:
    return F.when(F.schema_of_variant(member) == "STRING", member.cast("string"))


def parse_object(text: Column, schema: T.StructType) -> Column:
    """Parse a JSON object into a struct of ``schema``.

    A missing member, JSON null or a value of the wrong JSON type gives NULL
    for that field only; the other fields keep their values. A number is
    never read from text, nor text from a number or an object. Maps hold text
    and keep their text members only.
    """
    # Read as plain text, a number or an object could not be told from a text that looks like one.
    as_sent = {T.StringType(): T.VariantType(), T.MapType(T.StringType(), T.StringType()): T.MapType(T.StringType(), T.VariantType())}
    raw = T.StructType([T.StructField(f.name, as_sent.get(f.dataType, f.dataType)) for f in schema.fields])
    numbers = "|".join(f.name for f in schema.fields if isinstance(f.dataType, T.NumericType))
    parsed = F.from_json(text, raw, {"mode": "PERMISSIVE", "allowNonNumericNumbers": "true"})
    # Only where such a text may stand is the body read again, to tell it from a number.
    kinds = F.from_json(_nan_as_number(text),
                        T.StructType([T.StructField(f.name, T.VariantType()) for f in schema.fields if isinstance(f.dataType, T.NumericType)]))
    doubtful = (text.contains("NaN") | text.contains("INF") | text.contains("Infinity")) & text.rlike(_TEXT_NUMBER % numbers)

    def typed(read: Column, field: T.StructField) -> Column:
        member = read["parsed"][field.name]
        if isinstance(field.dataType, T.NumericType):
            member = F.when(~read["doubtful"], member).when(F.schema_of_variant(read["kinds"][field.name]) != "STRING", member)
        elif isinstance(field.dataType, T.StringType):
            member = _only_text(member)
        elif isinstance(field.dataType, T.MapType):
            texts = F.transform_values(member, lambda _, value: _only_text(value))
            member = F.map_filter(texts, lambda _, value: value.isNotNull())
        return member.alias(field.name)

    if raw == schema:
        return parsed
    # As the element of an array the text is parsed once, not once for each field.
    read = F.struct(parsed.alias("parsed"), doubtful.alias("doubtful"), F.when(doubtful, kinds).alias("kinds"))
    return F.get(F.transform(F.array(read), lambda r: F.struct(*[typed(r, f) for f in schema.fields])), F.lit(0))
