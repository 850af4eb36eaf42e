"""Reading loosely typed JSON without losing how it was written.

Three things get lost when Spark parses JSON into strings: whether a value was a number or a text, how a number was written
(``1.50`` becomes ``1.5``), and whether the text ended with the object. Two steps before the parse keep them:

* :func:`mark_numbers` turns every number outside strings into a text with a mark before its digits. Parsed values then
  carry the number as written, and :func:`as_written` removes the marks from whatever is returned.
* :func:`strict_objects` accepts a text only if it holds exactly one JSON object and nothing else.

An object parsed as ``map<string, variant>`` keeps its keys in order, tells an absent key (no entry) from an explicit null (a
variant of type ``VOID``), and a text from a boolean. Parsed as ``map<string, string>`` it gives the JSON text of each value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OBJECT_MAP = "map<string,variant>"

# A control character marks numbers. In JSON text it is written as an escape.
MARK = "\x01"
_ESCAPED_MARK = r"\u0001"
# Continues from the last match over strings and other text to the next number. A number that breaks the rules of JSON is
# left as it is, so the parse rejects it.
_NEXT_NUMBER = (r'\G([^"0-9-]*+(?:"[^"\\]*+(?:\\.[^"\\]*+)*+"[^"0-9-]*+)*+)'
                r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?=\s*[,}\]])")
_MARKED = r'"\\u0001([^"]*+)"|\x01'
# A value that may hold numbers: a number itself, an array or an object. Most messages have none.
_NESTED_OR_NUMBER = r'"\s*+:\s*+[-0-9{\[]'

STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END = "_end_of_text"


def mark_numbers(text: Column | str) -> Column:
    """JSON text with each number outside strings turned into a marked text."""
    return F.regexp_replace(text, _NEXT_NUMBER, '$1"' + _ESCAPED_MARK.replace("\\", "\\\\") + '$2"')


def as_written(text: Column) -> Column:
    """``text``, a parsed value or JSON text, with its numbers as they were written before :func:`mark_numbers`."""
    return F.regexp_replace(text, _MARKED, "$1")


def is_number(value: Column) -> Column:
    """Whether a value parsed from marked text was a number."""
    return F.startswith(value, F.lit(MARK))


def strict_objects(rows: DataFrame, text: Column, fields: list[str]) -> DataFrame:
    """``rows`` with ``_is_object``, whether ``text`` is valid UTF-8 that holds one JSON object and nothing else, and ``fields``.

    The fields are texts as written, null where the text is no such object. Spark's own parser stops at the end of the first
    value, so the text is read as the first of two array elements. The second one is only found if the first was complete
    and nothing followed it. Each text is parsed once: the explode keeps later filters from repeating the parse.
    """
    has_numbers = text.rlike(_NESTED_OR_NUMBER)
    marked = F.when(has_numbers, mark_numbers(text)).otherwise(text)
    schema = "array<struct<" + ", ".join(f"`{f}`: string" for f in [*fields, _END]) + ">>"
    elements = F.from_json(F.concat(F.lit("["), marked, F.lit(f',{{"{_END}":"1"}}]')), schema, STRICT)
    parsed = rows.select("*", F.explode(F.array(F.struct(
        has_numbers.alias("numbers"), F.is_valid_utf8(text).alias("valid"), elements.alias("elements")))).alias("_json"))
    elements = F.col("_json.elements")
    first = F.get(elements, 0)
    one_object = (F.col("_json.valid") & (F.size(elements) == 2) & first.isNotNull()
                  & (F.get(elements, 1).getField(_END) == "1"))
    judged = parsed.withColumn("_is_object", F.coalesce(one_object, F.lit(False)))
    written = [F.when(F.col("_json.numbers"), as_written(first.getField(f))).otherwise(first.getField(f)) for f in fields]
    return judged.select(*rows.columns, "_is_object",
                         *[F.when(F.col("_is_object"), value).alias(f) for f, value in zip(fields, written)])


def json_object(text: Column | str) -> Column:
    """JSON object text as ``map<string, variant>``; null when the text is not an object."""
    return F.from_json(text, OBJECT_MAP)


def json_array(text: Column | str) -> Column:
    """JSON array text as an array of element texts; null when the text is not an array."""
    return F.from_json(text, "array<string>")


def variant_kind(value: Column) -> Column:
    """The variant's type name, such as ``STRING``, ``BOOLEAN``, ``VOID`` (JSON null) or ``OBJECT<...>``."""
    return F.schema_of_variant(value)


def json_text_map(text: Column | str) -> Column:
    """JSON object text as ``map<string, string>``: strings unquoted, other values as their JSON text."""
    return F.from_json(text, "map<string,string>")


def field_or_blank(obj: Column, key: str) -> Column:
    """The value of ``key`` in a ``map<string, string>`` as written; an absent key gives ``''``, an explicit null null."""
    return F.when(obj.isNull() | ~F.map_contains_key(obj, F.lit(key)), F.lit("")).otherwise(as_written(obj.getItem(key)))


def python_scalar_text(value: Column, text: Column) -> Column:
    """A value printed the way a Python ``str`` prints it.

    null, true and false print as ``None``, ``True`` and ``False``; anything else as ``text``, its text or JSON text.
    """
    kind = variant_kind(value)
    return (F.when(value.isNull() | (kind == "VOID"), F.lit("None"))
            .when(kind == "BOOLEAN", F.when(value.cast("boolean"), F.lit("True")).otherwise(F.lit("False")))
            .otherwise(text))


def format_pairs(obj: Column, texts: Column) -> Column:
    """``key:value`` pairs of a JSON object joined by ``', '`` in document order.

    ``obj`` is the object as ``map<string, variant>`` and ``texts`` the same object as ``map<string, string>``.
    """
    def pair(entry: Column) -> Column:
        key = entry.getField("key")
        return F.concat(key, F.lit(":"), python_scalar_text(entry.getField("value"), F.element_at(texts, key)))

    return F.array_join(F.transform(F.map_entries(obj), pair), ", ")
