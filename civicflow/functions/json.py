"""JSON helpers over Spark's VARIANT type.

Documents are parsed once with ``try_parse_json`` and every field is read from
the binary variant. All helpers return Columns and stay inside the JVM, except
``python_json_md5`` which reproduces a Python serialisation for content hashes.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_WS = "[ \\t\\n\\r]*"


def _path(alias: str) -> str:
    """JSON path for a dotted alias such as ``event.payload.type``."""
    return "$" + "".join(f"['{part}']" for part in alias.split("."))


def parse_any(body: Column) -> Column:
    """Variant of a JSON text, or null when it is not exactly one JSON value.

    ``try_parse_json`` rejects syntax errors and repeated field names but stops after
    the first value. The text is therefore parsed as a field of an object whose
    other field, named by the text's digest, must follow it. The parsed text is bound to
    a name, because a condition that mentions it again would parse it again.
    """
    mark = F.md5(body.cast("binary"))
    held = F.try_variant_get(F.try_parse_json(F.concat(F.lit('{"v":'), body, F.lit(',"'), mark, F.lit('":1}'))),
                             "$", "map<string,variant>")
    whole = F.transform(F.array(F.struct(mark.alias("mark"), held.alias("held"))), lambda x: F.when(
        (F.size(x.held) == 2) & F.map_contains_key(x.held, x.mark), F.try_element_at(x.held, F.lit("v"))))
    return whole[0]


def is_object_text(body: Column) -> Column:
    """True when the first non-blank character opens an object."""
    return body.rlike("^" + _WS + "\\{")


def parse_object(body: Column) -> Column:
    """Variant of a body that is a valid JSON object, else null."""
    return parse_any(F.when(is_object_text(body), body))


def once(value: Column) -> Column:
    """``value`` as a column that is computed once per row. Spark copies a plain column
    into every later filter and parses documents again there; it never does so with
    the output of a generator."""
    return F.explode(F.array(value))


def body_reason(body: Column) -> Column:
    """'invalid_json', 'not_object', or null for a valid JSON object."""
    v = parse_any(body)
    return (F.when(v.isNull(), F.lit("invalid_json"))
            .when(~is_object_text(body), F.lit("not_object")))


def get(v: Column, alias: str, kind: str = "string") -> Column:
    """Value at a dotted alias cast to ``kind``; null when missing, JSON null or uncastable."""
    return F.try_variant_get(v, _path(alias), kind)


def get_variant(v: Column, alias: str) -> Column:
    """Variant at a dotted alias. SQL null when the path is missing; a JSON null
    stays a (non-null) variant null, so presence can be tested."""
    return F.try_variant_get(v, _path(alias), "variant")


def fields(v: Column) -> Column:
    """Top-level fields of an object variant as ``map<string, variant>``."""
    return F.try_variant_get(v, "$", "map<string,variant>")


def kind_of(x: Column, schema: Column) -> Column:
    """JSON kind from a variant and its ``schema_of_variant`` text: string,
    integer, number, boolean, null, object or array.

    Integers parse to integral types; a literal with a fraction or exponent parses
    to a decimal or double. A decimal of more than 18 digits without scale is an
    integer too large for BIGINT.
    """
    s = schema
    return (F.when(x.isNull(), F.lit(None))
            .when(s == "VOID", F.lit("null"))
            .when(s == "STRING", F.lit("string"))
            .when(s == "BOOLEAN", F.lit("boolean"))
            .when(s.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), F.lit("integer"))
            .when(s.startswith("OBJECT"), F.lit("object"))
            .when(s.startswith("ARRAY"), F.lit("array"))
            .when(s.rlike("^DECIMAL\\((19|[2-9][0-9]),0\\)$"), F.lit("integer"))
            .otherwise(F.lit("number")))


def kind(x: Column) -> Column:
    """JSON kind of a variant value (see ``kind_of``)."""
    return kind_of(x, F.schema_of_variant(x))


def python_text_of(x: Column, k: Column, s: Column) -> Column:
    """Text a value becomes under Python's ``str``, from the variant ``x``, its
    kind ``k`` and its string cast ``s``: strings as is, integers in decimal,
    booleans as True/False, null as None, floats with a fraction part."""
    return (F.when(k == "null", F.lit("None"))
            .when(k == "boolean", F.when(s == "true", F.lit("True")).otherwise(F.lit("False")))
            .when((k == "number") & ~s.contains(".") & ~s.rlike("[eE]"), F.concat(s, F.lit(".0")))
            .when(k.isin("object", "array"), F.to_json(x))
            .otherwise(s))


def truthy_of(x: Column, k: Column, s: Column) -> Column:
    """Python truthiness (null, "", 0, false, [] and {} are falsy), from parts as
    in ``python_text_of``."""
    return (F.when(x.isNull() | (k == "null"), F.lit(False))
            .when(k == "string", s != "")
            .when(k == "boolean", s == "true")
            .when(k.isin("integer", "number"), s.try_cast("double") != 0)
            .when(k.isin("object", "array"), ~F.to_json(x).isin("{}", "[]"))
            .otherwise(F.lit(True)))


def value_parts(x: Column):
    """(kind, string cast) of a variant value, for ``python_text_of``/``truthy_of``."""
    return kind(x), F.try_variant_get(x, "$", "string")


def json_string(s: Column) -> Column:
    """A string column rendered as a JSON string literal, quotes and escapes included."""
    return F.regexp_extract(F.to_json(F.array(s)), "^\\[(.*)\\]$", 1)


#: A number that was written with an exponent or is too long for a decimal: only such
#: ones appear with an exponent or a fraction of .0 in the text of a variant.
_FLOATS = "(^|[:,\\[])-?[0-9]+\\.([0-9]+E|0([,}\\]]|$))"


def canonical(v: Column) -> Column:
    """Canonical JSON text of a variant: fields sorted, no blanks, numbers by value.
    Two texts are equal as JSON values exactly when their canonical forms are equal."""
    text = F.to_json(v)
    return F.coalesce(_plain_numbers(F.when(text.rlike(_FLOATS), text)), text)


def _plain_numbers_udf():
    """Built inside a closure, like ``python_json_md5``."""

    def plain_numbers(texts: pd.Series) -> pd.Series:
        if texts.isna().all():
            return texts
        import re
        from decimal import Decimal
        tokens = re.compile(r'"(?:[^"\\]|\\.)*"|-?[0-9]+\.[0-9]+(?:E-?[0-9]+)?')

        def plain(match):
            token = match[0]
            if token[0] == '"':
                return token
            value = Decimal(token)
            if abs(value.adjusted()) > 37:
                return token
            text = format(value, "f")
            text = text.rstrip("0").rstrip(".") if "." in text else text
            return "0" if text == "-0" else text

        return texts.map(lambda text: None if text is None else tokens.sub(plain, text))

    return F.pandas_udf(plain_numbers, T.StringType())


_plain_numbers = _plain_numbers_udf()


def _python_json_md5_udf():
    """Builds the UDF inside a closure so it is shipped to executors by value and
    does not require this package to be installed there."""

    def md5_of_python_json(bodies: pd.Series) -> pd.Series:
        import hashlib
        import json

        def one(text):
            if text is None:
                return None
            dumped = json.dumps(json.loads(text), sort_keys=True)
            return hashlib.md5(dumped.encode("utf-8")).hexdigest()

        return bodies.map(one)

    return F.pandas_udf(md5_of_python_json, T.StringType())


python_json_md5 = _python_json_md5_udf()
python_json_md5.__doc__ = """MD5 hex digest of ``json.dumps(doc, sort_keys=True)`` for each JSON text.

This is the content hash that keys documents without any identifier: keys
sorted at every level, ``", "`` and ``": "`` separators, non-ASCII escaped as
``\\uXXXX``. Pass null for rows that do not need a hash; they cost nothing."""
