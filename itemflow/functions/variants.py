"""JSON item values held as Spark VARIANT.

An item line is parsed once with ``try_parse_json``; a line that is not a JSON object, is
broken, or repeats a member name gives NULL.  Each top-level member is then classified into a
*family*: ``long`` (an integer written without point or exponent), ``double`` (any other
number), ``string``, ``boolean``, ``array`` or ``struct`` (an object).  JSON null has no family.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from itemflow.functions.numbers import decimal_text_to_double, integer_text_to_long

# Text that can only parse to one JSON object starts with '{' and ends with '}', with nothing but
# white space around (two anchored checks; one pattern spanning the whole text was slower).
OBJECT_START = r"^\s*\{"
OBJECT_END = r"\}\s*$"
#: The type of an integer of 19 to 38 digits that doesn't fit 64 bits.
WIDE_INTEGER = r"^DECIMAL\((19|[23][0-9]), ?0\)$"


def parse_object(text: Column) -> Column:
    """Text -> VARIANT holding one JSON object, or NULL.

    NULL for broken JSON, a repeated member name (at any depth), a non-object value and text
    with anything but white space around the object.  The parser ignores what follows a value, so
    the text must parse both as the only element of an array and as a member of an object: no
    text but one whole value closes both brackets.
    """
    shaped = text.rlike(OBJECT_START) & text.rlike(OBJECT_END)
    alone = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))).isNotNull()
    wrapped = F.when(shaped & alone, F.concat(F.lit('{"w":'), text, F.lit("}")))
    return F.try_variant_get(F.try_parse_json(wrapped), "$.w", "variant")


def family_of(v: Column) -> Column:
    """Family name of a VARIANT value; NULL for JSON null or SQL NULL.

    A VARIANT holds an integer beyond 64 bits as a decimal without fraction digits, and shorter ones as integers.
    """
    return family_of_schema(F.schema_of_variant(v))


def family_of_schema(s: Column) -> Column:
    """Family name for what ``schema_of_variant`` says of a value."""
    return (
        F.when(s.isin("BIGINT", "INT", "SMALLINT", "TINYINT") | s.rlike(WIDE_INTEGER), F.lit("long"))
        .when(s.startswith("DECIMAL") | s.isin("DOUBLE", "FLOAT"), F.lit("double"))
        .when(s == "STRING", F.lit("string"))
        .when(s == "BOOLEAN", F.lit("boolean"))
        .when(s.startswith("ARRAY"), F.lit("array"))
        .when(s.startswith("OBJECT"), F.lit("struct"))
    )


def members_of(obj: Column) -> Column:
    """VARIANT object -> MAP<STRING, VARIANT> of its top-level members (explode it for rows)."""
    return F.try_variant_get(obj, "$", "map<string,variant>")


def member(obj: Column, name: str) -> Column:
    """One top-level member of a VARIANT object as VARIANT (JSON null stays a variant null,
    which every reader here treats as absent)."""
    if "'" in name or "\\" in name:  # a path cannot hold these
        return F.try_element_at(members_of(obj), F.lit(name))
    return F.try_variant_get(obj, f"$['{name}']", "variant")


def member_or_null(obj: Column, name: str) -> Column:
    """Like :func:`member` but JSON null becomes SQL NULL (for VARIANT output columns)."""
    v = member(obj, name)
    return F.when(~F.is_variant_null(v), v)


def variant_to_string(v: Column) -> Column:
    """The text of a JSON string value; NULL for anything else."""
    return F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string"))


def variant_to_long(v: Column) -> Column:
    """A JSON value read as bigint.

    Integer numbers as they are, fractional numbers truncated toward zero, strings holding an
    integer in ASCII digits, ``true``/``false`` as 1/0; anything else NULL.
    """
    fam = family_of(v)
    return (
        F.when(fam.isin("long", "double"), F.try_variant_get(v, "$", "bigint"))
        .when(fam == "string", integer_text_to_long(F.try_variant_get(v, "$", "string")))
        .when(fam == "boolean", F.try_variant_get(v, "$", "boolean").cast("bigint"))
    )


def variant_to_double(v: Column) -> Column:
    """A JSON value read as double: numbers, and strings holding a decimal or scientific number."""
    fam = family_of(v)
    return (
        F.when(fam.isin("long", "double"), F.try_variant_get(v, "$", "double"))
        .when(fam == "string", decimal_text_to_double(F.try_variant_get(v, "$", "string")))
    )


def json_value_text(v: Column) -> Column:
    """A member as text: a JSON string gives its text, any other value its JSON text."""
    return F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string")).otherwise(F.to_json(v))


# Pieces of JSON text without escaped quotes: strings, numbers, and anything between them.
_PIECES = r'"[^"]*+"|[-0-9][-+0-9.eE]*+|[^"0-9-]++'


def _marked(text: Column) -> Column:
    """JSON text -> VARIANT in which each number, at any depth, is a string naming its family and value.

    A parsed VARIANT no longer tells 3 from 3.0.  Strings and member names get a mark of their own (s), so
    that none is taken for a number.
    """
    unescaped = F.replace(F.replace(text, F.lit("\\\\"), F.lit("\\u005c")), F.lit('\\"'), F.lit("\\u0022"))

    def mark(piece: Column) -> Column:
        double = (piece.try_cast("double") + F.lit(0.0)).cast("string")  # adding 0 makes -0.0 equal 0.0
        return (F.when(piece.startswith('"'), F.concat(F.lit('"s'), F.substr(piece, F.lit(2))))
                .when(piece.rlike("^[-0-9].*[.eE]"), F.concat(F.lit('"d'), double, F.lit('"')))
                .when(piece == "-0", F.lit('"l0"'))
                .when(piece.rlike("^[-0-9]"), F.concat(F.lit('"l'), piece, F.lit('"')))
                .otherwise(piece))

    pieces = F.regexp_extract_all(unescaped, F.lit(_PIECES), F.lit(0))
    return F.try_parse_json(F.array_join(F.transform(pieces, mark), ""))


def canonical_text(text: Column) -> Column:
    """Text that is equal for two JSON objects exactly when they hold the same members with equal values.

    Member order and spacing do not matter; 3, 3.0 and "3" differ at any depth, 100.0 and 1e2 do not.
    """
    return F.to_json(_marked(text))


def canonical_members(text: Column) -> Column:
    """MAP of a JSON object's top-level members to the canonical text of their values."""
    texts = F.transform_values(members_of(_marked(text)), lambda _, v: F.to_json(v))
    return F.transform_keys(texts, lambda k, _: F.substr(k, F.lit(2)))
