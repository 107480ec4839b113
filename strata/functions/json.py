"""JSON field access on raw text, with exact JSON type checks.

Raw payloads are parsed once into Spark's ``VARIANT`` type (``try_parse_json``),
after which any number of fields can be read from the binary encoding without
re-parsing. Unlike ``from_json`` with a fixed schema, a mistyped field (an id
given as text, say) does not blank the other fields of the record, and the
JSON type of every value stays visible, so "absent", "null" and "present but of
the wrong type" can be told apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.util import as_col

_OBJECT_START = r"^\s*\{"


def _parsed(text: Column, name: str) -> Column:
    """An array of one struct that holds the parse of ``text`` as ``name``.

    Spark's parser stops after the first value and ignores what follows, so the text is
    parsed as the first element of an array that ends with the text's hash. Text after the
    value breaks that array or moves the hash, and the parse is null. A lambda holds the
    parsed array, which is therefore made once.
    """
    _keep_last_of_repeated_keys()
    end = F.xxhash64(text)
    array = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), end.cast("string"), F.lit("]")))
    whole = lambda v: F.when(F.try_variant_get(v, "$[1]", "bigint") == end, F.variant_get(v, "$[0]", "variant"))
    return F.transform(F.array(array), lambda v: F.struct(whole(v).alias(name)))


def _keep_last_of_repeated_keys() -> None:
    """A key may stand in an object more than once, and its last value counts. Spark has a
    session setting for this, off by default, which it reads when it plans a query."""
    session = SparkSession.getActiveSession()
    if session is not None:
        session.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse(text) -> Column:
    """Parse JSON text to a VARIANT; text that isn't one whole JSON value gives null."""
    return _parsed(as_col(text), "value").getItem(0)["value"]


def with_parsed(df: DataFrame, text: str, name: str) -> DataFrame:
    """``df`` plus column ``name``: the VARIANT parse of column ``text``, computed
    once per row.

    Spark's optimizer copies deterministic expressions into pushed-down and
    inferred filters (a join's "key is not null", an explode's "array not
    empty"), which would parse the same text several times. A value produced
    by a generator cannot be copied below it, so every later filter and
    projection reads the one parsed value.
    """
    return df.select("*", F.inline_outer(_parsed(F.col(text), name)))


def with_fields(df: DataFrame, text: str, fields: str, name: str) -> DataFrame:
    """``df`` plus the struct column ``name``: these top-level ``fields`` of the JSON object
    in column ``text``, typed as given and read in one pass; null when the text isn't an object.

    A field is null when it is absent, null or not castable. One of type VARIANT is null only
    when absent, and can be asked further with the path ``$``. As in :func:`with_parsed`, a
    generator makes sure that each text is parsed once."""
    read = lambda row: F.struct(F.try_variant_get(row["value"], "$", f"struct<{fields}>").alias(name))
    return df.select("*", F.inline_outer(F.transform(_parsed(F.col(text), "value"), read)))


def is_object(text, parsed) -> Column:
    """True when ``text`` is valid JSON whose top-level value is an object."""
    return as_col(parsed).isNotNull() & F.coalesce(as_col(text).rlike(_OBJECT_START), F.lit(False))


def field(parsed, path: str) -> Column:
    """The VARIANT at a JSON path (``$.a.b``): SQL null when the key is absent,
    a variant null when the JSON value is ``null``."""
    return F.variant_get(as_col(parsed), path, "variant")


def has_key(parsed, path: str) -> Column:
    """The key exists, whatever its value (``null`` included)."""
    return field(parsed, path).isNotNull()


def is_null_value(parsed, path: str) -> Column:
    """The key exists and holds JSON ``null``."""
    v = field(parsed, path)
    return v.isNotNull() & F.is_variant_null(v)


def is_absent_or_null(parsed, path: str) -> Column:
    v = field(parsed, path)
    return v.isNull() | F.is_variant_null(v)


def is_integer(parsed, path: str) -> Column:
    """The value is a JSON integer that fits a BIGINT (not text, float or boolean)."""
    return F.coalesce(F.schema_of_variant(field(parsed, path)) == F.lit("BIGINT"), F.lit(False))


def integer_or_null(parsed, path: str) -> Column:
    """The value as BIGINT when it is a JSON integer, else null."""
    return F.when(is_integer(parsed, path), F.try_variant_get(as_col(parsed), path, "bigint"))


def get(parsed, path: str, data_type: str) -> Column:
    """The value cast to ``data_type``; null when absent, null or not castable."""
    return F.try_variant_get(as_col(parsed), path, data_type)


def elements(parsed, path: str) -> Column:
    """The array at ``path`` as ``array<variant>``; null when absent or not an array."""
    return F.try_variant_get(as_col(parsed), path, "array<variant>")


def default_if_absent(parsed, path: str, data_type: str, default) -> Column:
    """The value at ``path``, or ``default`` when the key is absent; an explicit
    JSON ``null`` stays null."""
    return F.when(has_key(parsed, path), get(parsed, path, data_type)).otherwise(F.lit(default))
