"""JSON and semi-structured (VARIANT) expressions.

Records are kept as Spark ``VARIANT`` values so that a key that is absent can
be told apart from a key holding JSON ``null``: a missing path reads as SQL
null, while a JSON null reads as a variant null.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from navstream.functions.rows import settle

# A sentinel appended after the candidate text.  ``try_parse_json`` stops at
# the end of the first JSON value and ignores what follows, so a line is one
# JSON value exactly when "[<line>,<sentinel>]" parses to a two-element array
# whose second element is the sentinel.
_SENTINEL = "\u0001navstream-end\u0001"
_SENTINEL_JSON = '"\\u0001navstream-end\\u0001"'

# Variant type names that denote a JSON integer literal.
_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")
_NUMBER_TYPE = r"^(?:BIGINT|INT|SMALLINT|TINYINT|DECIMAL|DOUBLE|FLOAT)"


# Text that can hold one JSON value starts, after JSON white space, with one of these.
_JSON_START = r'^[ \t\r\n]*([{\["\-0-9]|true|false|null)'


# Strings, structure and other values of JSON text.
_JSON_SIGN = r'"(?:[^"\\]|\\.)*+"|[{}\[\]:]|[^\s{}\[\]:,"]+'


REPEATED_KEYS = "spark.sql.variant.allowDuplicateKeys"


@contextmanager
def repeated_keys(spark: SparkSession) -> Iterator[None]:
    """DataFrames made in this context parse an object with a repeated key, and keep its last value."""
    before = spark.conf.get(REPEATED_KEYS)
    spark.conf.set(REPEATED_KEYS, "true")
    try:
        yield
    finally:
        spark.conf.set(REPEATED_KEYS, before)


def wrapped_json(text: Column) -> Column:
    """Parse ``[<text>,<sentinel>]``; see :func:`single_value`.

    Text that cannot start a JSON value is not parsed at all, which keeps
    plain-text lines away from the parser's failure path.
    """
    parsed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("," + _SENTINEL_JSON + "]")))
    return F.when(text.rlike(_JSON_START), parsed)


def single_value(wrapped: Column) -> Column:
    """The value of text that holds exactly one JSON value, from its :func:`wrapped_json` parse.

    Trailing text after the value, malformed input and an empty string all
    give SQL null.
    """
    whole = (F.try_variant_get(wrapped, "$[1]", "string") == F.lit(_SENTINEL)) & F.try_variant_get(
        wrapped, "$[2]", "variant"
    ).isNull()
    return F.when(whole, F.try_variant_get(wrapped, "$[0]", "variant"))


def with_single_json(df: DataFrame, text: str, out: str) -> DataFrame:
    """Add ``out``: the JSON value held by column ``text``, parsed once per row (null when it is not one value).

    The parse is settled (see :mod:`navstream.functions.rows`), so filters on
    anything derived from ``out`` never repeat it.
    """
    keep = df.columns
    with repeated_keys(df.sparkSession):
        staged = settle(df, keep, [wrapped_json(F.col(text)).alias("_wrapped")])
    return settle(staged, keep, [single_value(F.col("_wrapped")).alias(out)])


def field(value: Column, key: str) -> Column:
    """The variant at ``$.key``; SQL null when the key is absent or value is no object."""
    return F.try_variant_get(value, _path(key), "variant")


def _path(key: str) -> str:
    escaped = key.replace("\\", "\\\\").replace("'", "\\'")
    return "$['" + escaped + "']"


def variant_type(value: Column) -> Column:
    """The variant's own type name (BIGINT, STRING, OBJECT<...>, VOID for JSON null)."""
    return F.schema_of_variant(value)


def looks_like_object(text: Column) -> Column:
    """True when JSON text starts (after JSON white space) with an opening brace.

    For text that parses as one JSON value this tells objects apart without
    building the value's schema.
    """
    return text.rlike("^[ \\t\\r\\n]*[{]")


def looks_like_string(text: Column) -> Column:
    return text.rlike('^[ \\t\\r\\n]*"')


def string_field(value: Column, key: str) -> Column:
    """The key's value when it is a JSON string, else null."""
    f = field(value, key)
    return F.when(variant_type(f) == "STRING", F.try_variant_get(f, "$", "string"))


def integer_field(value: Column, key: str) -> Column:
    """The key's value when it is a JSON integer within BIGINT, else null.

    Strings, fractions, exponent numbers and booleans give null.
    """
    f = field(value, key)
    return F.when(variant_type(f).isin(*_INTEGER_TYPES), F.try_variant_get(f, "$", "bigint"))


def scalar_text_field(value: Column, key: str, *, booleans: bool = False) -> Column:
    """The key's value as text when it is a JSON string (unquoted) or number.

    With ``booleans`` a JSON boolean gives ``true`` or ``false``; otherwise
    booleans, arrays, objects, JSON null and absent keys give null.
    """
    f = field(value, key)
    t = variant_type(f)
    ok = (t == "STRING") | is_number_type(t)
    if booleans:
        ok = ok | (t == "BOOLEAN")
    return F.when(ok, F.try_variant_get(f, "$", "string"))


def is_number_type(t: Column) -> Column:
    """True for the type names of numbers; ``t``, which is costly to find out, is used once."""
    return t.rlike(_NUMBER_TYPE)


def text_field(value: Column, key: str) -> Column:
    """The key's value as text: strings unquoted, other values as their JSON text; absent or null gives null."""
    return F.try_variant_get(value, _path(key), "string")


def _written_value(source: Column, key: str) -> Column:
    """What follows the last ``key`` of the outermost object in JSON text ``source``, when it is neither string nor nested.

    The text is read sign by sign; ``at`` is the depth and ``last`` the latest sign at depth one.
    """
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("last"), F.lit(False).alias("named"), F.lit("").alias("found"))

    def read(state: Column, sign: Column) -> Column:
        outer = state["at"] == 1
        opens, closes = sign.isin("{", "["), sign.isin("}", "]")
        names = outer & (sign == ":") & (state["last"] == F.lit(f'"{key}"'))
        return F.struct(
            (state["at"] + F.when(opens, 1).when(closes, -1).otherwise(0)).alias("at"),
            F.when(outer, sign).otherwise(state["last"]).alias("last"),
            names.alias("named"),
            F.when(state["named"], sign).otherwise(state["found"]).alias("found"),
        )

    signs = F.regexp_extract_all(source, F.lit(_JSON_SIGN), F.lit(0))
    return F.aggregate(signs, start, read, lambda state: state["found"])


def source_text_field(value: Column, key: str, source: Column) -> Column:
    """Like :func:`text_field`, with a number as it is written in ``source``, the JSON text of ``value``.

    Parsing keeps a number's value but not its form (1.50 becomes 1.5).
    """
    f, written = field(value, key), _written_value(source, key)
    same = written.try_cast("double") == F.try_variant_get(f, "$", "double")
    return F.coalesce(F.when(is_number_type(variant_type(f)), F.when(same, written)), text_field(value, key))


def has_key(value: Column, key: str) -> Column:
    """True when the object has the key, whatever its value (JSON null included)."""
    return field(value, key).isNotNull()
