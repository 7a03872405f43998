"""Strict parsing of untrusted JSON.

Fields are parsed as variants, which preserve their JSON type. The conversion functions return the typed value, or
null on a type mismatch, which avoids both accidental coercion and cast errors.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType, VariantType

from shelfsight.schemas import STRING, LONG, table_schema

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}
JSON_TOKEN_PATTERN = r'"(?:[^"\\]++|\\.)*+"|[^"\[\]{},:]+|.'


def build_variant_schema(field_names: Iterable[str]) -> StructType:
    return table_schema(**dict.fromkeys(field_names, VariantType()))


def with_json_object(
    df: DataFrame, output_col: str, text: str, schema: StructType, **options: str
) -> DataFrame:
    """Parse column ``text`` into the struct ``output_col``, which is null unless the text is exactly one JSON object.

    Spark stops parsing after the first value and ignores trailing content. To detect it, the text is wrapped in an
    envelope ending in a checksum of the text, which the parser only reaches if there is no trailing content.
    For duplicate keys, the last value is used. Allowing them in nested values requires a session config, which this
    function enables as a side effect.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    checksum = F.xxhash64(text)
    envelope = F.concat(
        F.lit('{"items":['),
        text,
        F.lit('],"seal":'),
        checksum.cast("string"),
        F.lit("}"),
    )
    parsed = F.from_json(
        envelope,
        table_schema(items=ArrayType(schema), seal=LONG, damage=STRING),
        STRICT_JSON_OPTIONS | options,
    )
    result = F.col(output_col)
    is_valid = (
        result["damage"].isNull()
        & (result["seal"] == checksum)
        & (F.size(result["items"]) == 1)
    )
    # The explode blocks predicate pushdown, so the JSON is parsed once no matter how many filters use its fields.
    return df.withColumn(output_col, F.explode(F.array(parsed))).withColumn(
        output_col, F.when(is_valid, F.get(result["items"], 0))
    )


def nullify_json_null(value: Column) -> Column:
    """Convert JSON ``null`` to SQL null, so it is treated like a missing field."""
    return F.when(~F.is_variant_null(value), value)


def _is_number(value: Column) -> Column:
    return F.schema_of_variant(value).rlike("^(?:BIGINT|DECIMAL|DOUBLE)")


def as_text(value: Column) -> Column:
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def parse_string_array(value: Column) -> Column:
    """Convert to a string array, replacing non-string elements with null."""
    return F.transform(value.try_cast("array<variant>"), as_text)


def as_texts(value: Column) -> Column:
    """Convert to a string array, or return null if any element is not a string."""
    strings = value.try_cast("array<string>")
    is_string_array = F.schema_of_variant(value).isin("ARRAY<STRING>", "ARRAY<VOID>")
    return F.when(
        is_string_array & F.forall(strings, lambda text: text.isNotNull()), strings
    )


def as_whole(value: Column) -> Column:
    """Convert to a 64-bit integer. Accepts ``3.0`` and ``"3"``, but rejects prices such as ``"150.000"``."""
    number = value.try_cast("double")
    from_double = F.when(
        number == F.rint(number), number.try_cast("decimal(19,0)").try_cast("bigint")
    )
    from_digits = F.regexp_extract(
        value.try_cast("string"), r"\A[+-]?[0-9]+\z", 0
    ).try_cast("bigint")
    return F.when(F.schema_of_variant(value) == "DOUBLE", from_double).otherwise(
        from_digits
    )


def as_real(value: Column) -> Column:
    """Convert a number or a numeric string such as ``"4.5"`` to a double."""
    numeric_text = F.regexp_extract(as_text(value), r"\A[+-]?[0-9]+(?:\.[0-9]+)?\z", 0)
    return F.when(_is_number(value), value.try_cast("double")).otherwise(
        numeric_text.try_cast("double")
    )


def as_flag(value: Column) -> Column:
    """Return false for a missing field, null, false, zero, an empty value or the string ``false``; otherwise true."""
    is_falsy = F.lower(F.to_json(value)).isin(
        "null", "false", "0", "0.0", "-0.0", '""', "[]", "{}", '"false"'
    )
    return F.coalesce(~is_falsy, F.lit(False))


def normalize_json_tokens(json_text: Column) -> Column:
    """Split a variant's JSON text into canonical tokens for comparison: ``4.0`` becomes 4 and ``true`` becomes 1."""

    def normalize_token(token: Column) -> Column:
        number = token.try_cast("double")
        integer_text = F.when(
            number == F.rint(number), number.try_cast("decimal(38,0)").cast("string")
        )
        return (
            F.when(token == "true", "1")
            .when(token == "false", "0")
            .when(
                token.rlike(r"\A-?[0-9]+[.E]"),
                F.coalesce(integer_text, number.cast("string")),
            )
            .otherwise(token)
        )

    return F.transform(
        F.regexp_extract_all(json_text, F.lit(JSON_TOKEN_PATTERN), 0), normalize_token
    )
