"""Strict parsing of raw feed lines against the declared schemas.

Both parsers preserve the input columns, add one typed column per schema field, and add a ``status``:
the first of ``malformed``, ``missing`` and ``invalid`` that applies, otherwise ``valid``. The typed
columns are only meaningful for valid lines. No lines are dropped.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, IntegerType, StructField

from patronage.functions.dates import parse_iso_date
from patronage.sources.schemas import CUSTOMER_SCHEMA, TRANSACTION_SCHEMA

VALID = "valid"
HEADER = "header"

REQUIRED_JSON_FIELDS = ("transaction_id", "transaction_date", "amount")
INTEGER_RANGES = {"quantity": (1, 2**31 - 1), "hour_of_day": (0, 23)}

# Spark builds variants recursively, so lines nested deeper than this must be treated as malformed.
MAX_NESTING = 1_500
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxNestingDepth": str(MAX_NESTING + 1),
    "maxNumLen": str(2**31 - 1),
    "maxStringLen": str(2**31 - 1),
}

# Spark rejects JSON keys of 50,000 characters, so long keys are truncated. The pattern matches every JSON
# string, and its groups capture everything except the tail of a long key.
_LONG_LINE_BYTES = 50_000
_JSON_CHARACTER = r"""(?:[^"\\\x00-\x1F]|\\["\\/bfnrt]|\\u\p{XDigit}{4})"""
_JSON_STRING = rf"""("{_JSON_CHARACTER}{{64}}){_JSON_CHARACTER}*+("\s*+:)|("(?:[^"\\]++|\\.)*+"?)"""

# Matches a quoted field (quotes escaped by doubling) or an unquoted one. Possessive quantifiers keep matching linear.
_CSV_FIELD = r'("[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+)'
_CSV_RECORD = r"\A" + ",".join([_CSV_FIELD] * len(CUSTOMER_SCHEMA)) + r"\z"


def repartition_lines(feed: DataFrame) -> DataFrame:
    """Repartition to avoid skew when one file holds most lines. Parsing costs far more than this shuffle."""
    return feed.repartition("line_id")


def parse_transaction_lines(feed: DataFrame) -> DataFrame:
    """Parse ``raw_line`` as a single JSON transaction object.

    Fields are read as variants first, because parsing directly to the target types would accept a
    numeric ID and could not distinguish a type mismatch from a missing field.
    """
    field_names = TRANSACTION_SCHEMA.names
    extracted_df = _with_json_object(feed, field_names).withColumns(
        {f"_{field.name}": _extract_json_field(field) for field in TRANSACTION_SCHEMA}
    )
    typed_df = extracted_df.withColumns(
        {field.name: _validate_json_field(field) for field in TRANSACTION_SCHEMA}
    )

    is_present = {
        name: (F.col(f"_{name}.kind") != "VOID") | F.isnotnull(f"_texts.{name}")
        for name in field_names
    }
    status = (
        F.when(F.isnull("_object"), "malformed")
        .when(
            reduce(or_, (~is_present[name] for name in REQUIRED_JSON_FIELDS)), "missing"
        )
        .when(
            reduce(or_, (is_present[name] & F.isnull(name) for name in field_names)),
            "invalid",
        )
        .otherwise(VALID)
    )
    return typed_df.select(*feed.columns, status.alias("status"), *field_names)


def parse_signup_lines(feed: DataFrame) -> DataFrame:
    """Parse ``raw_line`` as a single CSV customer record. Header lines get the status ``header``.

    ``from_csv`` is too permissive to detect records to quarantine: it accepts unclosed quotes and drops extra fields.
    """
    line = F.col("raw_line")
    fields = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_CSV_FIELD + ","))
    split_df = feed.withColumn("_fields", F.when(line.rlike(_CSV_RECORD), fields))
    unquoted_df = split_df.withColumns(
        {
            name: _unquote(F.get("_fields", position))
            for position, name in enumerate(CUSTOMER_SCHEMA.names)
        }
    )

    age = F.when(F.col("age").rlike(r"\A[0-9]{1,3}\z"), F.col("age").try_cast("int"))
    registration_date = parse_iso_date("registration_date")
    status = (
        F.when(F.isnull("_fields"), "malformed")
        .when(F.col("customer_id") == "customer_id", HEADER)
        .when(F.array_contains(F.array(*CUSTOMER_SCHEMA.names), ""), "missing")
        .when(age.isNull() | registration_date.isNull(), "invalid")
        .otherwise(VALID)
    )
    typed_df = unquoted_df.withColumns(
        {"status": status, "age": age, "registration_date": registration_date}
    )
    return typed_df.select(*feed.columns, "status", *CUSTOMER_SCHEMA.names)


def _with_json_object(feed: DataFrame, field_names: list[str]) -> DataFrame:
    """Add ``_object`` (fields as variants) and, for potentially nested lines, ``_texts`` (fields as strings).

    A nested value with duplicate keys cannot be parsed as a variant, so its string form is used to detect it.
    """
    raw_line, line = F.col("raw_line"), F.col("_line")
    truncated_line = F.when(
        F.octet_length(raw_line) > _LONG_LINE_BYTES,
        F.regexp_replace(raw_line, _JSON_STRING, "$1$2$3"),
    )
    string_fields = F.when(
        F.locate("{", line, 2) > 0, _parse_json_object(line, field_names, "string")
    )
    lines_df = feed.withColumn("_line", truncated_line.otherwise(raw_line))
    return lines_df.withColumns(
        {
            "_object": _parse_json_object(line, field_names, "variant"),
            "_texts": string_fields,
        }
    )


def _parse_json_object(line: Column, field_names: list[str], field_type: str) -> Column:
    """Parse the given fields into a struct, or return null if the line is not exactly one JSON object.

    Spark stops parsing after the first value and ignores trailing text. To detect it, the line is wrapped
    in an array with a sentinel as the second element. The sentinel holds the line's own hash, which the
    line cannot contain, so reading it back confirms that the parser consumed the whole line.
    """
    line_hash = F.xxhash64(line)
    wrapped_json = F.concat(
        F.lit("["), line, F.lit(',{"_seal":'), line_hash.cast("string"), F.lit("}]")
    )
    fields_ddl = ", ".join(f"{name}: {field_type}" for name in [*field_names, "_seal"])

    def unwrap_if_complete(elements: Column) -> Column:
        return F.when(
            F.get(elements, 1)["_seal"].try_cast("bigint") == line_hash,
            F.get(elements, 0),
        )

    return F.transform(
        F.array(
            F.from_json(wrapped_json, f"array<struct<{fields_ddl}>>", _STRICT_JSON)
        ),
        unwrap_if_complete,
    )[0]


def _extract_json_field(field: StructField) -> Column:
    """Return a struct of the field's source type (``kind``, ``VOID`` if missing or null) and its cast ``value``."""
    variant = F.col("_object")[field.name]
    value = variant.try_cast(
        "string" if isinstance(field.dataType, DateType) else field.dataType
    )
    scalar = F.struct(
        F.coalesce(F.schema_of_variant(variant), F.lit("VOID")).alias("kind"),
        value.alias("value"),
    )
    # Skip schema_of_variant for nested values, since it would recurse through their full depth.
    is_nested = (
        variant.try_cast("array<int>").isNotNull()
        | variant.try_cast("map<string, int>").isNotNull()
    )
    return F.when(
        is_nested, F.struct(F.lit("NESTED").alias("kind"), F.lit(None).alias("value"))
    ).otherwise(scalar)


def _validate_json_field(field: StructField) -> Column:
    """Return the ``_extract_json_field`` value in its declared type, or null if mistyped or out of range."""
    source_type = F.col(f"_{field.name}.kind")
    value = F.col(f"_{field.name}.value")
    if isinstance(field.dataType, IntegerType):
        return F.when(
            (source_type == "BIGINT") & value.between(*INTEGER_RANGES[field.name]),
            value,
        )
    if isinstance(field.dataType, DoubleType):
        is_number = source_type.isin("BIGINT", "DOUBLE") | source_type.startswith(
            "DECIMAL"
        )
        return F.when(is_number & (F.abs(value) < float("inf")), value)
    return F.when(
        source_type == "STRING",
        parse_iso_date(value) if isinstance(field.dataType, DateType) else value,
    )


def _unquote(field: Column) -> Column:
    content = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(content, F.lit('""'), F.lit('"'))
    ).otherwise(field)
