"""Parse conditions documents, the JSON parameters of the offline reports.

A document is a single JSON object whose keys may be unquoted and whose values are read as strings.
A missing or empty key disables its condition, and unknown keys are ignored. Values are only used as
column values or literals and are never interpolated into SQL.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.text import is_non_empty, tokens, parse_unsigned_int

# Used by reports when no document is provided.
DEFAULT_DOCUMENT = """{
    startDate: "2018-11-01", endDate: "2019-12-28", startAge: "20", endAge: "50",
    targetPageFlow: "1,2,3,4,5,6,7"
}"""

# Mappings from document keys to output column names.
_DATE_KEYS = {"startDate": "start_date", "endDate": "end_date"}
_AGE_KEYS = {"startAge": "start_age", "endAge": "end_age"}
_LIST_KEYS = {
    "professionals": "professionals",
    "city": "cities",
    "gender": "genders",
    "keywords": "keywords",
    "categoryIds": "category_ids",
    "targetPageFlow": "page_flow",
}
_AGE_DIGITS = 3
_JSON_OPTIONS = {
    "allowUnquotedFieldNames": "true",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


@dataclass(frozen=True)
class Conditions:
    """A report's inclusive bounds and page flow. None disables a bound; dates are strings."""

    start_date: str | None = None
    end_date: str | None = None
    start_age: int | None = None
    end_age: int | None = None
    page_flow: tuple[str, ...] = ()


# The parsed equivalent of `DEFAULT_DOCUMENT`.
DEFAULT_CONDITIONS = Conditions("2018-11-01", "2019-12-28", 20, 50, tuple("1234567"))


def parse_documents(documents: DataFrame) -> DataFrame:
    """Parse each `condition_id`'s `params_json` into `is_valid`, four bounds and six lists.

    Disabled bounds and lists are null. An age must have one to three digits.
    """
    raw_json = F.col("params_json")
    # The JSON parser ignores anything after the first value. To verify that the document is exactly
    # one value, wrap it in an array followed by a sentinel: its own hash, which it cannot contain.
    digest = F.sha2(raw_json, 256)
    wrapped_json = F.concat(
        F.lit("["), raw_json, F.lit(',{"digest":"'), digest, F.lit('"}]')
    )
    fields = ", ".join(
        f"{key} string" for key in (*_DATE_KEYS, *_AGE_KEYS, *_LIST_KEYS, "digest")
    )
    values = F.from_json(wrapped_json, f"array<struct<{fields}>>", _JSON_OPTIONS)
    parsed = documents.select(
        "condition_id", digest.alias("digest"), values.alias("values")
    )

    document = F.get("values", 0)
    ages = {
        key: parse_unsigned_int(document[key], _AGE_DIGITS).cast("int")
        for key in _AGE_KEYS
    }
    is_valid = document.isNotNull() & (F.get("values", 1)["digest"] == F.col("digest"))
    for key, age in ages.items():
        is_valid &= age.isNotNull() | ~is_non_empty(document[key])
    return parsed.select(
        "condition_id",
        F.coalesce(is_valid, F.lit(False)).alias("is_valid"),
        *(
            F.nullif(document[key], F.lit("")).alias(name)
            for key, name in _DATE_KEYS.items()
        ),
        *(ages[key].alias(name) for key, name in _AGE_KEYS.items()),
        *(_listed(document[key]).alias(name) for key, name in _LIST_KEYS.items()),
    )


def _listed(text: Column) -> Column:
    values = tokens(text)
    return F.when(F.size(values) > 0, values)


def parse_document(spark: SparkSession, document: str) -> Conditions:
    """Parse one document with the same rules as stored ones. Raise `ValueError` if invalid."""
    df = spark.sql(
        "VALUES (0, :text) AS given(condition_id, params_json)", {"text": document}
    )
    parsed = parse_documents(df).first()
    if not parsed.is_valid:
        raise ValueError(f"invalid conditions document: {document!r}")
    bounds = (parsed.start_date, parsed.end_date, parsed.start_age, parsed.end_age)
    return Conditions(*bounds, tuple(parsed.page_flow or ()))
