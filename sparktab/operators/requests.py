"""Validation of scoring-request bodies against the nine-field record.

Two ``from_json`` parses run side by side: a string map tells whether the body is a JSON
object and which keys are present and non-null; a typed struct tells whether each value has
the right JSON type (integers written without fraction or exponent and within int range;
plain JSON numbers for the floating fields). Stateless column expressions, so the same
validation serves batches and streams.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INT_FIELDS = ("Pclass", "Sex", "SibSp", "Parch", "Embarked", "FamilySize", "IsAlone")
FLOAT_FIELDS = ("Age", "Fare")
# the nine request features in model order
FIELDS = ("Pclass", "Sex", "Age", "SibSp", "Parch", "Fare", "Embarked", "FamilySize", "IsAlone")


STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def record_schema(fields=FIELDS) -> str:
    return ", ".join(f"{f} {'double' if f in FLOAT_FIELDS else 'int'}" for f in fields)


def _any(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conds)


def validate(df: DataFrame, body: str = "body", fields=FIELDS) -> DataFrame:
    """Add ``reason`` (NULL for a valid body; 'unparsable', 'missing' or 'type') and the
    nine typed values (meaningful only for valid rows)."""
    # Both parses run once per row, as the output of a generator: a filter on the outcome
    # can then not be pushed below them, where it would re-run the parses per reference.
    # Written into a list before a mark of its own, a body that is not exactly one object shows:
    # anything after its object hides the mark or moves it, and no body holds its own digest.
    mark = F.md5(F.col(body).cast("binary"))
    listed = F.concat(F.lit("["), F.col(body), F.lit(',{"end":"'), mark, F.lit('"}]'))
    parsed = df.select("*", F.inline(F.array(F.struct(
        F.from_json(listed, "array<map<string,string>>", STRICT).alias("_maps"),
        F.from_json(listed, f"array<struct<{record_schema(fields)}>>", STRICT).alias("_records")))))
    as_map, typed = F.get("_maps", F.lit(0)), F.get("_records", F.lit(0))
    is_object = ((F.size("_maps") == 2) & as_map.isNotNull()
                 & (F.get("_maps", F.lit(1)).getItem("end") == mark))
    missing = _any([~F.map_contains_key(as_map, f) | as_map.getItem(f).isNull() for f in fields])
    bad_int = [typed.getField(f).isNull() for f in fields if f in INT_FIELDS]
    # a JSON number is never NaN or infinite; those only come from quoted special strings
    bad_float = [typed.getField(f).isNull() | F.isnan(typed.getField(f))
                 | (F.abs(typed.getField(f)) == F.lit(float("inf")))
                 for f in fields if f in FLOAT_FIELDS]
    reason = (F.when(~F.coalesce(is_object, F.lit(False)), F.lit("unparsable"))
               .when(missing, F.lit("missing"))
               .when(_any(bad_int + bad_float), F.lit("type")))
    return parsed.withColumn("reason", reason) \
        .withColumns({f: typed.getField(f) for f in fields}).drop("_maps", "_records")


REQUEST_COLUMNS = ("request_id", "model_name", "model_stage", "sent_at", "received_at")


def valid_requests(df: DataFrame) -> DataFrame:
    """Valid requests with their request columns and the nine typed values."""
    checked = validate(df)
    return checked.filter(F.col("reason").isNull()).select(
        *[c for c in REQUEST_COLUMNS if c in df.columns], *FIELDS)


def rejected_requests(df: DataFrame) -> DataFrame:
    """Invalid requests with the first failing check as ``reason`` and the body unchanged."""
    checked = validate(df)
    return checked.filter(F.col("reason").isNotNull()).select(
        *[c for c in ("request_id", "received_at") if c in df.columns], "reason", "body")
