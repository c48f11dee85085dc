"""Parse and validate labels from the recorded JSON replies of an external classifier."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersight.complaints.taxonomy import CATEGORY_IDS, UNCATEGORIZED
from ordersight.operators.joins import lookup

# Variants preserve a value's JSON type, which a typed field would coerce. However, they round very long integers
# to doubles, so the categories are also parsed as strings.
_ENVELOPE_SCHEMA = "array<struct<results: array<struct<order_id: variant, category_id: variant>>, seal: string>>"
_RAW_CATEGORY_SCHEMA = "results array<struct<category_id: string>>"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxNumLen": str(2**31 - 1),
}


def _is_valid_answer(answer: Column, written: Column) -> Column:
    category = answer["category_id"]
    variant_type = F.schema_of_variant(category)
    as_bigint = category.try_cast("bigint")
    is_integer = (
        F.when(variant_type == "STRING", written.rlike(r"\A[0-9]+\z"))
        .when(written.rlike(r"\A-?[0-9]+\z"), True)
        .when(
            variant_type.startswith("DECIMAL"),
            category.cast("string") == as_bigint.cast("string"),
        )
        .when(variant_type == "DOUBLE", category.try_cast("double") == as_bigint)
    )
    return (
        (F.schema_of_variant(answer["order_id"]) == "STRING") & is_integer
    ).eqNullSafe(True)


def _cast_answer(answer: Column) -> Column:
    return F.struct(
        answer["order_id"].cast("string").alias("order_id"),
        answer["category_id"].try_cast("bigint").alias("category"),
    )


def parse_replies(calls: DataFrame) -> DataFrame:
    """Replace ``reply`` with a parsed ``answers`` array, which is null if the reply is malformed.

    A well-formed reply is one strict JSON object whose ``results`` all have a string ``order_id`` and a
    ``category_id`` that is an integer of any length, a whole number like ``3.0`` within 64 bits, or a string of
    digits. For duplicate keys, the last value is used. One invalid element invalidates the entire reply.
    """
    # from_json ignores anything after the first value. To detect trailing content, wrap the reply in an array
    # followed by a sentinel element. The sentinel holds the reply's own hash, so trailing text cannot forge it.
    checksum = F.sha2("reply", 256)
    wrapped_json = F.concat(
        F.lit("["), "reply", F.lit(', {"seal": "'), checksum, F.lit('"}]')
    )
    envelope = F.col("envelope")
    results = F.get(envelope, 0)["results"]
    raw_categories = F.from_json("reply", _RAW_CATEGORY_SCHEMA, _STRICT_JSON_OPTIONS)[
        "results"
    ]["category_id"]
    all_valid = ~F.array_contains(
        F.zip_with(results, raw_categories, _is_valid_answer), False
    )
    is_well_formed = (F.get(envelope, 1)["seal"] == checksum) & all_valid
    return (
        calls.withColumn(
            "envelope",
            F.from_json(wrapped_json, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS),
        )
        .withColumn(
            "answers", F.when(is_well_formed, F.transform(results, _cast_answer))
        )
        .drop("reply", "envelope")
    )


def validate_labels(parsed_calls: DataFrame) -> DataFrame:
    """Return exactly one label and ``verdict`` for each order requested in a batch.

    Expects the materialized output of :func:`parse_replies`. Uses the first well-formed call of each batch and,
    within it, the last answer for each order. The verdict is ``failed`` if there is no such call, ``missing`` if
    the order has no answer, ``out_of_range`` if the answer is not a valid category, and ``ok`` otherwise. Any
    verdict other than ``ok`` leaves the review uncategorized.
    """
    valid_calls = parsed_calls.where(F.isnotnull("answers"))
    first_valid_calls = valid_calls.groupBy("batch_id").agg(
        F.min_by("answers", "call_id").alias("answers")
    )
    last_answers = (
        first_valid_calls.select(
            "batch_id", F.posexplode("answers").alias("place", "answer")
        )
        .groupBy("batch_id", "answer.order_id")
        .agg(
            F.max_by("answer.category", "place").alias("category"),
            F.lit(True).alias("answered"),
        )
    )
    batch_status = parsed_calls.groupBy("batch_id").agg(
        F.bool_or(F.isnotnull("answers")).alias("replied")
    )
    requested_orders = (
        parsed_calls.select("batch_id", F.explode("order_ids").alias("order_id"))
        .dropna()
        .distinct()
    )

    in_range = F.col("category").isin(*CATEGORY_IDS)
    verdict = (
        F.when(~F.col("replied"), "failed")
        .when(F.isnull("answered"), "missing")
        .when(in_range, "ok")
        .otherwise("out_of_range")
    )
    return (
        lookup(
            requested_orders.join(last_answers, ["batch_id", "order_id"], "left"),
            batch_status,
            "batch_id",
        )
        .withColumns(
            {
                "category_id": F.when(in_range, F.col("category")).otherwise(
                    UNCATEGORIZED
                ),
                "verdict": verdict,
            }
        )
        .select("batch_id", "order_id", "category_id", "verdict")
    )


def reply_report(parsed_calls: DataFrame, labels: DataFrame) -> DataFrame:
    """Return a single row with counts of calls, malformed calls, requested reviews and uncategorized reviews."""
    call_counts = F.struct(
        F.count("*").alias("n_calls"),
        F.count_if(F.isnull("answers")).alias("n_malformed_calls"),
    )
    review_counts = labels.selectExpr(
        "count(*) AS n_reviews", "count_if(verdict != 'ok') AS n_uncategorized"
    )
    return review_counts.withColumn(
        "calls", parsed_calls.agg(call_counts).scalar()
    ).select("calls.*", *review_counts.columns)


def get_latest_batch_labels(labels: DataFrame) -> DataFrame:
    """Return each order's label from the latest batch that requested it."""
    return labels.groupBy("order_id").agg(
        F.max_by("category_id", "batch_id").alias("category_id")
    )
