"""Parsing of JSON scoring requests and formatting of JSON responses.

A request body is one object or a non-empty array of objects with the keys ``price``, ``brand`` and ``category``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.functions.arrays import collect_ordered
from cartlens.functions.text import parse_decimal_number

# The price is read as a variant to distinguish a JSON number from a quoted numeric string.
_ITEM_LISTS_SCHEMA = (
    "array<array<struct<price variant, brand string, category string>>>"
)
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate by ``request_id``. Redelivered requests are identical, so any copy can be kept."""
    return requests.dropDuplicates(["request_id"])


def _with_items(requests: DataFrame) -> DataFrame:
    """Parse the body into ``items``, which is null unless the body is an object or a non-empty array of objects."""
    is_object = F.col("body").rlike(r"\A\s*\{")
    body_array = F.when(is_object, F.concat(F.lit("["), "body", F.lit("]"))).otherwise(
        F.col("body")
    )
    # Spark stops parsing after the first JSON value. The sentinel is reached only if the body has no trailing content.
    sentinel = F.xxhash64("body").cast("string")
    wrapped = F.concat(
        F.lit("["), body_array, F.lit(',[{"brand":"'), sentinel, F.lit('"}]]')
    )
    # from_json tolerates some syntax errors inside a field, whereas json_array_length rejects them.
    parsed = F.when(
        F.json_array_length(wrapped) == 2,
        F.from_json(wrapped, _ITEM_LISTS_SCHEMA, _STRICT_JSON_OPTIONS),
    )

    items = F.get("_lists", 0)
    sentinel_item = F.get(F.get("_lists", 1), 0)
    is_valid = (
        (sentinel_item["brand"] == sentinel)
        & F.when(is_object, F.size(items) == 1).otherwise(F.size(items) > 0)
        & F.forall(items, lambda item: item.isNotNull())
    )
    return requests.withColumn("_lists", parsed).withColumn(
        "items", F.when(is_valid, items)
    )


def parse_bodies(requests: DataFrame) -> DataFrame:
    """Explode each body into one row per item, with ``item_no``, ``status``, ``price``, ``brand`` and ``category``.

    ``status`` is ``ok`` or ``bad_price``. An invalid body produces a single ``bad_body`` row.
    """
    passthrough_columns = [name for name in requests.columns if name != "body"]
    items = _with_items(requests).select(
        *passthrough_columns, F.posexplode_outer("items").alias("item_no", "item")
    )
    with_price = items.withColumn("price", F.to_json("item.price")).withColumn(
        "price", parse_decimal_number("price")
    )
    status = (
        F.when(F.isnull("item_no"), "bad_body")
        .when(F.isnull("price"), "bad_price")
        .otherwise("ok")
    )
    return with_price.select(
        *passthrough_columns,
        F.coalesce("item_no", F.lit(0)).alias("item_no"),
        status.alias("status"),
        "price",
        "item.brand",
        "item.category",
    )


def format_responses(items: DataFrame) -> DataFrame:
    """Aggregate item statuses and predictions into one ``status`` and ``response`` per request.

    A request's items were exploded from a single row, which bounds the size of the collected list.
    """
    aggregated = items.groupBy("request_id").agg(
        F.coalesce(F.min(F.nullif("status", F.lit("ok"))), F.lit("ok")).alias("status"),
        collect_ordered("prediction", "item_no").alias("predictions"),
    )
    response = F.when(F.col("status") == "ok", F.to_json(F.struct("predictions")))
    return aggregated.select("request_id", "status", response.alias("response"))
