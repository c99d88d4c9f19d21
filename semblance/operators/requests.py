"""Parse and aggregate the request log. Rows with the same ``request_id`` are duplicates of one request."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from semblance.functions.requests import extract_image_ids
from semblance.operators.joins import lookup


def parse_requests(log: DataFrame) -> DataFrame:
    """Deduplicate requests and parse each into a ``well_formed`` flag, a ``records`` count and ``image_ids``."""
    requests = (
        log.select("request_id", "caller_id", "body")
        .distinct()
        .withColumn("ids", extract_image_ids(F.col("body")))
    )
    return requests.select(
        "request_id",
        "caller_id",
        F.col("ids").isNotNull().alias("well_formed"),
        F.array_size("ids").alias("records"),
        F.array_compact("ids").alias("image_ids"),
    )


def explode_requested_ids(log: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Explode each log row into one row per distinct ``image_id`` in its body. Malformed bodies produce no rows."""
    requested_ids = log.select(
        *extra_columns,
        F.explode(F.array_distinct(extract_image_ids(F.col("body")))).alias("image_id")
    )
    return requested_ids.filter(F.col("image_id").isNotNull())


def requests_per_image(log: DataFrame) -> DataFrame:
    """Count the distinct ``requests`` for each requested ``image_id``."""
    return (
        explode_requested_ids(log, "request_id")
        .groupBy("image_id")
        .agg(F.count_distinct("request_id").alias("requests"))
    )


def hourly_outcomes(requests: DataFrame, known_ids: DataFrame) -> DataFrame:
    """Count distinct ``requests`` by UTC hour received and by ``outcome``, i.e. how fully they can be answered."""
    parsed = requests.select(
        "request_id", "received_at", extract_image_ids(F.col("body")).alias("ids")
    )
    requested_ids = parsed.select(
        "request_id",
        "received_at",
        F.isnull("ids").alias("malformed"),
        F.explode_outer("ids").alias("image_id"),
    )
    id_counts = (
        lookup(
            requested_ids,
            known_ids.select("image_id", F.lit(True).alias("known")),
            "image_id",
        )
        .groupBy("request_id", "received_at", "malformed")
        .agg(F.count("image_id").alias("asked"), F.count("known").alias("known"))
    )
    outcome = (
        F.when(F.col("malformed"), "malformed")
        .when(F.col("asked") == 0, "empty")
        .when(F.col("known") == F.col("asked"), "answered")
        .when(F.col("known") > 0, "partial")
        .otherwise("unknown")
    )
    return id_counts.groupBy(
        F.to_date("received_at").alias("request_day"),
        F.hour("received_at").alias("request_hour"),
        outcome.alias("outcome"),
    ).agg(F.count("*").alias("requests"))
