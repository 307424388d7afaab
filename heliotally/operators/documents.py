"""Parse raw JSON device messages into typed rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliotally.functions.json_values import (
    get_field,
    number_value,
    parse_with_sentinel,
    string_value,
    value_kind,
    validated_object,
)
from heliotally.functions.times import local_time, parse_instant
from heliotally.operators.filters import filter_not_null
from heliotally.operators.timestamps import (
    READ_TIME_FIELDS,
    with_local_date_hour,
    normalize_read_times,
)
from heliotally.session import configure
from heliotally.settings import LOCAL_ZONE
from heliotally.sources.schemas import MEASURES
from heliotally.sources.scratch import materialize

LOADED = "loaded"
MALFORMED = "malformed"


def parse_documents(messages: DataFrame) -> DataFrame:
    """Add ``document``: the body parsed as a variant, or null if it is not a single JSON object."""
    configure(messages.sparkSession)
    body = F.col("body")
    parsed = messages.withColumn("marked", parse_with_sentinel(body))
    # The generator blocks predicate pushdown, so each body is parsed only once.
    document = F.explode(F.array(validated_object(body, F.col("marked"))))
    return parsed.withColumn("document", document).drop("marked")


def extract_string_field(name: str) -> Column:
    """Extract a top-level string field from ``document``."""
    return string_value(get_field(F.col("document"), name))


def extract_timestamp_field(name: str) -> Column:
    """Parse a top-level field of ``document`` as a timestamp, assuming UTC if it has no zone."""
    return parse_instant(extract_string_field(name), "UTC")


def classify_messages(messages: DataFrame) -> DataFrame:
    """Return deduplicated messages with their typed fields and ``outcome``.

    The outcome is ``malformed``, ``no_topic``, ``no_time`` or ``loaded``. A missing or wrongly
    typed field becomes null without affecting other fields. Only rejected messages keep their
    ``body``, so most of the raw text is never shuffled.
    """
    document = F.col("document")
    typed = parse_documents(messages).select(
        "message_id",
        "received_at",
        "body",
        document.isNotNull().alias("is_object"),
        extract_string_field("Topic").alias("topic"),
        extract_string_field("createdAt").alias("created_at"),
        *(
            number_value(get_field(document, name.upper())).alias(name)
            for name in MEASURES
        ),
    )
    outcome = (
        F.when(~F.col("is_object"), MALFORMED)
        .when(F.coalesce(F.col("topic") == "", F.lit(True)), "no_topic")
        .when(F.isnull("created_at"), "no_time")
        .otherwise(LOADED)
    )
    classified = normalize_read_times(typed, ["created_at"]).withColumns(
        {"outcome": outcome, "body": F.when(outcome != LOADED, F.col("body"))}
    )
    return classified.drop("is_object").distinct()


def extract_document_timestamps(
    messages: DataFrame, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Return one row per message and known time field present, as an instant and in local time."""
    document = F.col("document")
    field_structs = [
        F.struct(
            F.lit(name).alias("field_name"), get_field(document, name).alias("value")
        )
        for name in READ_TIME_FIELDS
    ]
    field_values = parse_documents(messages).select(
        "message_id", F.inline(F.array(*field_structs))
    )
    raw_timestamps = filter_not_null(field_values, "value").select(
        "message_id", "field_name", string_value(F.col("value")).alias("instant")
    )
    instants = normalize_read_times(raw_timestamps.distinct(), ["instant"])
    local_times = instants.withColumn("local_time", local_time("instant", zone))
    return with_local_date_hour(local_times, "instant", zone)


def profile_fields(messages: DataFrame) -> DataFrame:
    """Profile top-level fields by name and value type: frequency, and first and last arrival."""
    entries = F.map_entries(F.col("document").cast("map<string, variant>"))
    field_types = F.transform(
        entries,
        lambda entry: F.struct(
            entry["key"].alias("field_name"),
            value_kind(entry["value"]).alias("value_kind"),
        ),
    )
    documents = filter_not_null(parse_documents(messages), "document")
    message_schemas = documents.select(
        "message_id", "received_at", field_types.alias("fields")
    ).distinct()

    # Append a null sentinel field to every message; its count is the total number of messages.
    fields = message_schemas.select(
        "received_at", F.inline(F.array_append("fields", F.lit(None)))
    )
    counts = materialize(
        fields.groupBy("field_name", "value_kind").agg(
            F.count("*").alias("documents"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
    )
    total_messages = counts.filter(F.isnull("field_name")).select("documents").scalar()
    return filter_not_null(counts, "field_name").select(
        "field_name",
        "value_kind",
        "documents",
        (F.col("documents") / total_messages).alias("document_share"),
        "first_received",
        "last_received",
    )
