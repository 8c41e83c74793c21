"""Serialize typed records to the topic's UTF-8 JSON payloads and deserialize them back."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    lpad,
    octet_length,
    reverse,
    shiftleft,
    struct,
    substr,
    to_json,
    transform,
    unix_micros,
    when,
)

from scanlane.functions.json_fields import (
    as_literal,
    as_number,
    as_numeric,
    as_string,
    as_text,
    is_string,
    parse_fields,
    parse_members,
    token_column,
    decode_utf8,
)
from scanlane.schemas import RECORD_FIELDS

# Keys that the worker requires in order to process a payload.
WORKER_FIELDS = ("patient_id", "modality")
PAYLOAD_KEYS = ("event_id", *RECORD_FIELDS)

DEFAULT_SOURCE = "intake"


def build_event_payload(keep_event_id: bool = False) -> Column:
    """Build the JSON payload that intake publishes for an accepted request, containing only the record fields.

    With `keep_event_id`, the caller's id is also included verbatim, regardless of its JSON type.
    """
    record_json = _json_object(RECORD_FIELDS)
    if not keep_event_id:
        return record_json
    id_prefix = concat(lit('{"event_id":'), "caller_id", lit(","))
    return concat(coalesce(id_prefix, lit("{")), substr(record_json, lit(2)))


def _json_object(fields: Sequence[str]) -> Column:
    return to_json(struct(*fields), {"ignoreNullFields": "false"})


def message_id_for(source: str) -> Column:
    """Derive the message id from the source name and `request_id`.

    The id is deterministic, which makes publishing idempotent. It also preserves the sort order of
    request ids, so the worker processes requests with the same timestamp in request id order.
    """
    unsigned_id = col("request_id").bitwiseXOR(shiftleft(lit(1).cast("bigint"), 63))
    return concat(lit(f"{source}-"), lpad(F.hex(unsigned_id), 16, "0"))


def encode_messages(
    accepted_requests: DataFrame,
    source: str = DEFAULT_SOURCE,
    keep_event_id: bool = False,
) -> DataFrame:
    """Encode each accepted request as a topic message. Identical records are not deduplicated."""
    return accepted_requests.select(
        message_id_for(source).alias("message_id"),
        "request_id",
        col("received_at").alias("published_at"),
        build_event_payload(keep_event_id).cast("binary").alias("data"),
    )


def encode_records(records: DataFrame) -> DataFrame:
    """Encode each stored record as a topic message with its event id, using `processed_at` as the publish time.

    Null fields are serialized because the worker requires the keys to be present.
    """
    record_key = concat_ws(":", unix_micros("processed_at"), "event_id")
    return records.select(
        concat(lit("replay:"), record_key).alias("message_id"),
        col("processed_at").alias("published_at"),
        _json_object(PAYLOAD_KEYS).cast("binary").alias("data"),
    )


def parse_payloads(
    messages: DataFrame, keys: Sequence[str] = PAYLOAD_KEYS
) -> DataFrame:
    """Parse the bytes in `data`, adding `is_object` and a token column for each of `keys`."""
    return parse_fields(messages, decode_utf8(col("data")), keys)


def payload_fields() -> list[Column]:
    """Return the parsed record fields as the worker reads them: unvalidated, and null if not convertible."""
    return [
        (as_numeric if field == "slice_thickness" else as_text)(
            token_column(field)
        ).alias(field)
        for field in RECORD_FIELDS
    ]


def sender_id() -> Column:
    """Return the parsed `event_id` as text if it is a non-empty string or a non-zero number, else null."""
    token = token_column("event_id")
    non_empty_text = when(octet_length(token) > 1, as_string(token))
    return when(is_string(token), non_empty_text).when(
        as_number(token) != 0, as_literal(token)
    )


def has_required_fields() -> Column:
    """Check that the parsed payload has every key the worker requires. Null values are allowed."""
    all_present = lit(True)
    for field in WORKER_FIELDS:
        all_present &= token_column(field).isNotNull()
    return all_present


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decode `data`, adding `id_kind`, `event_id`, `complete` and the record fields.

    `id_kind` is `undecodable` unless the bytes are exactly one UTF-8 JSON object; `given` if the
    sender supplied a valid id, which becomes `event_id`; `bad` if the id is true or a non-empty
    array or object; and otherwise `generated`, meaning that the worker must generate an id.
    """
    id_kind = (
        when(~col("is_object"), "undecodable")
        .when(col("event_id").isNotNull(), "given")
        .when(token_column("event_id").rlike(r"\A(true|[\[{]\s*+[^\]}])"), "bad")
        .otherwise("generated")
    )
    metadata_columns = [
        id_kind.alias("id_kind"),
        "event_id",
        has_required_fields().alias("complete"),
    ]
    parsed = parse_payloads(messages).withColumn("event_id", sender_id())
    return parsed.select(*messages.columns, *metadata_columns, *payload_fields())


def decode_sender_ids(messages: DataFrame) -> DataFrame:
    """Replace `data` with the sender's `event_id`, or null. The rest of the payload is skipped."""
    parsed = parse_payloads(messages, ["event_id"])
    return parsed.select(*messages.columns, sender_id().alias("event_id")).drop("data")


def inspect_messages(messages: DataFrame) -> DataFrame:
    """Add `payload_keys` (a comma-separated list of all keys), `event_id` and the record fields."""
    keys = array_join(transform(reverse("key_tokens"), as_string), ",")
    return parse_members(messages, decode_utf8(col("data")), PAYLOAD_KEYS).select(
        *messages.columns,
        keys.alias("payload_keys"),
        as_text(token_column("event_id")).alias("event_id"),
        *payload_fields(),
    )
