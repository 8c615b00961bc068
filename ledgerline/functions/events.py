"""Parsing and validating transaction events from raw bus payloads.

A payload is valid when it is UTF-8 text of one JSON object that holds all
ten required keys.  Values may be JSON null, except ``event_ts``, which must
be ISO-8601 date-time text (``Z`` or an offset; no zone means UTC).
``account_id`` and ``customer_id`` must be integers, ``amount`` a number or
numeric text (kept exactly), and the other values text.  Extra keys are
ignored; ``status`` is taken when present and text.

Everything is a column expression over Spark's VARIANT type, so the checks
run inside whole-stage code generation with no Python per message.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from ledgerline.schemas import MONEY

# The keys every event must carry, in the order they are checked.
REQUIRED_KEYS = ("event_id", "transaction_id", "account_id", "customer_id", "amount",
                 "currency", "transaction_type", "channel", "merchant", "event_ts")
INTEGER_KEYS = ("account_id", "customer_id")
TEXT_KEYS = ("event_id", "transaction_id", "currency", "transaction_type", "channel",
             "merchant")

# ISO-8601 date-time: date, 'T' or space, hours and minutes, optional seconds
# and fraction, optional zone (Z, +HH:MM, +HHMM or +HH).
ISO_DATETIME = (r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?)"
                r"(Z|z|[+-]\d{2}(?::?\d{2})?)?$")

# Unix time in whole seconds, as some producers send it.
EPOCH_SECONDS = r"^[0-9]{10}\z"

EVENT_FIELDS = ("event_id", "transaction_id", "account_id", "customer_id", "amount",
                "currency", "transaction_type", "channel", "merchant", "event_ts", "status")


_ALL_KEYS = (*REQUIRED_KEYS, "status")
# Every key of interest as a VARIANT field: one cast of the whole object
# instead of one path lookup per key.  A missing key becomes a NULL field, a
# JSON null a VARIANT null (type VOID), and a payload that is not an object a
# NULL struct.
_KEYS_STRUCT = "struct<" + ", ".join(f"{k}: variant" for k in _ALL_KEYS) + ">"


def _iso_instant(text: Column) -> Column:
    """Instant denoted by ISO-8601 text; NULL when the text is not of that shape.

    Text without a zone is UTC; a time without seconds gets ``:00``.
    """
    zone = F.regexp_extract(text, ISO_DATETIME, 3)
    body = text.substr(F.lit(1), F.length(text) - F.length(zone))
    body = F.when(F.length(body) == 16, F.concat(body, F.lit(":00"))).otherwise(body)
    offset = F.when((zone == "") | (F.upper(zone) == "Z"), F.lit("+00:00")).otherwise(zone)
    return F.when(text.rlike(ISO_DATETIME), F.try_to_timestamp(F.concat(body, offset)))


def parse_events(messages: DataFrame, payload: str = "payload", epoch_seconds: bool = False) -> DataFrame:
    """Add the parsed event fields, ``is_valid`` and ``reason`` to each message.

    ``reason`` names the first failing check and is NULL for valid events;
    invalid messages keep their fields NULL.  Works on batch and streaming
    DataFrames alike.  Each intermediate (the keys as VARIANT values, the
    JSON type of each, the parsed event time) is its own column, computed
    once.

    With ``epoch_seconds`` an ``event_ts`` of ten digits, text or number, counts
    as seconds since 1970 (UTC), and ``from_epoch`` tells which events have one.
    """
    text = F.col(payload).cast("string")
    staged = (messages
              .withColumn("_utf8", F.is_valid_utf8(text))
              .withColumn("_text", F.when(F.col("_utf8"), text)))
    # The parser ignores what follows a JSON value.  So the payload is parsed as the first
    # of two elements, the second being its own hash: anything that ends the list early or
    # adds to it, such as a second object, keeps the hash from being the last element.
    proof = F.sha2(F.col("_text"), 256)
    staged = staged.withColumn("_p", F.when(
        F.btrim(F.col("_text"), F.lit(" \t\r\n")).startswith("{"),
        F.try_parse_json(F.concat(F.lit("["), F.col("_text"), F.lit(',"'), proof, F.lit('"]')))))
    alone = ((F.try_variant_get("_p", "$[1]", "string") == proof)
             & F.try_variant_get("_p", "$[2]", "variant").isNull())
    staged = staged.withColumn("_s", F.when(alone, F.try_variant_get("_p", "$[0]", _KEYS_STRUCT)))

    def field(key: str) -> Column:
        return F.col(f"_s.{key}")

    kinds = [F.schema_of_variant(field(k)).alias(f"_k_{k}") for k in _ALL_KEYS]
    staged = staged.select("*", *kinds)
    staged = staged.withColumn(
        "_ts", F.when(F.col("_k_event_ts") == "STRING",
                      _iso_instant(F.try_variant_get(field("event_ts"), "$", "string"))))
    if epoch_seconds:
        digits = F.when(F.col("_k_event_ts").isin("STRING", "BIGINT"),
                        F.try_variant_get(field("event_ts"), "$", "string"))
        seconds = F.when(digits.rlike(EPOCH_SECONDS), F.timestamp_seconds(digits.try_cast("bigint")))
        staged = staged.withColumn("_from_epoch", F.col("_ts").isNull()).withColumn("_ts", F.coalesce("_ts", seconds))
    staged = staged.withColumn(
        "_amount", F.try_variant_get(field("amount"), "$", MONEY.simpleString()))

    def kind(key: str) -> Column:
        return F.col(f"_k_{key}")

    checks: list[tuple[Column, str]] = [
        (~F.col("_utf8"), "payload is not UTF-8"),
        (F.col("_s").isNull(), "payload is not a single JSON object"),
    ]
    for key in REQUIRED_KEYS:
        checks.append((field(key).isNull(), f"missing key: {key}"))
    checks.append((F.col("_ts").isNull(), "event_ts is not ISO-8601 date-time text"))
    for key in INTEGER_KEYS:
        checks.append((~kind(key).isin("BIGINT", "VOID"), f"{key} is not an integer"))
    checks.append(((kind("amount") == "BOOLEAN")
                   | (kind("amount") != "VOID") & F.col("_amount").isNull(),
                   "amount is neither a number nor numeric text"))
    for key in TEXT_KEYS:
        checks.append((~kind(key).isin("STRING", "VOID"), f"{key} is not text"))

    reason = F.when(checks[0][0], F.lit(checks[0][1]))
    for failed, why in checks[1:]:
        reason = reason.when(failed, F.lit(why))
    staged = staged.withColumn("reason", reason)
    ok = F.col("reason").isNull()

    def keep(c: Column) -> Column:
        return F.when(ok, c)

    def value(key: str, kind_: str) -> Column:
        return keep(F.variant_get(field(key), "$", kind_)).alias(key)

    fields = [
        value("event_id", "string"), value("transaction_id", "string"),
        value("account_id", "bigint"), value("customer_id", "bigint"),
        keep(F.col("_amount")).alias("amount"),
        value("currency", "string"), value("transaction_type", "string"),
        value("channel", "string"), value("merchant", "string"),
        keep(F.col("_ts")).alias("event_ts"),
        keep(F.when(kind("status") == "STRING", F.variant_get(field("status"), "$", "string")))
        .alias("status"),
    ]
    if epoch_seconds:
        fields.append((ok & F.col("_from_epoch")).alias("from_epoch"))
    parsed_row = F.struct(*fields, ok.alias("is_valid"), F.col("reason"))
    # Emitting the parsed record through a one-row generator keeps later
    # filters on validity above the parse: otherwise Catalyst would push them
    # down and inline the JSON parse into the predicate once per use.
    return staged.select(*messages.columns, F.inline(F.array(parsed_row)))


MINUTE_MICROS = 60_000_000
LATENESS_MICROS = 300_000_000


def window_start(event_ts: Column | str) -> Column:
    """Start of the UTC minute holding the event."""
    c = F.col(event_ts) if isinstance(event_ts, str) else event_ts
    return F.timestamp_micros(F.unix_micros(c) - F.pmod(F.unix_micros(c), F.lit(MINUTE_MICROS)))


def window_end(event_ts: Column | str) -> Column:
    """End (exclusive) of the UTC minute holding the event."""
    c = F.col(event_ts) if isinstance(event_ts, str) else event_ts
    return F.timestamp_micros(F.unix_micros(window_start(c)) + MINUTE_MICROS)


def lateness_micros(publish_ts: Column | str, event_ts: Column | str) -> Column:
    """How long after its window closed the message was published."""
    p = F.col(publish_ts) if isinstance(publish_ts, str) else publish_ts
    return F.unix_micros(p) - F.unix_micros(window_end(event_ts))


def is_late(publish_ts: Column | str, event_ts: Column | str,
            allowed_micros: int = LATENESS_MICROS) -> Column:
    """An event is late when it was published more than the allowed lateness
    (300 s) after the end of its one-minute window."""
    return lateness_micros(publish_ts, event_ts) > allowed_micros
