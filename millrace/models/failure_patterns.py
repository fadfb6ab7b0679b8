"""Group dead-letter messages by likely root cause, so producers can fix causes instead of individual messages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat_ws,
    format_string,
    lit,
    posexplode,
    regexp_count,
    regexp_replace,
    sha2,
    size,
    sort_array,
    split,
    startswith,
    struct,
    trim,
    when,
    xxhash64,
)

from millrace.functions import json_text, open_json
from millrace.functions.columns import first_true_name
from millrace.functions.payloads import decode_base64
from millrace.operators.lookup import find_hot_keys, skew_aware_join
from millrace.operators.routing import LEGACY_FIELD_RENAMES
from millrace.schemas import REQUIRED_FIELDS
from millrace.session import checkpoint_dataframe

WILDCARD = "<*>"


def _invalid_json_reason(reason: Column, payload: Column) -> Column:
    """Return why a payload is not valid JSON, or null for free text, which needs template extraction."""
    starts_like_json = json_text.first_non_whitespace(payload).isin("{", "[")
    open_count, close_count = (
        regexp_count(payload, lit(brackets)) for brackets in (r"[{\[]", r"[}\]]")
    )
    causes = {
        "no data": payload.isNull(),
        "characters outside the base64 alphabet": (reason == "base64")
        & payload.rlike(r"[^A-Za-z0-9+/=\s]"),
        "base64 of the wrong length": reason == "base64",
        "JSON that is not in UTF-8": (reason == "utf8")
        & startswith(decode_base64(payload), lit(b"{")),
        "binary data": reason == "utf8",
        "blank message": ~payload.rlike(r"\S"),
        "JSON with single quotes": payload.rlike(r"\A\s*[{\[]\s*'"),
        "JSON cut short": starts_like_json & (open_count > close_count),
        "malformed JSON": starts_like_json,
    }
    return first_true_name(**causes)


def _invalid_event_reason(payload: Column, record: Column) -> Column:
    """Return why a well-formed JSON payload is not a valid event."""

    def has_field(name: str) -> Column:
        return open_json.field(record, name).isNotNull()

    missing_fields = concat_ws(
        " and ", *[when(~has_field(name), name) for name in REQUIRED_FIELDS]
    )
    hints = [
        when(has_field(old) & ~has_field(new), f"has {old} instead")
        for old, new in LEGACY_FIELD_RENAMES
    ]
    wrong_type_reason = format_string(
        "JSON %s instead of an object", open_json.json_type(record)
    )
    return (
        when(json_text.first_non_whitespace(payload) != "{", wrong_type_reason)
        .when(payload.rlike(r"\A\s*\{\s*\}"), "empty object")
        .otherwise(
            concat_ws(", ", format_string("object without %s", missing_fields), *hints)
        )
    )


def extract_text_templates(texts: DataFrame, min_share: float = 0.3) -> DataFrame:
    """Return a `template` for each `text_id`, replacing the variable words in its `text` with wildcards.

    Texts are grouped by first word and word count, and weighted by `messages`. A word is constant if at least
    `min_share` of the group has it at the same position (based on Vaarandi's log clustering, 2003).
    """
    words = split("text", " ")
    keyed_texts = texts.withColumn("family", xxhash64(words[0], size(words)))
    tokens = keyed_texts.select(
        "text_id", "messages", "family", posexplode(words).alias("place", "word")
    )
    tokens = tokens.withColumn("use", xxhash64("family", "place", "word"))

    family_counts = keyed_texts.groupBy("family").agg(
        F.sum("messages").alias("family_messages")
    )
    token_counts = tokens.groupBy("family", "use").agg(
        F.sum("messages").alias("messages")
    )
    token_stats = skew_aware_join(
        token_counts,
        family_counts,
        "family",
        "inner",
        find_hot_keys(keyed_texts, "family"),
    )
    constant_tokens = token_stats.filter(
        col("messages") >= min_share * col("family_messages")
    )
    flagged_tokens = skew_aware_join(
        tokens,
        checkpoint_dataframe(
            constant_tokens.select("use", lit(True).alias("is_fixed"))
        ),
        "use",
        "left",
    )

    template_word = when(col("is_fixed"), col("word")).otherwise(WILDCARD).alias("word")
    ordered_words = sort_array(collect_list(struct("place", template_word)))["word"]
    return flagged_tokens.groupBy("text_id").agg(
        array_join(ordered_words, " ").alias("template")
    )


def _merged(groups: DataFrame, *keys: Column) -> DataFrame:
    return groups.groupBy("route", "reason", *keys).agg(
        F.sum("messages").alias("messages"),
        F.min("first").alias("first"),
        F.max("last_seen").alias("last_seen"),
    )


def failure_patterns(dead_letters: DataFrame) -> DataFrame:
    """Return the message count, first and last seen times, and earliest `example` per route, reason and `pattern`."""
    payload = col("payload")
    record = col("record")
    pattern = col("pattern")
    first_message = col("first")
    is_json = col("reason").isin("schema", "not_object")
    cause = when(is_json, _invalid_event_reason(payload, record)).otherwise(
        _invalid_json_reason(col("reason"), payload)
    )
    classified = dead_letters.withColumn(
        "record", open_json.parse(payload)
    ).withColumns(
        {
            "pattern": cause,
            "messages": lit(1),
            "first": struct("received_at", "batch_id", "position", payload),
            "last_seen": col("received_at"),
        }
    )
    normalized_text = trim(
        regexp_replace(regexp_replace(payload, r"\d+", WILDCARD), r"\s+", " ")
    )
    groups = checkpoint_dataframe(
        _merged(
            classified, pattern, when(pattern.isNull(), normalized_text).alias("text")
        )
    )

    free_text = groups.filter(pattern.isNull()).withColumn("text_id", sha2("text", 256))
    with_template = free_text.join(extract_text_templates(free_text), "text_id")
    text_patterns = _merged(
        with_template, format_string("text: %s", "template").alias("pattern")
    )
    patterns = (
        groups.filter(pattern.isNotNull()).drop("text").unionByName(text_patterns)
    )
    return patterns.select(
        "route",
        "reason",
        pattern,
        "messages",
        first_message["received_at"].alias("first_seen"),
        "last_seen",
        first_message["batch_id"].alias("example_batch_id"),
        first_message["position"].alias("example_position"),
        first_message["payload"].alias("example"),
    )
