"""Predict missing event types with a naive Bayes classifier over the events' other fields."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    exp,
    floor,
    greatest,
    lit,
    log,
    log1p,
    log2,
    rint,
    signum,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from millrace.functions import open_json
from millrace.operators.json_fields import explode_flattened_fields, parse_json_objects
from millrace.operators.lookup import MAX_BROADCAST_ROWS
from millrace.operators.reuse import with_column_evaluated_once
from millrace.session import (
    CountedDataFrame,
    checkpoint_dataframe,
    materialize_and_count,
)

TYPE_FIELDS = ("event_type", "type")

PREDICTION_COLUMN = "predicted_type"
# Smoothing pseudo-count: the prior dominates until a feature has occurred about this many times.
# Features that occur only once are treated as ids and dropped.
PRIOR_WEIGHT = 10
# Weights are integer multiples of UNIT and odds are decimals, so sums do not depend on aggregation order.
UNIT, EXACT = 1e-6, "decimal(20, 18)"


def _parse_typed_objects(lines: DataFrame) -> DataFrame:
    objects = parse_json_objects(lines.select("line_id", "line"))
    return objects.withColumn(
        "event_type", open_json.as_text(col("record"), "event_type")
    )


def _features(objects: DataFrame) -> DataFrame:
    """Return one `feature` per field: a hash of its name and its text, JSON type, or numeric bucket (half steps of log2)."""
    value = col("value")
    json_type = col("kind")
    number = col("number")
    fields = explode_flattened_fields(objects, skip=TYPE_FIELDS).withColumn(
        "kind", open_json.json_type(value)
    )
    parsed_fields = fields.withColumn(
        "number", when(json_type.isin("integer", "number"), value.cast("double"))
    )
    magnitude = struct(signum(number), rint(2 * log2(F.abs(number))))
    text = when(json_type.isin("string", "boolean"), open_json.as_text(value)).when(
        number.isNull(), json_type
    )
    return with_column_evaluated_once(
        parsed_fields, "feature", xxhash64("column_name", text, magnitude)
    )


def _weights(examples: DataFrame, priors: DataFrame) -> CountedDataFrame:
    """Compute the smoothed log lift of each observed (feature, event type) pair."""
    pair_counts = checkpoint_dataframe(
        _features(examples).groupBy("feature", "event_type").count()
    )
    recurring_features = (
        pair_counts.groupBy("feature")
        .agg(F.sum("count").alias("seen"))
        .filter(col("seen") > 1)
    )
    log_lift = log1p(col("count") / (col("prior") * PRIOR_WEIGHT))
    counts_with_priors = (
        pair_counts.join(recurring_features, "feature", "semi")
        .withColumnRenamed("event_type", PREDICTION_COLUMN)
        .join(priors, PREDICTION_COLUMN)
    )
    return materialize_and_count(
        counts_with_priors.select(
            "feature",
            PREDICTION_COLUMN,
            "prior",
            floor(log_lift / UNIT).alias("weight"),
        )
    )


def predict_types(lines: DataFrame, split_time: datetime) -> DataFrame:
    """Train on labelled lines that landed before `split_time`, and predict a type and confidence for each later line.

    The model is a DataFrame with one row per observed (feature, type) pair and no size limit. Each line is scored
    only for the types seen with its features and the most frequent type, since all others stay at their prior.
    """
    examples = _parse_typed_objects(lines.filter(col("landed_at") < split_time)).filter(
        col("event_type").isNotNull()
    )
    inference_df = _parse_typed_objects(lines.filter(col("landed_at") >= split_time))
    class_counts = checkpoint_dataframe(
        examples.groupBy(col("event_type").alias(PREDICTION_COLUMN)).count()
    )
    total, majority_class = class_counts.agg(
        F.sum("count"), F.min(struct(-col("count"), PREDICTION_COLUMN, "count"))
    ).first()
    if not total:
        return inference_df.drop("record").withColumns(
            {PREDICTION_COLUMN: lit(None).cast("string"), "confidence": lit(0.0)}
        )

    weights = _weights(
        examples,
        class_counts.select(PREDICTION_COLUMN, (col("count") / total).alias("prior")),
    )
    model = (
        broadcast(weights.rows) if weights.count <= MAX_BROADCAST_ROWS else weights.rows
    )
    fallback = inference_df.drop("record").withColumns(
        {
            PREDICTION_COLUMN: lit(majority_class[PREDICTION_COLUMN]),
            "prior": lit(majority_class["count"] / total),
        }
    )
    evidence = fallback.unionByName(
        _features(inference_df).join(model, "feature"), allowMissingColumns=True
    )
    log_odds = log("prior") + zeroifnull(F.sum("weight")) * UNIT
    scored = evidence.groupBy("line_id", "event_type", PREDICTION_COLUMN, "prior").agg(
        log_odds.alias("score")
    )

    score, max_score = col("score"), col("best")
    scored_odds, scored_priors = (
        F.sum(column.cast(EXACT)) for column in (exp(score - max_score), col("prior"))
    )
    with_max_score = scored.withColumn(
        "best", F.max(score).over(Window.partitionBy("line_id"))
    )
    predictions = with_max_score.groupBy("line_id", "event_type", max_score).agg(
        F.min(struct(-score, PREDICTION_COLUMN))[PREDICTION_COLUMN].alias(
            PREDICTION_COLUMN
        ),
        (
            1 / (scored_odds + greatest(1 - scored_priors, lit(0)) * exp(-max_score))
        ).alias("confidence"),
    )
    return predictions.drop("best")
