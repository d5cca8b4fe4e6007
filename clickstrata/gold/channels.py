"""Daily traffic and purchase metrics by device, campaign and tag, based on fields added through schema evolution."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, count_if, explode, lit

from clickstrata.columns import RESCUED_DATA
from clickstrata.functions.events import event_date, is_event_type, purchase_revenue
from clickstrata.functions.json_fields import (
    string_elements,
    string_value,
    with_field_values,
    raw_fields,
)
from clickstrata.functions.money import sum_or_zero
from clickstrata.operators.skew import skew_join
from clickstrata.plans.barriers import let
from clickstrata.sources.layout import Layout
from clickstrata.sources.scratch import materialize

CHANNEL_TABLE = "gold_channel_metrics"
CHANNEL_LAYOUT = Layout(
    cluster_by=("channel_kind", "channel_value"), day_of="event_date"
)

# SQL expressions that extract the labels from a bronze record, keyed by channel kind.
_LABELS = {
    "device": "array(device)",
    "campaign": let(
        "member",
        f"{raw_fields('campaign')}['name']",
        f"array({string_value('member')})",
    ),
    "tag": string_elements("tags"),
}
_FIELDS = ("device", "campaign", "tags")


def channel_labels(bronze: DataFrame) -> DataFrame:
    """Return the distinct (`channel_kind`, `channel_value`) pairs across all bronze records of each event_id.

    Fields missing from the bronze schema are read from rescued data, since the column may exist under another
    spelling. Fields that are absent or have an unexpected structure produce no label.
    """
    fields = [
        col(name) if name in bronze.columns else col("_rescued")[name].alias(name)
        for name in _FIELDS
    ]
    extracted = (
        with_field_values(bronze, RESCUED_DATA, into="_rescued")
        .select("event_id", *fields)
        .dropna("all", subset=_FIELDS)
    )
    stack_args = ", ".join(
        f"'{kind}', {labels_sql}" for kind, labels_sql in _LABELS.items()
    )
    unpivoted = extracted.selectExpr(
        "event_id", f"stack({len(_LABELS)}, {stack_args}) AS (channel_kind, labels)"
    )
    return (
        unpivoted.select(
            "event_id", "channel_kind", explode("labels").alias("channel_value")
        )
        .dropna()
        .distinct()
    )


def channel_metrics(silver: DataFrame, bronze: DataFrame) -> DataFrame:
    """Aggregate events, unique users, purchases and purchase revenue by UTC date and channel label.

    An event is counted once per label, or under a null label for any channel kind where it has none.
    """
    kinds = explode(lit(list(_LABELS))).alias("channel_kind")
    events = silver.select(
        "event_id",
        event_date(),
        "user_id",
        "event_type",
        purchase_revenue().alias("paid"),
        kinds,
    )
    labels = materialize(channel_labels(bronze))
    join_keys = ["event_id", "channel_kind"]
    unlabelled = events.join(
        labels.select(*join_keys).distinct(), join_keys, "left_anti"
    )
    enriched = skew_join(events, labels, join_keys).unionByName(
        unlabelled, allowMissingColumns=True
    )
    return enriched.groupBy("event_date", "channel_kind", "channel_value").agg(
        count("*").alias("event_count"),
        count_distinct("user_id").alias("unique_users"),
        count_if(is_event_type("purchase")).alias("purchase_count"),
        sum_or_zero(col("paid")).alias("purchase_revenue"),
    )
