"""Quarantine replay: repair and revalidate quarantined rows, then append the valid ones to silver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    isnull,
    lit,
    monotonically_increasing_id,
    nullif,
    regexp_replace,
    translate,
    trim,
    when,
)

from clickstrata.bronze.rescue import REPAIRED_COLUMNS, repair_from_rescued
from clickstrata.columns import EVENT_COLUMNS
from clickstrata.operators.groups import first_per_group
from clickstrata.operators.rules import failed_rules
from clickstrata.silver.admission import DEDUP_ORDER
from clickstrata.silver.batch import append_events, find_existing_ids
from clickstrata.silver.cleanse import state_after_batch
from clickstrata.silver.table import SILVER_RULES, from_bronze
from clickstrata.sources.scratch import materialize
from clickstrata.sources.tables import Table

_ROW = "quarantine_row"
_DAY_FIRST_TIME = r"\A([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}:[0-9]{2})\z"


def repair_events(raw: DataFrame) -> DataFrame:
    """Fill missing values in bronze rows from rescued data, then cast them to silver's types.

    Also accepts prices with a leading dollar sign or a decimal comma, and UTC timestamps in dd/MM/yyyy HH:mm format.
    """
    normalized_columns = {
        "unit_price": translate(
            regexp_replace(trim("unit_price"), r"\A\$(?! )", ""), ",", "."
        ),
        "event_timestamp": regexp_replace(
            trim("event_timestamp"), _DAY_FIRST_TIME, "$3-$2-$1 $4:00"
        ),
    }
    return from_bronze(
        repair_from_rescued(raw).drop(REPAIRED_COLUMNS).withColumns(normalized_columns)
    )


def replay_quarantine(quarantine: Table, silver: Table, users: DataFrame) -> DataFrame:
    """Append valid events missing from silver, deduplicated by `DEDUP_ORDER`. Only rejected rows stay in quarantine.

    Returns every quarantined row after repair, with its remaining `failed_rules` and its `outcome`: replayed, duplicate
    or rejected. Silver is written first, so retrying an interrupted replay finds duplicates and appends nothing.
    """
    raw = materialize(quarantine.read().withColumn(_ROW, monotonically_increasing_id()))
    remaining_failures = nullif(failed_rules(SILVER_RULES), lit(""))
    evaluated = materialize(
        repair_events(raw).withColumn("failed_rules", remaining_failures)
    )
    valid = evaluated.filter(isnull("failed_rules")).select(*EVENT_COLUMNS, _ROW)
    deduped = first_per_group(valid, ["event_id"], DEDUP_ORDER)
    replay_row_ids = materialize(
        deduped.join(find_existing_ids(silver, valid), "event_id", "left_anti").select(
            _ROW
        )
    )

    if not replay_row_ids.isEmpty():
        events = evaluated.join(replay_row_ids, _ROW, "left_semi")
        append_events(
            events,
            silver,
            users,
            state_after_batch(silver, events, moves_watermark=False),
        )
    if not valid.isEmpty():
        quarantine.replace(raw.join(valid, _ROW, "left_anti").drop(_ROW), "DELETE")

    flagged = evaluated.join(
        replay_row_ids.withColumn("_outcome", lit("replayed")), _ROW, "left"
    )
    fallback_outcome = when(isnull("failed_rules"), "duplicate").otherwise("rejected")
    return flagged.select(
        *EVENT_COLUMNS,
        "failed_rules",
        coalesce("_outcome", fallback_outcome).alias("outcome"),
    )
