"""Session tuning for iterative jobs, which shuffle roughly the same amount of data in every iteration."""

from __future__ import annotations

from pyspark.sql import DataFrame

from clickstrata.plans.sizes import estimated_bytes
from clickstrata.sources.scratch import materialize

_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_MIN_BYTES_PER_TASK = 2**19


def materialize_for_iteration(df: DataFrame) -> DataFrame:
    """Materialize an iterative job's input and return it in a new session with shuffle partitions sized for it.

    AQE is disabled in the new session because it would replan all remaining stages after each one for no benefit.
    The caller's session configuration is unchanged.
    """
    caller_conf = df.sparkSession.conf.getAll
    session = df.sparkSession.newSession()
    # The caller's configuration may include Spark core settings, such as the checkpoint directory.
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    for name, value in caller_conf.items() - session.conf.getAll.items():
        session.conf.set(name, value)
    materialized = materialize(df, session)
    target_partitions = estimated_bytes(materialized) // _MIN_BYTES_PER_TASK + 2
    session.conf.set(
        _PARTITIONS_SETTING,
        min(target_partitions, int(session.conf.get(_PARTITIONS_SETTING))),
    )
    session.conf.set("spark.sql.adaptive.enabled", False)
    return materialized
