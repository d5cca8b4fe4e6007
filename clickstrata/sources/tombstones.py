"""Tombstones that hide deleted rows from streams that have not read them yet.

A stream over a versioned table reads rows as they were appended, so it would miss later deletes.
Each delete therefore records its keys in a companion table, and they apply to all rows appended before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from clickstrata.functions.text import quoted
from clickstrata.operators.skew import lookup_join
from clickstrata.sources.tables import Table

_THROUGH_VERSION = "through_version"


def _tombstone_table(table: Table) -> Table:
    return table.companion("deleted_keys")


def delete_keys(table: Table, keys_df: DataFrame) -> None:
    """Delete the rows matching `keys_df`, and record tombstones so that streams skip any they have not yet read."""

    def make_key_filter(how: str):
        return lambda df: _join_on_keys(df, keys_df, how)

    _tombstone_table(table).replace(
        keys_df, figures={_THROUGH_VERSION: table.version()}
    )
    table.update(make_key_filter("left_semi"), make_key_filter("left_anti"), "DELETE")


def read_undeleted_rows(table: Table, after: int, through: int) -> DataFrame:
    """Read the rows appended in versions `(after, through]`, excluding any deleted since.

    If `after` is -1, start from the full snapshot at `through` instead.
    """
    tombstones, result_df, last_read_version = _tombstone_table(table), None, after

    def union_through(version: int) -> DataFrame:
        new_df = (
            table.read(version)
            if last_read_version < 0
            else table.read_appended(last_read_version, version)
        )
        return (
            new_df
            if result_df is None
            else result_df.unionByName(new_df, allowMissingColumns=True)
        )

    for commit in tombstones.commits():
        if (version := min(commit.figures[_THROUGH_VERSION], through)) > after and (
            after >= 0 or version == through
        ):
            result_df, last_read_version = (
                _join_on_keys(
                    union_through(version), tombstones.read(commit.version), "left_anti"
                ),
                version,
            )
    return (
        result_df
        if result_df is not None and last_read_version == through
        else union_through(through)
    )


def _join_on_keys(df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    return lookup_join(df, keys_df, keys_df.columns, how).select(
        *map(quoted, df.columns)
    )
