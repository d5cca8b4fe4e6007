"""Tests for deriving and merging the user dimension's change feed."""

from __future__ import annotations

from clickstrata.sources.datasets import read_table
from clickstrata.users.changes import merge_changes, users_change_set
from tests.support import (
    assert_same_rows,
    change,
    crash_before_commit,
    frame,
    collect_sorted_tuples,
    user,
)


def test_merging_stored_change_set_matches_full_reload(spark, warehouse, awkward_dir):
    users_change_set(spark, awkward_dir, warehouse.root)
    changes_df = warehouse.table("bronze", "user_changes").read()
    assert (
        changes_df.filter(
            "_commit_version = 1 AND _commit_timestamp IS NOT NULL"
        ).count()
        == changes_df.count()
    )

    dim_users = warehouse.seeded("bronze", "dim_users", awkward_dir)
    merge_changes(changes_df, dim_users)
    assert_same_rows(
        dim_users.read().drop("last_version"),
        read_table(spark, awkward_dir, "users_reload"),
    )


def test_merge_is_atomic_and_idempotent_and_reports_user_counts(spark, warehouse):
    dim_users = warehouse.table("bronze", "dim_users")
    dim_users.append(
        frame(spark, "dim_users", [user("kept"), user("updated"), user("deleted")])
    )
    changes = [
        change("update_postimage", 2, "updated", full_name=None),
        change("delete", 1, "deleted"),
        change("delete", 1, "unknown"),
        *[change("insert", 1, "inserted")] * 2,
    ]
    changes_df = frame(spark, "user_changes", changes)
    with crash_before_commit(dim_users):
        merge_changes(changes_df, dim_users)

    assert merge_changes(changes_df, dim_users).figures == {
        "inserted": 1,
        "updated": 1,
        "deleted": 1,
    }
    assert merge_changes(changes_df, dim_users).figures == {
        "inserted": 0,
        "updated": 0,
        "deleted": 0,
    }
    expected = [("inserted", "Ann Lee"), ("kept", "Ann Lee"), ("updated", None)]
    assert collect_sorted_tuples(dim_users.read(), "user_id", "full_name") == expected
