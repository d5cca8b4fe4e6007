"""Backups of silver and gold tables: create, sync, verify, restore and stream."""
