"""Reports on table store metadata: versions, backups, rollbacks, retention and file pruning."""
