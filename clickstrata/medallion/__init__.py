"""The end-to-end medallion pipeline, from the landing zone to the gold tables."""
