"""Approximate aggregations with bounded memory, for queries too expensive to compute exactly."""
