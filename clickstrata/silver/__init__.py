"""The silver layer: typed, deduplicated events that pass the quality rules, with masked user attributes."""
