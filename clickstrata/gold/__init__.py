"""Gold layer: daily user and product metrics, and session summaries."""
