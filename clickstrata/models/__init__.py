"""Models trained on silver events with Spark ML."""
