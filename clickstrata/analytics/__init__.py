"""Exact analyses of shopper behavior over silver events."""
