"""The user dimension: change data capture, history and identity resolution."""
