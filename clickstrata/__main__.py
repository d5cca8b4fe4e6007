"""CLI entry point for `python -m clickstrata` and `spark-submit clickstrata/__main__.py`."""

from clickstrata.cli import main

main()
