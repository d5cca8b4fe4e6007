"""Entry point for `python -m clickstrata.llm`."""

from clickstrata.llm.cli import main

if __name__ == "__main__":
    main()
