"""CLI entry point for ``python -m wattloom.llm`` and ``spark-submit``."""

from wattloom.llm.cli import main

if __name__ == "__main__":
    main()
