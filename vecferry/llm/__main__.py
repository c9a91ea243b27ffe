"""Command-line entry point for running the operators with ``python -m`` or ``spark-submit``."""

from vecferry.llm.cli import main

if __name__ == "__main__":
    main()
