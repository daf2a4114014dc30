"""CLI entry point for ``python -m tallymart`` and ``spark-submit``."""

from tallymart.cli import main

if __name__ == "__main__":
    main()
