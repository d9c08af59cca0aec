"""CLI entry point for ``python -m stillwatch`` and ``spark-submit``."""

from stillwatch.cli import main

if __name__ == "__main__":
    main()
