"""CLI entry point for ``python -m bibliomill`` and spark-submit."""

from bibliomill.cli import main

if __name__ == "__main__":
    main()
