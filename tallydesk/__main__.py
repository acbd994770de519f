"""CLI entry point for ``python -m tallydesk`` and ``spark-submit``."""

from tallydesk.cli import main

if __name__ == "__main__":
    main()
