"""CLI entry point for ``python -m swipewatch``."""

from swipewatch.cli import main

if __name__ == "__main__":
    main()
