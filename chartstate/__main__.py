"""CLI entry point for ``python -m chartstate`` and ``spark-submit``."""

from chartstate.cli import main

if __name__ == "__main__":
    main()
