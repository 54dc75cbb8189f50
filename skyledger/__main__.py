"""CLI entry point. Run with ``python -m skyledger``, or pass this file to ``spark-submit``."""

from skyledger.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
