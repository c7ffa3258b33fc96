"""CLI entry point for ``python -m visitplan`` and ``spark-submit``."""

from visitplan.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
