"""CLI entry point for ``python -m barolake`` and ``spark-submit``."""

from barolake.cli import main

main()
