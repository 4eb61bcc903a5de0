"""CLI entry point for ``python -m flatlake`` and ``spark-submit``."""

from flatlake.cli import main

main()
