"""Entry point for ``python -m turnwise`` and ``spark-submit``."""

from turnwise.cli import main

main()
