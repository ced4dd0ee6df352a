"""Entry point for ``python -m starwright`` and ``spark-submit starwright/__main__.py``."""

from starwright.cli import main

main()
