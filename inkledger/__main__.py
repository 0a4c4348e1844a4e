"""Entry point for ``python -m inkledger`` and ``spark-submit``."""

from inkledger.cli import main

main()
