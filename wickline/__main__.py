"""Entry point for ``python -m wickline`` and ``spark-submit``."""

from wickline.cli import main

main()
