"""Entry point for ``python -m wickline.llm`` and ``spark-submit``."""

from wickline.llm.cli import main

main()
