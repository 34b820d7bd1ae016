"""Entry point for ``python -m vouchbook`` and ``spark-submit``."""

from vouchbook.cli import main

if __name__ == "__main__":
    main()
