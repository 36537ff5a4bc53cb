"""Entry point for ``python -m wayfeed`` and ``spark-submit``."""

from wayfeed.cli import main

if __name__ == "__main__":
    main()
