"""Entry point for ``python -m birthroll`` and ``spark-submit``."""

from birthroll.cli import main

if __name__ == "__main__":
    main()
