"""Entry point for ``python -m tripclock`` and ``spark-submit``."""

from tripclock.cli import main

if __name__ == "__main__":
    main()
