"""Entry point for ``python -m starmart`` and ``spark-submit``."""

from starmart.cli import main

if __name__ == "__main__":
    main()
