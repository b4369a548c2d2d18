"""CLI entry point for ``python -m platequant`` and ``spark-submit``."""

from platequant.cli import main

if __name__ == "__main__":
    main()
