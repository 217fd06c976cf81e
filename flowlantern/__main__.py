"""CLI entry point for ``python -m flowlantern`` and ``spark-submit``."""

from flowlantern.cli import main

if __name__ == "__main__":
    main()
