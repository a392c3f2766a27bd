"""Entry point for ``python -m counterweight`` and for ``spark-submit``."""

from counterweight.cli import main

if __name__ == "__main__":
    main()
