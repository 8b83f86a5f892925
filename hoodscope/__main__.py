"""Entry point for ``python -m hoodscope`` and ``spark-submit``."""

from hoodscope.cli import main

if __name__ == "__main__":
    main()
