"""Entry point for ``python -m hoodscope.llm`` and ``spark-submit``."""

from hoodscope.llm.cli import main

if __name__ == "__main__":
    main()
