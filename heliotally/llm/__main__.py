"""Entry point for ``python -m heliotally.llm`` and ``spark-submit heliotally/llm/__main__.py``."""

from heliotally.llm.cli import main

if __name__ == "__main__":
    main()
