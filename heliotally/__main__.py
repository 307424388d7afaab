"""Entry point for ``python -m heliotally`` and ``spark-submit heliotally/__main__.py``."""

from heliotally.cli import main

if __name__ == "__main__":
    main()
