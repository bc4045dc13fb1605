"""Entry point for ``python -m indexloom`` and ``spark-submit``."""

from indexloom.cli import main

if __name__ == "__main__":
    main()
