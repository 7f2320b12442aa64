"""Entry point for ``python -m patronage`` and for ``spark-submit``."""

from patronage.cli import main

if __name__ == "__main__":
    main()
