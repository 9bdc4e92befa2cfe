"""Entry point for ``python -m skysieve`` and ``spark-submit``."""

from skysieve.cli import main

if __name__ == "__main__":
    main()
