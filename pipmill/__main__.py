"""Entry point for ``python -m pipmill`` and ``spark-submit``."""

from pipmill.cli import main

if __name__ == "__main__":
    main()
