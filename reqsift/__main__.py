"""Entry point for ``python -m reqsift`` and ``spark-submit``."""

from reqsift.cli import main

if __name__ == "__main__":
    main()
