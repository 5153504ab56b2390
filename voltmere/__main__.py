"""Entry point for ``python -m voltmere`` and for ``spark-submit``."""

from voltmere.cli import main

if __name__ == "__main__":
    main()
