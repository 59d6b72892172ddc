"""The entry point for ``python -m thermoscope`` and ``spark-submit``."""

from thermoscope.cli import main

if __name__ == "__main__":
    main()
