"""Entry point for ``python -m heliofeed``."""

from heliofeed.cli import main

if __name__ == "__main__":
    main()
