"""Command-line entry point for ``python -m tallybrook``."""

from tallybrook.cli import main

if __name__ == "__main__":
    main()
