"""CLI entry point for ``python -m tripsieve``."""

import sys

from tripsieve.cli import main

if __name__ == "__main__":
    sys.exit(main())
