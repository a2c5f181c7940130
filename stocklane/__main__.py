"""CLI entry point for ``python -m stocklane`` and ``spark-submit stocklane/__main__.py``."""

import sys

from stocklane.cli import main

if __name__ == "__main__":
    sys.exit(main())
