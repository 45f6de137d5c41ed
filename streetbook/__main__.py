"""CLI entry point for ``python -m streetbook`` and ``spark-submit``."""

import sys

from streetbook.cli import main

if __name__ == "__main__":
    sys.exit(main())
