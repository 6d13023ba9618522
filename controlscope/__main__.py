"""CLI entry point for ``python -m controlscope`` and ``spark-submit``."""

import sys

from controlscope.cli import main

if __name__ == "__main__":
    sys.exit(main())
