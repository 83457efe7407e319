"""CLI entry point. Run with ``python -m galeframe`` or pass this file to ``spark-submit``."""

import sys

from galeframe.cli import main

if __name__ == "__main__":
    sys.exit(main())
