"""CLI entry point for ``python -m panelrank`` and ``spark-submit``."""

import sys

from panelrank.cli import main

if __name__ == "__main__":
    sys.exit(main())
