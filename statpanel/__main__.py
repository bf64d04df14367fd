"""CLI entry point for ``python -m statpanel`` and ``spark-submit``."""

import sys

from statpanel.cli import main

if __name__ == "__main__":
    sys.exit(main())
