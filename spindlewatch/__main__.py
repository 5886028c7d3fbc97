"""Entry point for ``python -m spindlewatch`` and for ``spark-submit``."""

import sys

from spindlewatch.cli import main

if __name__ == "__main__":
    sys.exit(main())
