"""Entry point for ``python -m ranktide`` and ``spark-submit``."""

import sys

from ranktide.cli import main

if __name__ == "__main__":
    sys.exit(main())
