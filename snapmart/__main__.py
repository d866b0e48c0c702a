"""Entry point for `python -m snapmart` and for spark-submit."""

import sys

from snapmart.cli import main

if __name__ == "__main__":
    sys.exit(main())
