"""Entry point for ``python -m airstats`` and for ``spark-submit``."""

import sys

from airstats.cli import main

if __name__ == "__main__":
    sys.exit(main())
