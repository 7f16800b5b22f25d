"""Entry point for ``python -m airstats.llm``."""

import sys

from airstats.llm.cli import main

if __name__ == "__main__":
    sys.exit(main())
