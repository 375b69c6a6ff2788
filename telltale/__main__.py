"""Entry point for ``python -m telltale`` and ``spark-submit``."""

import sys

from telltale.cli import main

if __name__ == "__main__":
    sys.exit(main())
