"""Entry point for ``python -m hazelake`` and ``spark-submit``."""

import sys

from hazelake.cli import main

if __name__ == "__main__":
    sys.exit(main())
