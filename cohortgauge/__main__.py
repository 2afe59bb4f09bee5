"""Entry point for ``python -m cohortgauge`` and ``spark-submit``."""

import sys

from cohortgauge.cli import main

if __name__ == "__main__":
    sys.exit(main())
