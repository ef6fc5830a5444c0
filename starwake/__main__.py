"""CLI entry point for ``python -m starwake``, also usable as the spark-submit application file."""

import sys

from starwake.cli import main

if __name__ == "__main__":
    sys.exit(main())
