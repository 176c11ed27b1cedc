"""Entry point for ``python -m edgewalk`` and ``spark-submit``."""

import sys

from edgewalk.cli import main

if __name__ == "__main__":
    sys.exit(main())
