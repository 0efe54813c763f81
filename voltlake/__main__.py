"""Entry point for ``python -m voltlake`` and spark-submit."""

import sys

from voltlake.cli import main

if __name__ == "__main__":
    sys.exit(main())
