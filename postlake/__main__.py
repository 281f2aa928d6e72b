"""CLI entry point for ``python -m postlake`` and ``spark-submit``."""

import sys

from postlake.cli import main

sys.exit(main())
