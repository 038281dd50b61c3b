"""CLI entry point for ``python -m spendcast`` and ``spark-submit``."""

import sys

from spendcast.cli import main

sys.exit(main())
