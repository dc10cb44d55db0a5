"""CLI entry point for ``python -m tripmetrics`` and ``spark-submit``."""

import sys

from tripmetrics.cli import main

sys.exit(main())
