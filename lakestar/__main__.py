"""Entry point for ``python -m lakestar`` and ``spark-submit``."""

import sys

from lakestar.cli import main

sys.exit(main())
