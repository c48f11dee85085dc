"""Entry point for ``python -m ordersight`` and ``spark-submit``."""

import sys

from ordersight.cli import main

sys.exit(main())
