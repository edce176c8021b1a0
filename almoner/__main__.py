"""Entry point for ``python -m almoner`` and ``spark-submit``."""

import sys

from almoner.cli import main

sys.exit(main())
