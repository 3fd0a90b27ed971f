"""Entry point for ``python -m gridledger`` and for ``spark-submit``."""

import sys

from gridledger.cli import main

sys.exit(main())
