"""Entry point for `python -m quartermill` and `spark-submit`."""

import sys

from quartermill.cli import main

sys.exit(main())
