"""Entry point for ``spark-submit``; accepts the same arguments as ``python -m fieldlens``."""

import sys

from fieldlens.cli import main

sys.exit(main())
