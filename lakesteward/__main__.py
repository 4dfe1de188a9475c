"""Entry point for `python -m lakesteward` and for spark-submit."""

import sys

from lakesteward.cli import main

sys.exit(main())
