"""CLI entry point for `python -m stratamart` and `spark-submit stratamart/__main__.py`."""

import sys

from stratamart.cli import main

sys.exit(main())
