"""CLI entry point. This is also the application file to pass to ``spark-submit``."""

import sys

from starlift.cli import main

sys.exit(main())
