"""CLI entry point. Run `python -m starloom`, or pass this file to spark-submit."""

import sys

from starloom.cli import main

sys.exit(main())
