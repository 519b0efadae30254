"""CLI entry point. Run with ``python -m probelake``, or pass this file to spark-submit."""

import sys

from probelake.cli import main

sys.exit(main())
