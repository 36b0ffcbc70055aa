"""CLI entry point, also used as the ``spark-submit`` application script."""

import sys

from fairlease.cli import main

sys.exit(main())
