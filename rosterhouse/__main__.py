"""Entry point for ``python -m rosterhouse``."""

import sys

from rosterhouse.cli import main

sys.exit(main())
