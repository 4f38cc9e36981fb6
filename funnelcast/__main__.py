"""Entry point for ``python -m funnelcast`` and ``spark-submit``."""

import sys

from funnelcast.cli import main

sys.exit(main())
