"""Entry point for ``python -m viewmill`` and ``spark-submit viewmill/__main__.py``."""

import sys

from viewmill.cli import main

sys.exit(main())
