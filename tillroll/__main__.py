"""``python -m tillroll``: the command-line jobs of ``tillroll.cli``."""

import sys

from tillroll.cli import main

sys.exit(main())
