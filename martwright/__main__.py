"""Entry point of ``python -m martwright``."""

import sys

from martwright.cli import main

sys.exit(main())
