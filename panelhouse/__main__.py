"""CLI entry point for `python -m panelhouse` and `spark-submit panelhouse/__main__.py`."""

import sys

from panelhouse.cli import main

if __name__ == "__main__":
    sys.exit(main())
