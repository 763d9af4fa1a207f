"""CLI entry point. Run ``python -m txrisk COMMAND`` or pass this file to ``spark-submit``."""

import sys

from txrisk.cli.main import main

if __name__ == "__main__":
    sys.exit(main())
