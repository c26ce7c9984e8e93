"""``python -m crashlens config.json``: the report job's command line."""

import sys

from crashlens.plans.report import main

if __name__ == "__main__":
    sys.exit(main())
