"""CLI entry point. Run `python -m ratemill`, or pass this file to `spark-submit`."""

import sys

from ratemill.cli import main

sys.exit(main())
