"""Entry point for `python -m claimloom` and `spark-submit claimloom/__main__.py`."""

import sys

from claimloom.cli import main

if __name__ == "__main__":
    sys.exit(main())
