"""``python -m fleetlens JOB [OPTIONS]``"""

import sys

from fleetlens.entrypoints.cli import main

if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
