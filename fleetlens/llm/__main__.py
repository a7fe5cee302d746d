"""``python -m fleetlens.llm JOB``: the command line, for the corpus jobs."""

import sys

from fleetlens.entrypoints.cli import main
from fleetlens.llm import jobs
from fleetlens.plans.catalog import discover_jobs

if __name__ == "__main__":
    sys.exit(main(sys.argv[1:], discover_jobs(jobs), __package__))
