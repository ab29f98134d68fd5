"""Run a corpus job from the command line: ``python -m tillhouse.llm <job> <source directory> [options]``."""

from tillhouse.cli import discover_jobs, main
from tillhouse.llm import jobs

if __name__ == "__main__":
    main(offered=discover_jobs(jobs), program="tillhouse.llm")
