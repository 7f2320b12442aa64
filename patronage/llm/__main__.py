"""Run a text preprocessing job from the command line."""

from patronage.cli import main
from patronage.jobs import discover_jobs
from patronage.llm import jobs

if __name__ == "__main__":
    main(jobs=discover_jobs(jobs))
