"""Command-line entry point for the corpus jobs: ``python -m factorloom.llm list``."""

from factorloom.cli import main
from factorloom.llm import jobs
from factorloom.plans.catalog import discover_jobs

if __name__ == "__main__":
    main(topics={"corpus": discover_jobs(jobs)})
