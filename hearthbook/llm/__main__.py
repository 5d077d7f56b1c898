"""CLI entry point for the corpus jobs: ``python -m hearthbook.llm JOB DATA_DIR``."""

from hearthbook.cli import main
from hearthbook.llm.jobs import JOBS

if __name__ == "__main__":
    main(jobs=JOBS, program="hearthbook.llm")
