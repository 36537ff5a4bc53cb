"""Entry point for ``python -m wayfeed.llm JOB DATA_DIR``."""

from wayfeed.cli import main
from wayfeed.llm.jobs import JOBS

if __name__ == "__main__":
    main(jobs=JOBS)
