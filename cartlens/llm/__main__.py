"""Run a corpus job by name: ``python -m cartlens.llm JOB DATA_DIR [--output DIR]``."""

from cartlens.__main__ import find_jobs, main
from cartlens.llm import jobs

if __name__ == "__main__":
    main(jobs=find_jobs(jobs))
