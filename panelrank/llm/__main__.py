"""The command line of the corpus jobs: ``python -m panelrank.llm JOB DATA_DIR [--save-result DIR] ...``."""

import sys

from panelrank.cli import main
from panelrank.jobs import get_module_jobs
from panelrank.llm import jobs

if __name__ == "__main__":
    sys.exit(main(jobs=get_module_jobs(jobs)))
