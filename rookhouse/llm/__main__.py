"""Run a corpus job: ``python -m rookhouse.llm --help``."""

from rookhouse.cli import jobs_in, main
from rookhouse.llm import jobs

if __name__ == "__main__":
    main(jobs=jobs_in(jobs), description=jobs.__doc__)
