"""Run a job with ``python -m rookhouse`` or with ``spark-submit`` on this file."""

from rookhouse.cli import main

if __name__ == "__main__":
    main()
