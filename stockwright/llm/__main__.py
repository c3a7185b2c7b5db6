"""Run a corpus query: `python -m stockwright.llm QUERY DATA_DIR [options]`."""

from stockwright.cli import main
from stockwright.jobs import find_module_jobs
from stockwright.llm import queries

if __name__ == "__main__":
    main(jobs=dict(find_module_jobs(queries)))
