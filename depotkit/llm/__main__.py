"""The command line of the corpus operators: `python -m depotkit.llm --help`."""

from depotkit.catalog import collect_entry_points
from depotkit.cli import main
from depotkit.llm import queries

if __name__ == "__main__":
    main(entry_points=collect_entry_points(queries))
