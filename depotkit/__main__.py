"""CLI entry point for `python -m depotkit` and `spark-submit depotkit/__main__.py`."""

from depotkit.cli import main

if __name__ == "__main__":
    main()
