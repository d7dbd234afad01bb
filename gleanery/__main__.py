"""CLI entry point for `python -m gleanery` and `spark-submit`."""

from gleanery.cli import main

if __name__ == "__main__":
    main()
