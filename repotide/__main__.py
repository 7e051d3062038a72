"""CLI entry point for `python -m repotide` and `spark-submit`."""

from repotide.cli import main

if __name__ == "__main__":
    main()
