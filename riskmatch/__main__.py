"""CLI entry point for `python -m riskmatch` and `spark-submit`."""

from riskmatch.cli import main

if __name__ == "__main__":
    main()
