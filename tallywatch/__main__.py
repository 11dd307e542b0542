"""Entry point for `python -m tallywatch` and for `spark-submit`."""

from tallywatch.cli import main

if __name__ == "__main__":
    main()
