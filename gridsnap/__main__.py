"""Entry point for `python -m gridsnap` and for `spark-submit`."""

from gridsnap.cli import main

if __name__ == "__main__":
    main()
