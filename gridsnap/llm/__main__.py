"""Entry point for `python -m gridsnap.llm` and for `spark-submit`."""

from gridsnap.llm.cli import main

if __name__ == "__main__":
    main()
