"""CLI entry point for `python -m canvass` and `spark-submit`."""

from canvass.cli import main

if __name__ == "__main__":
    main()
