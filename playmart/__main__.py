"""CLI entry point. Run ``python -m playmart``, or submit this file to a cluster."""

from playmart.cli import main

if __name__ == "__main__":
    main()
