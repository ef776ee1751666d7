"""Entry point for `python -m planremit` and for `spark-submit`."""

from planremit.cli import main

if __name__ == "__main__":
    main()
