"""Entry point for `python -m tillstar` and for `spark-submit`."""

from tillstar.cli import main

if __name__ == "__main__":
    main()
