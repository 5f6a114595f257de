"""CLI entry point for ``python -m avaluo`` and ``spark-submit avaluo/__main__.py``."""

from avaluo.cli import main

if __name__ == "__main__":
    main()
