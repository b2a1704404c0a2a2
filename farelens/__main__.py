"""Entry point for ``python -m farelens`` and for ``spark-submit``."""

from farelens.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
