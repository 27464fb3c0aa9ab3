"""Entry point for ``python -m paylens`` and ``spark-submit``."""

from paylens.cli import main

if __name__ == "__main__":
    main()
