"""Entry point for ``python -m harvestlake`` and for ``spark-submit``."""

from harvestlake.cli import main

if __name__ == "__main__":
    main()
