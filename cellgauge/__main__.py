"""Entry point for running jobs with ``python -m cellgauge`` or ``spark-submit``."""

from cellgauge.cli import main

if __name__ == "__main__":
    main()
