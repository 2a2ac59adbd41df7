"""Entry point for ``python -m ambulytics`` and for ``spark-submit``."""

from ambulytics.cli import main

if __name__ == "__main__":
    main()
