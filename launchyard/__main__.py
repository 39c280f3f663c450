"""Entry point for `python -m launchyard` and spark-submit."""

from launchyard.cli import main

if __name__ == "__main__":
    main()
