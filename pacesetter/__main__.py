"""CLI entry point for `python -m pacesetter` and spark-submit."""

from pacesetter.cli import main

if __name__ == "__main__":
    main()
