"""CLI entry point. Run with ``python -m shopmill`` or pass this file to ``spark-submit``."""

from shopmill.cli import main

if __name__ == "__main__":
    main()
