"""Entry point for ``python -m snpwinnow`` and for spark-submit."""

from snpwinnow.cli import main

if __name__ == "__main__":
    main()
