"""Entry point for ``python -m pannier`` and ``spark-submit``."""

from pannier.cli import main

if __name__ == "__main__":
    main()
