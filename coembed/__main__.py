"""Entry point for ``python -m coembed`` and ``spark-submit``."""

from coembed.cli import main

if __name__ == "__main__":
    main()
