"""Entry point for ``python -m softrec`` and ``spark-submit``."""

from softrec.cli import main

if __name__ == "__main__":
    main()
