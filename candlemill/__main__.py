"""Entry point for ``python -m candlemill``."""

from candlemill.cli import main

if __name__ == "__main__":
    main()
