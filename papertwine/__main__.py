"""Entry point for ``python -m papertwine``."""

from papertwine.cli import main

if __name__ == "__main__":
    main()
