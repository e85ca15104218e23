"""Entry point for `python -m offerlink`."""

from offerlink.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
