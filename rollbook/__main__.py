"""Run `python -m rollbook --help` for the list of commands."""

from rollbook.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
