"""Entry point for `python -m tallylake`."""

from tallylake.cli import main

main()
