"""Entry point for spark-submit. Accepts the same arguments as `python -m tallylake`."""

from tallylake.cli import main

main()
