"""CLI entry point. Run `python -m ticketmill` or pass this file to `spark-submit`."""

from ticketmill.cli import main

main()
