"""Command-line entry point: ``python -m chainsift``."""

from chainsift.cli import main

main()
