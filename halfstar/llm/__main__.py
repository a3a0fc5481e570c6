"""Command-line entry point for corpus jobs: ``python -m halfstar.llm <job> --data-dir <folder> [options]``."""

from halfstar.cli import main
from halfstar.llm import queries

if __name__ == "__main__":
    main(modules=[queries])
