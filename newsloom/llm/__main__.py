"""Run a corpus query from the command line: ``python -m newsloom.llm <query> --data <folder> [--output <folder>]``."""

from newsloom.__main__ import main
from newsloom.llm import queries

if __name__ == "__main__":
    main(modules=[queries])
