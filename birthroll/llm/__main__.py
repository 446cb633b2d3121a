"""Command-line entry point for the corpus jobs."""

from birthroll.cli import main
from birthroll.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs.__name__])
