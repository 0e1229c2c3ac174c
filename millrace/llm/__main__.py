"""Entry point for the corpus jobs: ``python -m millrace.llm --help``."""

from millrace.llm.cli import main

if __name__ == "__main__":
    main()
