"""`python -m orderloom.llm` runs one of the corpus queries."""

from orderloom.cli import main

if __name__ == "__main__":
    main(modules=["llm.queries"])
