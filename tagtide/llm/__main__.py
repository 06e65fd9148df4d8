"""Run with ``python -m tagtide.llm``, or pass this file to ``spark-submit``."""

from tagtide.llm.cli import main

if __name__ == "__main__":
    main()
