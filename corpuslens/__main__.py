"""Entry point for ``python -m corpuslens`` and ``spark-submit corpuslens/__main__.py``."""

from corpuslens.cli import main

if __name__ == "__main__":
    main()
