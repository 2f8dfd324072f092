"""Run one of this package's jobs on a data directory."""

import argparse

from corpuslens import cli
from corpuslens.llm import jobs

if __name__ == "__main__":
    parser = argparse.ArgumentParser(prog="corpuslens.llm", description=jobs.__doc__)
    cli.add_job_subcommands(parser, cli.discover_jobs([jobs]))
    options = parser.parse_args()
    options.command(options)
