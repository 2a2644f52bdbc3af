"""CLI entry point for the training-data jobs: ``python -m featurekiln.llm list`` and ``run``."""

from featurekiln.cli import main
from featurekiln.llm import jobs

main(modules=[jobs])
