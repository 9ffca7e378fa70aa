"""CLI entry point for `python -m topicmood` and `spark-submit`."""

from topicmood.cli import main

main()
