"""Command-line interface: ``python -m civicmill.llm <job> --data <folder> --output <folder> [options]``."""

import argparse

from civicmill import cli
from civicmill.catalog import all_jobs


def build_parser() -> argparse.ArgumentParser:
    tables = ("documents", "labels", "benchmark", "embeddings")
    return cli.build_parser(
        all_jobs(["llm.jobs"]),
        tables,
        "Training data for language models from a text corpus.",
    )


if __name__ == "__main__":
    cli.main(parser=build_parser())
