"""Run one of the corpus plans over a folder of tables, and store its result."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from stillwatch.llm import plans
from stillwatch.sources.store import save

PLANS = (
    plans.archived_pages,
    plans.page_texts,
    plans.quality_verdicts,
    plans.quality_scores,
    plans.document_languages,
    plans.exact_duplicates,
    plans.near_duplicates,
    plans.token_round_trip,
    plans.packed_pieces,
    plans.formatted_chats,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="python -m stillwatch.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="plan")
    for plan in PLANS:
        subparser = subparsers.add_parser(plan.__name__, help=plan.__doc__)
        subparser.add_argument("--data", required=True, help="folder of input tables")
        subparser.add_argument(
            "--output", required=True, help="folder for the table 'result'"
        )
        subparser.set_defaults(plan=plan)
    args = parser.parse_args(argv)
    builder = SparkSession.builder.appName(args.plan.__name__).config(
        "spark.ui.enabled", False
    )
    accepts_output = "output" in inspect.signature(args.plan).parameters
    plan_kwargs = {"output": args.output} if accepts_output else {}
    save(
        args.plan(builder.getOrCreate(), args.data, **plan_kwargs),
        f"{args.output}/result",
    ).show()


if __name__ == "__main__":
    main()
