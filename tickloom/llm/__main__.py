"""``python -m tickloom.llm <report> --from <corpus folder> --to <new table>``"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tickloom.llm import queries
from tickloom.session import start_session

_REPORTS = {
    "quality": queries.quality_scores,
    "main-text": queries.page_texts,
    "language": queries.language_scores,
    "toxicity": queries.toxicity_scores,
    "secrets": queries.secret_findings,
    "near-duplicates": queries.near_duplicate_groups,
    "tokens": queries.token_digests,
    "shards": queries.shard_placements,
    "leaks": queries.benchmark_leaks,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one report on a corpus and write it to a new Parquet table."""
    parser = argparse.ArgumentParser(
        prog="python -m tickloom.llm",
        description="\n".join(
            f"{name:17}{report.__doc__}" for name, report in _REPORTS.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("report", choices=_REPORTS, metavar="report")
    parser.add_argument(
        "--from", dest="folder", required=True, help="folder of the corpus tables"
    )
    parser.add_argument(
        "--to", dest="table", required=True, help="where the report goes"
    )
    args = parser.parse_args(argv)
    _REPORTS[args.report](spark or start_session(), args.folder).write.parquet(
        args.table
    )


if __name__ == "__main__":
    main()
