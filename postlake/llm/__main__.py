"""Apply one corpus operator to a corpus, and write its result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from postlake.llm import queries
from postlake.runtime.session import build_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the query named in ``argv``, creating a Spark session if none is provided."""
    by_name = {query.__name__: query for query in queries.ALL}
    parser = argparse.ArgumentParser(prog="python -m postlake.llm", description=__doc__)
    parser.add_argument("query", choices=by_name)
    parser.add_argument("corpus", help="folder of the corpus's Parquet tables")
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args(argv)
    by_name[args.query](spark or build_session(), args.corpus).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
