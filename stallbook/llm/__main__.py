"""The command line: ``python -m stallbook.llm QUERY FOLDER OUT``."""

from argparse import ArgumentParser

from stallbook.llm import queries
from stallbook.queries.catalog import public_functions
from stallbook.session import build_session
from stallbook.sources.scratch import scratch_scope


def main() -> None:
    """Run a predefined query on the documents in a folder and write the result as Parquet."""
    queries_by_name = public_functions(queries)
    parser = ArgumentParser(prog="stallbook.llm", description=main.__doc__)
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument(
        "folder", help="holds documents, benchmark or pages, each as <name>.parquet"
    )
    parser.add_argument("out", help="a new folder for the result")
    args = parser.parse_args()
    spark = build_session()
    with scratch_scope(spark):
        queries_by_name[args.query](spark, args.folder).write.parquet(args.out)


if __name__ == "__main__":
    main()
