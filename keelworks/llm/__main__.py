"""``python -m keelworks.llm QUERY DATA_DIR OUTPUT`` writes the result of a ready-made query as Parquet."""

import argparse
import inspect

from keelworks.llm import queries
from keelworks.session import build_session


def main() -> None:
    parser = argparse.ArgumentParser(prog="python -m keelworks.llm")
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__ and not name.startswith("_"):
            subparser = subparsers.add_parser(
                name, help=query.__doc__, description=query.__doc__
            )
            subparser.add_argument(
                "data_dir", help="the folder that holds the corpus tables"
            )
            subparser.add_argument("output", help="a new folder for the result")
            subparser.set_defaults(query=query)
    args = parser.parse_args()
    args.query(build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
