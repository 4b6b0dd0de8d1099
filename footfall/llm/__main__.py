"""Apply one corpus operator to a folder of tables, and write its result as Parquet."""

import argparse

from footfall.llm.queries import QUERIES
from footfall.session import build_session


def main() -> None:
    parser = argparse.ArgumentParser(
        prog="footfall.llm",
        description=__doc__,
        epilog="\n".join(
            f"{name}\n    {query.__doc__}" for name, query in QUERIES.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="one of the queries below"
    )
    parser.add_argument(
        "--data", required=True, help="a folder of <table>.parquet files"
    )
    parser.add_argument("--output", required=True, help="a new Parquet folder")
    args = parser.parse_args()
    spark = build_session(f"footfall {args.name}")
    QUERIES[args.name](spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
