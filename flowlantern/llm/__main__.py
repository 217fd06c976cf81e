"""Runs one corpus query over a folder of tables, and writes its whole result as Parquet."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Sequence

from flowlantern.llm import queries
from flowlantern.session import build_session
from flowlantern.workspace import materialize_to_parquet


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected query."""
    queries_by_name = {
        name: query
        for name, query in inspect.getmembers(queries, inspect.isfunction)
        if list(inspect.signature(query).parameters) == ["spark", "folder"]
    }
    parser = ArgumentParser(
        prog="python -m flowlantern.llm",
        description=__doc__,
        epilog="\n".join(
            f"{name:26}{query.__doc__}" for name, query in queries_by_name.items()
        ),
        formatter_class=RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "name", choices=queries_by_name, metavar="NAME", help="one of the queries below"
    )
    parser.add_argument("folder", metavar="FOLDER")
    parser.add_argument("output", metavar="OUTPUT")
    args = parser.parse_args(argv)
    materialize_to_parquet(
        queries_by_name[args.name](build_session(), args.folder), args.output
    )


if __name__ == "__main__":
    main()
