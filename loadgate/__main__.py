"""Check or import one delimited file, and print the outcome as JSON."""

import argparse
import sys
from collections.abc import Sequence

from loadgate.catalog import read_catalog
from loadgate.functions.cells import SEPARATORS
from loadgate.jobs.register import CATALOG, Register
from loadgate.plans.request import Request, handle_request
from loadgate.session import session_builder

_SUMMARY_COLUMNS = "upload_id, action, status, status_check, status_import, nb, message, missing_columns"


def parse_arguments(argv: Sequence[str] | None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="loadgate", description=__doc__)
    parser.add_argument("path", help="the file, or a folder that holds its parts")
    parser.add_argument(
        "--table", required=True, help="the target, as name or schema.name"
    )
    parser.add_argument(
        "--scope", required=True, help="repository/project, such as town/census"
    )
    parser.add_argument(
        "--action", default="check", help="import; anything else only checks"
    )
    parser.add_argument(
        "--login", help="who imports; it is stamped on every written row"
    )
    parser.add_argument(
        "--separator", default="comma", help=f"one of {', '.join(SEPARATORS)}"
    )
    parser.add_argument(
        "--register", required=True, help="the folder of configuration and layers"
    )
    parser.add_argument(
        "--catalog", help="a JSON file of the register's layers and lookups"
    )
    parser.add_argument(
        "--warehouse", required=True, help="the folder that imports are written to"
    )
    parser.add_argument(
        "--report", required=True, help="a new folder for the full JSON report"
    )
    return parser.parse_args(argv)


def main(argv: Sequence[str] | None = None) -> int:
    """Return 0 if the file passed validation or was imported, and 1 if it was rejected."""
    args = parse_arguments(argv)
    schema, _, table = args.table.rpartition(".")
    repository, _, project = args.scope.partition("/")
    request = Request(
        path=args.path,
        table_schema=schema,
        table_name=table,
        repository=repository,
        project=project,
        action=args.action,
        user_login=args.login,
        separator_name=args.separator,
    )
    spark = session_builder().getOrCreate()
    catalog = read_catalog(spark, args.catalog) if args.catalog else CATALOG
    importer = Register(spark, args.register, catalog).importer(args.warehouse)
    response_df = handle_request(request, importer, args.report)
    summary, status = response_df.selectExpr(
        f"to_json(struct({_SUMMARY_COLUMNS}))", "status"
    ).first()
    print(summary)
    return 0 if status in ("checked", "imported") else 1


if __name__ == "__main__":
    sys.exit(main())
