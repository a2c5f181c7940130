"""CLI entry point for the corpus jobs: ``python -m stocklane.llm <command> --help``."""

import sys

from stocklane.cli import main
from stocklane.llm import queries
from stocklane.llm.warc.archives import salvage_archives

COMMANDS = (
    queries.archived_pages,
    salvage_archives,
    queries.listed_pages,
    queries.document_quality,
    queries.toxicity_scores,
    queries.near_duplicates,
    queries.repeated_bytes,
    queries.repeated_passages,
    queries.personal_data,
    queries.balanced_mix,
    queries.token_round_trip,
    queries.nearest_vectors,
)

if __name__ == "__main__":
    sys.exit(main(plans={command.__name__: command for command in COMMANDS}))
