"""Incremental ingestion and curation of a retail analytics lake on Spark.

Three feeds (sales from an operational database, staff names from an HTTP
endpoint, category files dropped by hand) move through raw landings, an
append-only bronze history and one-row-per-key silver snapshots, and are
published as a contract-checked star schema.  Every step is a DataFrame
transformation or a Spark write; see ``README.md`` for the job catalogue.
"""

from lakecurate.session import Tables, build_session, scratch_dir

__all__ = ["Tables", "build_session", "scratch_dir"]
