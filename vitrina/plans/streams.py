"""Jobs: the Structured Streaming jobs, runnable as ``(spark, tables_dir)``."""

from vitrina.streaming.ingest import ingest_on_arrival
from vitrina.streaming.jobs import (STREAM_LISTING_SNAPSHOTS_SQL, STREAM_REVIEW_COUNTS_SQL,
                                    stream_listing_snapshots, stream_question_answers,
                                    stream_review_counts)

__all__ = ["ingest_on_arrival", "stream_review_counts", "stream_listing_snapshots", "stream_question_answers",
           "STREAM_REVIEW_COUNTS_SQL", "STREAM_LISTING_SNAPSHOTS_SQL"]
