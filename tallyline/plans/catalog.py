"""Catalog of built-in queries and their reference SQL."""

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tallyline import plans

Query = Callable[[SparkSession, str], DataFrame]

# Maps each query that can be expressed in SQL to the name of its reference SQL file.
REFERENCE_SQL_FILES = {
    "bank_amount_outliers": "amount_outliers",
    "bank_backfill_then_stream": "backfilled_summaries",
    "bank_book_totals_stream": "book_totals",
    "bank_changelog": "client_updates",
    "bank_changelog_coalesced": "hourly_client_updates",
    "bank_changelog_stream": "client_updates",
    "bank_daily_statements": "daily_statements",
    "bank_hourly_totals_stream": "hourly_totals",
    "bank_json_field_drift": "json_fields_in_use",
    "bank_landing_stream": "landed_transactions",
    "bank_linked_clients": "linked_client_groups",
    "bank_name_history": "client_name_runs",
    "bank_out_of_order": "out_of_order_transactions",
    "bank_publish_transactions": "published_transactions",
    "bank_rejected_records": "rejected_records",
    "bank_resent_transactions": "resent_transactions",
    "bank_resume_from_commits": "summaries_after_commits",
    "bank_rollup_batch": "client_summaries",
    "bank_rollup_by_name": "totals_by_name",
    "bank_rollup_dedup_stream": "totals_without_resends",
    "bank_rollup_text_stream": "client_summaries_as_json",
    "bank_rollup_typed_stream": "client_summaries",
    "bank_sessions_stream": "client_sessions",
    "bank_split_keys": "split_keys",
    "bank_state_readout": "client_summaries",
    "bank_strict_stop": "strict_stops",
    "bank_summary_compaction": "compacted_client_log",
    "bank_summary_deltas": "client_summary_deltas",
    "bank_summary_monitor_stream": "published_client_summaries",
    "bank_summary_upsert": "caught_up_summaries",
    "bank_switch_over_stream": "continued_client_summaries",
    "bank_top_clients": "monthly_top_clients",
    "bank_velocity_alerts_stream": "velocity_alerts",
    "consumer_lag": "pending_records",
    "custom_keyed_fold": "streak_lengths",
    "events_keyed_rollup": "user_summaries",
    "ticket_changelog": "movie_updates",
    "ticket_double_sold_seats": "double_sold_seats",
    "ticket_input_metrics_stream": "sell_event_counts",
    "ticket_monthly_snapshots": "month_end_summaries",
    "ticket_rejected_events": "rejected_events",
    "ticket_rollup_batch": "movie_summaries",
    "ticket_rollup_stream": "movie_summaries",
    "ticket_schema_usage": "monthly_schema_usage",
    "ticket_seat_ledger_stream": "seat_ledger",
    "ticket_seat_pages": "seat_pages",
    "ticket_summary_audit": "unlawful_movie_summaries",
    "ticket_summary_compaction": "current_movie_summaries",
    "ticket_summary_monitor_stream": "movie_summaries_as_json",
    "ticket_trending_stream": "trending_board",
    "ticket_valid_rekeyed": "rekeyed_sales",
    "ticket_warm_start_stream": "continued_movie_summaries",
    "ticket_weekly_chart": "weekly_chart",
    "topic_partition_profile": "partition_load",
    "topic_replay_offsets": "replay_offsets",
}

_PLANS_FOLDER = Path(__file__).parent


def discover_queries() -> dict[str, Query]:
    """Return this package's public functions with signature ``(spark, data_dir)``, in name order."""
    queries = {}
    for module in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        functions = inspect.getmembers(
            importlib.import_module(module.name), inspect.isfunction
        )
        for name, function in functions:
            parameters = list(inspect.signature(function).parameters)
            if parameters == ["spark", "data_dir"] and not name.startswith("_"):
                queries[name] = function
    return dict(sorted(queries.items()))


def load_reference_sql(name: str) -> str:
    """Load the DuckDB SQL from ``<name>.sql`` in any subpackage's ``sql`` directory.

    Reference SQL defines a query's expected result for tests; no job runs it. A statement can
    include another as a subquery with the placeholder ``${other_name}``.
    """
    (path,) = _PLANS_FOLDER.glob(f"*/sql/{name}.sql")
    sql = path.read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{load_reference_sql(match[1])})", sql
    )
