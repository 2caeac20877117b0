"""Command line: ``python -m spindle list`` and ``python -m spindle run JOB BASE``.

``run`` executes one job over the tables in BASE and either shows the first
rows or, with ``--out``, writes the result as Parquet to a new folder.
"""

from __future__ import annotations

import argparse
import sys

from spindle.plans import engagement, graph, keywords, logs, ratings, records, subtitles
from spindle.sources import ingest
from spindle.streaming import jobs as streams

JOBS = {
    name: getattr(module, name)
    for module, names in [
        (engagement, ["user_course_progress", "course_point_tiers", "course_ranking",
                      "course_tier_breakdown", "chapter_drop_off",
                      "viewing_sessions", "course_transitions", "viewer_retention", "daily_unique_viewers"]),
        (ingest, ["ingest_view_shards"]),
        (keywords, ["word_counts", "stopword_hits", "top_keywords", "approx_top_keywords",
                      "word_collocations"]),
        (graph, ["node_degrees", "degree_extremes", "degree_histogram", "named_degrees",
                 "unnamed_nodes", "most_connected", "least_connected", "most_connected_clean",
                 "least_connected_clean",
                      "triangle_counts", "core_numbers", "node_importance"]),
        (logs, ["parse_log_lines", "log_level_summary", "collect_dates_by_level",
                "date_runs_by_level", "partition_profile",
                      "log_templates"]),
        (records, ["parse_record_lines", "record_fragments", "fragment_totals",
                   "letter_totals_report", "pair_with_measure", "record_double_total",
                   "count_by_flag", "serialize_records", "fingerprint_records"]),
        (ratings, ["co_rating_pair_load", "item_similarity", "similar_items", "all_item_neighbors",
                   "lookup_item_title", "kfold_splits", "holdout_splits",
                   "fold_item_similarity", "holdout_item_similarity", "similarity_holdout_error",
                   "ingest_ratings", "merge_latest_ratings", "item_rating_stats", "recommend_films",
                   "predict_fold_ratings",
                      "update_item_similarity"]),
        (subtitles, ["parse_subtitle_cues", "search_subtitles"]),
        (streams, ["course_ranking_stream", "distinct_views_stream", "log_level_counts_stream",
                   "keyword_counts_stream", "ratings_upsert_stream"]),
    ]
    for name in names
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m spindle")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("base", help="folder holding the input tables as <name>.parquet")
    run.add_argument("--out", help="write the result as Parquet to this new folder")
    run.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    args = parser.parse_args(argv)
    if args.command == "list":
        for name in sorted(JOBS):
            doc = (JOBS[name].__doc__ or "").strip().splitlines()
            print(f"{name:28s} {doc[0] if doc else ''}")
        return 0
    from spindle.session import build_session

    spark = build_session()
    result = JOBS[args.job](spark, args.base)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
