"""Command line: ``python -m netpulse <command> ...`` (run with spark-submit on a cluster).

Commands:

* ``report NAME --tables DIR [--as-of TIME] [--out PATH] [--show N]``: one report
  or batch job over a tables folder, written to Parquet or shown.
* ``stream --raw PATH --stats PATH --checkpoints PATH`` with either
  ``--bootstrap-servers HOSTS --topic NAME`` or ``--records DIR``: the main
  streaming job feeding raw_packets and traffic_stats.
* ``catalog --checkpoints PATH`` with the same sources: the main streaming job into
  catalog tables by name (``--raw-table``, ``--stats-table``, ``--format``), or with
  ``--packet-sink warehouse`` its packets into an external table.
* ``produce --captures DIR`` with ``--bootstrap-servers/--topic`` or ``--out PATH``:
  read capture files and publish one record per packet.
"""

from __future__ import annotations

import argparse
import os
import sys

from pyspark.sql import SparkSession

from netpulse.operators.filters import port_predicate
from netpulse.plans import (alert_tuning, audit, capture_jobs, connections, exposure, forecast, naming, packet_jobs, reports,
                            segmentation, topic_jobs)
from netpulse.sources.capture import read_capture_files
from netpulse.sources.wire import read_topic_stream
from netpulse.streaming import pipeline

TIMED_REPORTS = {
    "top_talkers_by_volume": reports.top_talkers_by_volume_report,
    "service_distribution": reports.service_distribution_report,
    "pair_baseline": reports.pair_baseline_report,
    "traffic_anomalies": reports.traffic_anomalies_report,
    "recent_anomalies": reports.recent_anomalies_report,
    "realtime_metrics": reports.realtime_metrics_report,
    "protocol_distribution": reports.protocol_distribution_report,
    "top_traffic_sources": reports.top_traffic_sources_report,
    "subnet_top_sources": reports.subnet_top_sources_report,
    "service_summary": reports.service_summary_report,
    "rollup_minutes": packet_jobs.rollup_minutes_job,
    "web_traffic_stats": packet_jobs.web_traffic_stats_job,
    "new_talkers": packet_jobs.new_talkers_job,
    "enrich_packets": topic_jobs.enrich_packets_job,
    "top_sources_from_topic": topic_jobs.top_sources_from_topic_job,
    "anomalies_from_topic": topic_jobs.anomalies_from_topic_job,
    "forecast_service_bytes": forecast.forecast_service_bytes_job,
}
PLAIN_REPORTS = {
    "direction_class_mix": reports.direction_class_mix_report,
    "size_class_mix": reports.size_class_mix_report,
    "top_dns_queries": packet_jobs.top_dns_queries_job,
    "top_http_hosts": packet_jobs.top_http_hosts_job,
    "dns_tunnel_suspects": packet_jobs.dns_tunnel_suspects_job,
    "port_scan_suspects": packet_jobs.port_scan_suspects_job,
    "approx_top_talkers": packet_jobs.approx_top_talkers_job,
    "approx_size_quantiles": packet_jobs.approx_size_quantiles_job,
    "approx_realtime_metrics": packet_jobs.approx_realtime_metrics_job,
    "dedupe_raw_packets": packet_jobs.dedupe_raw_packets_job,
    "dedupe_traffic_stats": packet_jobs.dedupe_traffic_stats_job,
    "decode_wire_messages": topic_jobs.decode_wire_messages_job,
    "validate_wire_messages": topic_jobs.validate_wire_messages_job,
    "service_mix_from_captures": capture_jobs.service_mix_from_captures_job,
    "extract_packet_fields": capture_jobs.extract_packet_fields_job,
    "trace_exposure": exposure.trace_exposure_job,
    "connection_log": connections.connection_log_job,
    "segmentation_rules": segmentation.segmentation_rules_job,
    "dns_name_history": naming.dns_name_history_job,
    "traffic_by_server_name": naming.traffic_by_server_name_job,
    "audit_minute_stats": audit.audit_minute_stats_job,
    "tune_alert_threshold": alert_tuning.tune_alert_threshold_job,
}


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="netpulse")
    sub = parser.add_subparsers(dest="command", required=True)
    rep = sub.add_parser("report")
    rep.add_argument("name", choices=sorted({**TIMED_REPORTS, **PLAIN_REPORTS}))
    rep.add_argument("--tables", required=True)
    rep.add_argument("--as-of")
    rep.add_argument("--out")
    rep.add_argument("--show", type=int, default=20)
    source = argparse.ArgumentParser(add_help=False)
    source.add_argument("--bootstrap-servers")
    source.add_argument("--topic", default="network-packets")
    source.add_argument("--records")
    source.add_argument("--starting-offsets", default="earliest")
    source.add_argument("--max-records", type=int, default=10_000, help="most records of a micro-batch")
    source.add_argument("--min-partitions", type=int, help="read busy topic partitions in so many parts")
    source.add_argument("--checkpoints", required=True)
    source.add_argument("--trigger", default=pipeline.TABLE_TRIGGER, help=f"an interval, or {pipeline.AVAILABLE_NOW}")
    st = sub.add_parser("stream", parents=[source])
    st.add_argument("--raw", required=True)
    st.add_argument("--stats", required=True)
    ca = sub.add_parser("catalog", parents=[source])
    ca.add_argument("--raw-table", default="netpulse.raw_packets")
    ca.add_argument("--stats-table", default="netpulse.traffic_stats")
    ca.add_argument("--format", default="parquet", help="table format, such as parquet or delta")
    ca.add_argument("--packet-sink", choices=["table", "warehouse"], default="table")
    ca.add_argument("--warehouse-table", help="external table, or a folder if there is no URL")
    ca.add_argument("--warehouse-url", help="JDBC URL")
    ca.add_argument("--warehouse-user")
    ca.add_argument("--warehouse-password-env", default="WAREHOUSE_PASSWORD", help="environment variable with the password")
    pr = sub.add_parser("produce")
    pr.add_argument("--captures", required=True)
    pr.add_argument("--bootstrap-servers")
    pr.add_argument("--topic", default="network-packets")
    pr.add_argument("--out")
    pr.add_argument("--web-only", action="store_true", help="keep TCP packets with port 80 or 443 only")
    return parser


def _warehouse(args: argparse.Namespace) -> pipeline.BatchIdSink | None:
    if args.packet_sink == "table":
        return None
    if not args.warehouse_table:
        raise SystemExit("--packet-sink warehouse needs --warehouse-table")
    return pipeline.BatchIdSink(args.warehouse_table, args.warehouse_url, args.warehouse_user,
                                os.environ.get(args.warehouse_password_env))


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"netpulse-{args.command}").getOrCreate()
    if args.command == "report":
        job = TIMED_REPORTS.get(args.name)
        df = job(spark, args.tables, as_of=args.as_of) if job else PLAIN_REPORTS[args.name](spark, args.tables)
        if args.out:
            df.write.mode("errorifexists").parquet(args.out)
        else:
            df.show(args.show, truncate=False)
    elif args.command in ("stream", "catalog"):
        def open_records():
            if args.bootstrap_servers:
                return read_topic_stream(spark, bootstrap_servers=args.bootstrap_servers, topic=args.topic,
                                         max_offsets_per_trigger=args.max_records, min_partitions=args.min_partitions,
                                         starting_offsets=args.starting_offsets)
            return read_topic_stream(spark, path=args.records)

        if args.command == "stream":
            pipeline.run_stream_job(spark, open_records, args.raw, args.stats, args.checkpoints, args.trigger)
        else:
            pipeline.stream_to_catalog(spark, open_records, args.checkpoints, args.raw_table, args.stats_table, args.format,
                                       _warehouse(args), args.trigger)
    elif args.command == "produce":
        sink = ({"bootstrap_servers": args.bootstrap_servers, "topic": args.topic} if args.bootstrap_servers
                else {"path": args.out})
        counts = capture_jobs.run_capture_producer(read_capture_files(spark, args.captures),
                                                   packet_filter=port_predicate() if args.web_only else None, **sink)
        print(f"frames {counts.get('frames', 0)}, undecodable {counts.get('dropped', 0)}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
